"""Column-level building blocks: code padding, unit conversion, conditionals and text formatting.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pad_code(c: Column | str, width: int) -> Column:
    """Left-pad a code with '0' to ``width``; a longer value stays unchanged and NULL stays NULL."""
    c = F.col(c) if isinstance(c, str) else c
    text = c.cast("string")
    return F.when(F.length(text) >= width, text).otherwise(F.lpad(text, width, "0"))


def normalize_keys(df: DataFrame, widths: Mapping[str, int]) -> DataFrame:
    """Zero-pad each named code column to its width."""
    return df.withColumns({name: pad_code(name, width) for name, width in widths.items()})


def is_code(c: Column | str, width: int) -> Column:
    """True when the value is exactly ``width`` ASCII digits; NULL gives false."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.rlike(f"\\A[0-9]{{{width}}}\\z"), F.lit(False))


def cents_to_currency(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Convert cent amounts to currency by true division by 100; ``columns`` maps source to target."""
    return df.withColumns({target: F.col(source).cast("double") / 100 for source, target in columns.items()})


def nullable_conditional(cond: Column, then: Column | object, otherwise: Column | object) -> Column:
    """``cond ? then : otherwise`` that is NULL when ``cond`` is NULL (not the else branch)."""
    return F.when(cond, then).when(~cond, otherwise)


def flag(cond: Column) -> Column:
    """1 when ``cond`` holds, 0 when it does not, NULL when it is unknown."""
    return cond.cast("int")


def quote_text(c: Column | str) -> Column:
    """Wrap text in double quotes without escaping; NULL stays NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.concat(F.lit('"'), c, F.lit('"'))


def null_placeholder(c: Column | str, placeholder: str = "-") -> Column:
    """Show ``placeholder`` for NULL and the value's text form otherwise (450.0 stays '450.0')."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.cast("string"), F.lit(placeholder))


def null_placeholders(df: DataFrame, placeholders: Mapping[str, str]) -> DataFrame:
    return df.withColumns({name: null_placeholder(name, p) for name, p in placeholders.items()})


def replace_delimiters(c: Column | str, chars: str = "|\t\r\n", replacement: str = " ") -> Column:
    """Replace each of ``chars`` in the text by ``replacement`` (one character each)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.translate(c, chars, replacement * len(chars))


def replace_delimiters_all(df: DataFrame, chars: str = "|\t\r\n", replacement: str = " ") -> DataFrame:
    """Apply ``replace_delimiters`` to every string column of ``df``."""
    strings = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    return df.withColumns({name: replace_delimiters(name, chars, replacement) for name in strings})


def empty_to_null(df: DataFrame) -> DataFrame:
    """Turn every empty string into NULL, as a headerless text round trip does."""
    strings = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    return df.withColumns({name: F.nullif(F.col(name), F.lit("")) for name in strings})


def project_rename(df: DataFrame, mapping: Mapping[str, str] | Sequence[tuple[str, str]]) -> DataFrame:
    """Select, rename and order columns; ``mapping`` is output name to source column, in output order."""
    pairs = mapping.items() if isinstance(mapping, Mapping) else mapping
    return df.select([F.col(source).alias(name) for name, source in pairs])


def constant_columns(df: DataFrame, constants: Mapping[str, object]) -> DataFrame:
    """Add columns holding one literal value each."""
    return df.withColumns({name: F.lit(value) for name, value in constants.items()})


def run_dates(df: DataFrame, day: str) -> DataFrame:
    """Stamp the run day (ISO ``yyyy-MM-dd``) and the day before as ``run_dt`` and ``prior_dt``."""
    run = F.to_date(F.lit(day), "yyyy-MM-dd")
    return df.withColumns({"run_dt": run, "prior_dt": F.date_sub(run, 1)})
