"""The competitor market feed: 0x01-delimited text lines, parsed by position into 37 typed columns.

Parsing is a narrow per-line map over built-in expressions (split, trim, regex test, cast), so it
runs inside whole-stage code generation and scales with the number of lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.schemas import MARKET_COLUMNS, MARKET_NUMERIC

FEED_SEPARATOR = "\x01"
FEED_FIELDS = len(MARKET_COLUMNS)
# A number is an optional sign, digits, and an optional point followed by digits.
DECIMAL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"


def feed_fields(line: Column | str = "feed_line") -> Column:
    """The line split on the separator; trailing empty fields are kept."""
    line = F.col(line) if isinstance(line, str) else line
    return F.split(line, FEED_SEPARATOR, -1)


def _field(fields: Column, i: int) -> Column:
    return F.nullif(F.get(fields, i), F.lit(""))


def parse_number(text: Column) -> Column:
    """A decimal number after trimming spaces, else NULL ('N/A', '--' and '1,299.00' give NULL)."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.cast("double"))


def bad_number(text: Column) -> Column:
    """True when a non-empty field is not a decimal number after trimming."""
    return F.coalesce((text != F.lit("")) & ~F.trim(text).rlike(DECIMAL_PATTERN), F.lit(False))


def parse_feed(lines: DataFrame, keep_line: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """Parse ``feed_line`` text into the 37 market columns; empty lines give no row.

    Missing trailing fields are NULL and fields past the 37th are dropped. Strings are kept as
    delivered (no trimming or padding); an empty field is NULL. Other columns of ``lines`` named in
    ``keep`` come before the market columns.
    """
    kept = [*(["feed_line"] if keep_line else []), *keep]
    fields = feed_fields("feed_line")
    parsed = lines.where(F.col("feed_line") != F.lit("")).select(*kept, fields.alias("_f"))
    cols = []
    for i, (name, dtype) in enumerate(MARKET_COLUMNS):
        value = _field(F.col("_f"), i)
        cols.append((parse_number(value) if name in MARKET_NUMERIC else value).alias(name))
    return parsed.select(*kept, *cols)


def feed_line_reason(line: Column | str = "feed_line") -> Column:
    """Why a line is quarantined: 'empty', 'short', 'long' or 'bad_number'; NULL for a good line."""
    line = F.col(line) if isinstance(line, str) else line
    fields = feed_fields(line)
    numeric_positions = [i for i, (name, _) in enumerate(MARKET_COLUMNS) if name in MARKET_NUMERIC]
    any_bad = F.lit(False)
    for i in numeric_positions:
        any_bad = any_bad | bad_number(F.get(fields, i))
    return (
        F.when(line == F.lit(""), F.lit("empty"))
        .when(F.size(fields) < FEED_FIELDS, F.lit("short"))
        .when(F.size(fields) > FEED_FIELDS, F.lit("long"))
        .when(any_bad, F.lit("bad_number"))
    )
