"""Reading and writing delimited text, catalog tables, and whole-output replacement.

Every output is replaced whole (``mode("overwrite")``). Spark's file committer moves task files into
place only when the job commits and then writes ``_SUCCESS``, so a reader that checks the marker
never takes a half-written output for a complete one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscope.functions.columns import replace_delimiters

HIVE_TEXT_SEPARATOR = "\x01"

# Options of Spark's CSV source that read headerless, unquoted delimited text: an empty field is
# NULL, an unreadable number is NULL, a short line is padded with NULLs and extra fields are dropped.
RAW_TEXT_READ = {"quote": "", "escape": "", "nullValue": "", "mode": "PERMISSIVE", "header": "false"}


def delimited_scan(spark: SparkSession, path: str, schema: T.StructType, sep: str = HIVE_TEXT_SEPARATOR) -> DataFrame:
    """Read headerless delimited text by position against ``schema`` (never inferred)."""
    return spark.read.schema(schema).options(**RAW_TEXT_READ).option("sep", sep).csv(path)


def external_table(
    spark: SparkSession, name: str, schema: T.StructType, path: str, comment: str = "", sep: str = HIVE_TEXT_SEPARATOR
) -> DataFrame:
    """Declare (or re-declare) a catalog table over existing delimited text files; the files are kept.

    A managed table of that name is refused, since dropping it would delete its data.
    """
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType == "MANAGED":
        raise ValueError(f"{name} is a managed table; choose another name")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    options = {**RAW_TEXT_READ, "sep": sep}
    spark.catalog.createTable(name, path=path, source="csv", schema=schema, description=comment, **options)
    return spark.table(name)


def text_lines(df: DataFrame, sep: str, null_text: str = "", clean: str | None = None) -> DataFrame:
    """One text line per row: every column as text, NULL as ``null_text``, joined with ``sep``.

    ``clean`` lists characters replaced by a space inside values first (for instance the separator
    and line breaks), so every line keeps its field count.
    """
    fields = []
    for name in df.columns:
        text = F.col(name).cast("string")
        if clean:
            text = replace_delimiters(text, clean, " ")
        fields.append(F.coalesce(text, F.lit(null_text)))
    return df.select(F.concat_ws(sep, *fields).alias("value"))


def overwrite_sink(df: DataFrame, path: str, fmt: str = "parquet", sep: str = HIVE_TEXT_SEPARATOR) -> None:
    """Replace the output at ``path`` with ``df``: Parquet by default, or headerless delimited text.

    In text, a separator or line break inside a value would split the row, so each becomes a space.
    """
    if fmt == "parquet":
        df.write.mode("overwrite").parquet(path)
    elif fmt == "text":
        text_lines(df, sep, "", sep + "\r\n").write.mode("overwrite").text(path)
    else:
        raise ValueError(f"unknown format {fmt!r}")


def write_with_header(
    df: DataFrame, path: str, header: Sequence[str], sep: str = "\t", clean: str = "|\t\r\n", single_file: bool = False
) -> None:
    """Replace ``path`` with a header line and one line per row, fields separated by ``sep``.

    The header is a one-row, one-partition DataFrame placed before the data by ``union``, so it is
    the whole first part file and the parts, read in name order, form one text. Rows are written in parallel; only
    ``single_file=True`` funnels them through one task, for consumers that need a single file.
    """
    spark = df.sparkSession
    head = spark.createDataFrame([(sep.join(header),)], "value string").coalesce(1)
    lines = head.union(text_lines(df, sep, "", clean))
    if single_file:
        lines = lines.coalesce(1)
    lines.write.mode("overwrite").text(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder exists at ``path``, in whatever file system it names."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    place = jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(conf).exists(place)


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a committed output (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def require_complete(spark: SparkSession, path: str) -> str:
    if not is_complete(spark, path):
        raise FileNotFoundError(f"no complete output at {path}")
    return path


def read_parquet_complete(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet output only if it was committed whole."""
    return spark.read.parquet(require_complete(spark, path))


def write_by_day(df: DataFrame, path: str, day_column: str = "create_dt", max_rows_per_file: int = 5_000_000) -> None:
    """Replace ``path`` with ``df`` stored in one folder per day, so day filters prune whole folders.

    Rows are not shuffled first: each task writes its own rows of each day, and files are cut at
    ``max_rows_per_file`` rows, so a fuller day or a busy store never lands in a single huge file.
    """
    (
        df.write.mode("overwrite")
        .option("maxRecordsPerFile", max_rows_per_file)
        .partitionBy(day_column)
        .parquet(path)
    )
