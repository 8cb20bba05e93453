"""Helpers shared by the corpus operators: stored intermediate tables and stable folds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.session import run_folder


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a folder of Parquet tables."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder on the cluster's shared storage and return it as read back.

    Later steps then neither recompute it nor depend on the executors that made it, and Spark knows
    its size when it chooses how to join it.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id written as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def drawn(column: str, share: float) -> Column:
    """Whether a row belongs to a sample of this share of all rows, told by 53 bits of a hash of ``column``."""
    return F.xxhash64(column).bitwiseAND(F.lit((1 << 53) - 1)) < int(share * (1 << 53))


# Bits that tell which keys a table may list, 8 MB of them at most; rows of one bitmap share the bits above ``_BITMAP``.
_BITS, _BITMAP = 1 << 26, 1 << 15


def marked(df: DataFrame, listed: DataFrame, key: str) -> DataFrame:
    """Add ``listed``: false only for rows of ``df`` whose ``key`` is in no row of ``listed``.

    A few other rows are marked too, as keys share bits, so a join has to follow. It then shuffles the marked
    rows only, while the bits have a bounded size however many keys there are.
    """
    bit = F.pmod(F.xxhash64(key), F.lit(_BITS))
    place = (bit % _BITMAP).cast("int")
    bits = listed.select(F.floor(bit / _BITMAP).alias("_bitmap"), place.cast("long").alias("_place")).repartition("_bitmap")
    bits = bits.groupBy("_bitmap").agg(F.bitmap_construct_agg("_place").alias("_bits"))
    joined = df.withColumn("_bitmap", F.floor(bit / _BITMAP)).join(F.broadcast(bits), "_bitmap", "left")
    byte = F.conv(F.hex(F.substring("_bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return joined.select(*df.columns, (F.coalesce(F.getbit(byte, place % 8), F.lit(0)) == 1).alias("listed"))
