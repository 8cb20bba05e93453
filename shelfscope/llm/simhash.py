"""SimHash near-duplicates: fingerprints of whole texts, and groups linked by a few differing bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscope.llm.components import smallest_reachable
from shelfscope.llm.tables import marked, read_table, stored

SHINGLE_WORDS = 4
HASH_SEED = 42
_LANES = np.uint64(0x0101010101010101)


def shingle_hashes(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """The 64-bit XXH64 hash of each run of ``size`` words, repeats included.

    Letters A to Z count as lower case and words are parted by ASCII white space. A shorter text is one
    run of all its words; a null text, or one without words, has none.
    """
    words = text.encode().lower().split() if text else []
    if not words:
        return np.zeros(0, np.uint64)
    line = b" ".join(words)
    stops = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], stops[:-1] + 1])
    count = max(1, len(words) - size + 1)
    runs = map(slice, starts[:count].tolist(), stops[-count:].tolist())
    return np.fromiter(map(xxhash.xxh64_intdigest, map(line.__getitem__, runs), repeat(HASH_SEED)), np.uint64, count)


def fingerprints(texts: list[str | None], size: int = SHINGLE_WORDS) -> np.ndarray:
    """The SimHash of each text: a bit is 1 if it is set in over half of the text's shingle hashes."""
    hashes = [shingle_hashes(text, size) for text in texts]
    counts = np.array([len(found) for found in hashes], np.int64)
    if not counts.sum():
        return np.zeros(len(texts), np.uint64)
    flat = np.concatenate(hashes)
    # Eight bits are counted at a time, each in its own byte, so parts of a text stay below 256 hashes.
    parts = np.maximum(1, -(-counts // 255)) * (counts > 0)
    first = np.repeat(np.cumsum(counts) - counts, parts)
    within = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    owner = np.repeat(np.arange(len(texts)), parts)
    found = np.zeros(len(texts), np.uint64)
    for shift in range(8):
        sums = np.add.reduceat((flat >> np.uint64(shift)) & _LANES, first + 255 * within)
        set_bits = np.zeros((len(texts), 8), np.int64)
        np.add.at(set_bits, owner, sums.view(np.uint8).reshape(-1, 8))
        more = (2 * set_bits > counts[:, None]).astype(np.uint8)
        found |= more.view(np.uint64)[:, 0] << np.uint64(shift)
    return found


def with_fingerprint(docs: DataFrame, text: str = "text", out: str = "fingerprint", size: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``out``: the 64-bit SimHash of each whole text, as a signed integer (0 without words)."""
    kept = docs.drop(out)
    schema = kept.withColumn(out, F.lit(0).cast("long")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = fingerprints(batch.column(text).to_pylist(), size).view(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)], [*batch.schema.names, out])

    return kept.mapInArrow(run, schema)


# A fingerprint is cut into these segments: the first bit and the number of bits of each. Two fingerprints
# that differ in at most MOST_BITS bits differ in at most one bit of some segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
MOST_BITS = 4


def _segment_bits(value: Column, start: int, size: int) -> Column:
    return F.shiftrightunsigned(value, start).bitwiseAND(F.lit((1 << size) - 1))


def near_fingerprints(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """All pairs ``a`` < ``b`` of the distinct fingerprints in ``prints`` that differ in 1 to ``most_bits`` bits.

    Each fingerprint is listed under every segment with one bit left out. Fingerprints that share such an
    entry are compared in full inside the join, so only true pairs leave it, and each under one entry only.
    """
    if most_bits >= 2 * len(SEGMENTS):
        raise ValueError(f"these segments find pairs of up to {2 * len(SEGMENTS) - 1} differing bits")
    value = F.col("fingerprint")
    entries = [
        F.lit(start + bit << 22).bitwiseOR(_segment_bits(value, start, size).bitwiseAND(F.lit(~(1 << bit))))
        for start, size in SEGMENTS
        for bit in range(size)
    ]
    listed = prints.select("fingerprint", F.explode(F.array(*entries)).alias("entry"))
    left, right = listed.select(F.col("fingerprint").alias("a"), "entry"), listed.select(F.col("fingerprint").alias("b"), "entry")
    differ = F.col("a").bitwiseXOR(F.col("b"))
    left_out = F.shiftright(left["entry"], 22).cast("int")
    first_entry, earlier = F.lit(False), F.lit(True)
    for start, size in SEGMENTS:
        bits = _segment_bits(differ, start, size)
        own = left_out.between(start, start + size - 1)
        # One bit differs: the entry that leaves it out. None does: the segment's first entry.
        here = F.when(bits == 0, left_out == start).otherwise((F.bit_count(bits) == 1) & (F.getbit(bits, left_out - start) == 1))
        first_entry = first_entry | (own & earlier & here)
        earlier = earlier & (F.bit_count(bits) > 1)
    same = (left["entry"] == right["entry"]) & (F.col("a") < F.col("b")) & (F.bit_count(differ) <= most_bits) & first_entry
    # Spark takes the entries to be as small as the fingerprints and would collect them all for a broadcast.
    return left.hint("merge").join(right, same).select("a", "b")


def group_fingerprints(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Group the fingerprints of ``prints`` (``id``, ``fingerprint``) that few differing bits link.

    Links also hold through other fingerprints. Returns each distinct fingerprint with ``component``, a
    number that its whole group shares, and ``component_id``, the group's smallest id (null if no row of
    it has one). Copies share a fingerprint and are compared once.
    Texts without words have fingerprint 0, which is linked like any other.
    """
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("id")), "distinct-fingerprints")
    roots = smallest_reachable(near_fingerprints(distinct, most_bits))
    members = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "id", F.coalesce("root", "fingerprint").alias("component")
    )
    smallest = members.groupBy("component").agg(F.min("id").alias("component_id"))
    return members.drop("id").join(smallest, "component")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document, in hexadecimal, and the smallest id of its near-duplicate group."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    prints = stored(with_fingerprint(docs).drop("text"), "fingerprints")
    groups = prints.join(group_fingerprints(prints.withColumnRenamed("doc_id", "id")), "fingerprint")
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group, unchanged: the one with the smallest id.

    A group without any id keeps its first row by text. Rows that share the smallest id count as one.
    """
    keyed = docs.select(F.struct("*").alias("row"), F.struct("doc_id", F.xxhash64(F.struct("*")).alias("row_hash")).alias("key"))
    printed = stored(with_fingerprint(keyed.select("key", "row.text")).drop("text"), "printed-documents")
    groups = group_fingerprints(printed.select(F.col("key.doc_id").alias("id"), "fingerprint"))
    order = Window.partitionBy("component").orderBy(~F.col("key.doc_id").eqNullSafe(F.col("component_id")), "key.row_hash")
    placed = stored(printed.join(groups, "fingerprint").select("key", F.row_number().over(order).alias("place")), "placed-documents")
    # Copies of a whole row share its key, so the key of a first row may be among the others too.
    found = marked(keyed, placed.filter("place > 1"), "key")
    again = found.filter("listed").join(placed.filter("place = 1").select("key"), "key").groupBy("key").agg(F.first("row").alias("row"))
    return found.filter("NOT listed").select("row.*").union(again.select("row.*"))
