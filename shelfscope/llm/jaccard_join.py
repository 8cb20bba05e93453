"""Link texts whose sets of word shingles are alike, exactly, without comparing all pairs of a large group.

* A text can only have a partner if four fifths of its shingles also stand in other texts. Shingles are counted
  over the whole corpus in groups of a bounded size, and all other texts are done.
* The rest are indexed by their rarest shared shingles. Two sets that are alike share one of these, and where it
  stands in both bounds how much else they can share. Lists are cut into blocks by that position, and whole blocks
  are skipped.
* Answers are derived from those of a similar set. The head of a list is the set made most of what others share, such
  as the text that near copies were made from. Every set is first compared with the foremost heads of its lists. Sets
  alike to one head are linked through it, so a group of near copies takes a few comparisons for each member.
  Only sets that are still apart are compared with each other, and the distance of both to a common head tells most
  pairs that cannot be alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm.components import smallest_reachable
from shelfscope.llm.hashes import chained
from shelfscope.llm.tables import read_table, stored

SHINGLE_WORDS = 5
# Two sets are alike if the shared part is at least this many hundredths of the whole.
LEAST_PERCENT = 80
GROUP_SHINGLES = 2_000_000
BLOCK_PLACES = 4
# Heads that each set is compared with first; pairs that these leave apart are all looked at afterwards.
FIRST_HEADS = 3
# Characters of text whose shingles are worked out together.
BLOCK_CHARS = 4_000_000
REMEMBERED_WORDS = 500_000


def _runs(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.zeros(0, np.int64)


class ShingleSets:
    """Works out the shingle sets of texts; remembers the hashes of words."""

    def __init__(self) -> None:
        self.known: dict[bytes, int] = {}

    def sets(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The number of different shingles of each text, and their hashes, text by text in order.

        Letters A to Z count as lower case and words are parted by ASCII white space. A text of fewer words is one
        shingle; without words it has none.
        """
        words = [text.encode().lower().split() if text else [] for text in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        for word in set().union(*words).difference(self.known):
            self.known[word] = xxhash.xxh3_64_intdigest(word) - (1 << 63)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        # Short texts are filled up with breaks, which no longer text has.
        filled = np.where(sizes > 0, np.maximum(sizes, SHINGLE_WORDS), 0)
        flat = np.zeros(filled.sum(), np.int64)
        starts = np.cumsum(filled) - filled
        places = np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
        flat[places] = np.fromiter(map(self.known.__getitem__, chain.from_iterable(words)), np.int64, sizes.sum())
        if not len(flat):
            return sizes, np.zeros(0, np.uint64)
        count = len(flat) - SHINGLE_WORDS + 1
        key = np.ones(count, np.uint64)
        for step in range(SHINGLE_WORDS):
            key = chained(key, flat[step : step + count])
        shingles = np.maximum(filled - SHINGLE_WORDS + 1, 0)
        owner = np.repeat(np.arange(len(texts)), shingles)
        hashes = key[np.arange(len(owner)) + np.repeat(starts - (np.cumsum(shingles) - shingles), shingles)]
        order = np.lexsort((hashes, owner))
        owner, hashes = owner[order], hashes[order]
        first = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])))
        return np.bincount(owner[first], minlength=len(texts)), hashes[first]


def _set_hashes(sizes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """One number for each set, whatever text it came from; 0 for an empty one."""
    found = np.zeros(len(sizes), np.uint64)
    some = np.flatnonzero(sizes)
    if len(some):
        mixed = chained(hashes, np.ones(len(hashes), np.int64))
        found[some] = np.add.reduceat(mixed, np.cumsum(sizes)[some] - sizes[some])
    return found


def _parts(batches: Iterator[pa.RecordBatch], sets: ShingleSets) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """The rows in parts of a bounded size, each with its sets."""
    for batch in batches:
        texts, start, size = batch.column("text").to_pylist(), 0, 0
        for row, text in enumerate(texts, 1):
            size += len(text or "")
            if size > BLOCK_CHARS or row == len(texts):
                yield batch.slice(start, row - start), *sets.sets(texts[start:row])
                start, size = row, 0


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, sizes, hashes in _parts(batches, ShingleSets()):
        columns = [part.column("doc_id"), part.column("text_hash"), pa.array(sizes), pa.array(_set_hashes(sizes, hashes).view(np.int64))]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "n_shingles", "node"])


def _spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, sizes, hashes in _parts(batches, ShingleSets()):
        ends = pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32))
        lists = pa.ListArray.from_arrays(ends, pa.array(hashes.view(np.int64)))
        yield pa.RecordBatch.from_arrays([pa.array(_set_hashes(sizes, hashes).view(np.int64)), lists], ["node", "shingles"])


def _packed(group: np.ndarray, *values: np.ndarray) -> pa.RecordBatch:
    """One row for each group, whose numbers stand together, with its values as bytes."""
    cuts = [*_runs(group).tolist(), len(group)]
    packed = [pa.array([part[start:stop].tobytes() for start, stop in zip(cuts, cuts[1:], strict=False)], pa.binary()) for part in values]
    return pa.RecordBatch.from_arrays([pa.array(group[cuts[:-1]].astype(np.int64)), *packed], ["group", "one", "other"])


def _unpacked(table: pa.Table, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(b"".join(table.column(name).to_pylist()), kind) for name in ("one", "other")]


_PACKED = "group long, one binary, other binary"


def shared_shingles(docs: DataFrame, total: int) -> DataFrame:
    """How many shingles of each set also stand in another text: ``short`` (32 bits of its number) and ``shared``.

    ``total`` is the number of shingles of all texts together. Sets with equal short numbers are added up, and so
    are copies, so the count may be too high, but never too low.
    """
    groups = total // GROUP_SHINGLES + 1

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sizes, hashes in _parts(batches, ShingleSets()):
            owner = np.repeat(_set_hashes(sizes, hashes).astype(np.uint32), sizes)
            group = (hashes >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)
            order = np.argsort(group, kind="stable")
            yield _packed(group[order], hashes.astype(np.uint32)[order], owner[order])

    def count(table: pa.Table) -> pa.Table:
        hashes, owner = _unpacked(table, np.uint32)
        order = np.argsort(hashes, kind="stable")
        first = _runs(hashes[order])
        again = np.repeat(np.diff(np.append(first, len(order))) > 1, np.diff(np.append(first, len(order))))
        owner = np.sort(owner[order][again])
        first = _runs(owner)
        found = owner[first]
        return pa.Table.from_batches([_packed(found.astype(np.uint64) * np.uint64(groups) >> np.uint64(32), found, np.diff(np.append(first, len(owner))).astype(np.uint32))])

    def add_up(table: pa.Table) -> pa.Table:
        owner, counts = _unpacked(table, np.uint32)
        order = np.argsort(owner, kind="stable")
        first = _runs(owner[order])
        return pa.table({"short": owner[order][first].astype(np.int64), "shared": np.add.reduceat(counts[order].astype(np.int64), first)})

    counted = docs.select("text").mapInArrow(send, _PACKED).groupBy("group").applyInArrow(count, _PACKED)
    return counted.groupBy("group").applyInArrow(add_up, "short long, shared long")


def _alike(overlap: Column, one: Column, other: Column) -> Column:
    """Whether sets of these sizes are alike if they share ``overlap`` shingles."""
    return (100 + LEAST_PERCENT) * overlap >= LEAST_PERCENT * (one + other)


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The distance of each pair ``a``, ``b`` of sets, from 0 to 1, and whether they are alike."""
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("node").alias(side), F.col("shingles").alias(f"of_{side}")), side)
    overlap, sizes = F.size(F.array_intersect("of_a", "of_b")), (F.size("of_a"), F.size("of_b"))
    counted = pairs.select("a", "b", overlap.alias("overlap"), *(size.alias(f"n_{side}") for side, size in zip("ab", sizes, strict=True)))
    whole = F.col("n_a") + F.col("n_b") - F.col("overlap")
    return counted.select("a", "b", (1 - F.col("overlap") / whole).alias("distance"), _alike(F.col("overlap"), F.col("n_a"), F.col("n_b")).alias("alike"))


def index_lists(sets: DataFrame) -> DataFrame:
    """The index: each set under its rarest shingles that other sets share, with what may follow them.

    ``place`` is the shingle's position in the set's order, ``rest`` the number of shared shingles behind it.
    ``central`` is high for a set made of what many sets share: in a group of near copies, for the least changed one.
    """
    single = sets.select("node", F.explode("shingles").alias("shingle"))
    found = single.groupBy("shingle").agg(F.count("*").alias("sets")).filter("sets > 1")
    ordered = single.join(found, "shingle").groupBy("node").agg(F.sort_array(F.collect_list(F.struct("sets", "shingle"))).alias("shared"))
    ordered = ordered.join(sets.select("node", F.size("shingles").alias("n")), "node")
    length = F.size("shared") - F.ceil(F.col("n") * LEAST_PERCENT / 100).cast("int") + 1
    # The cosine between the set and the sum of all sets, but for a constant.
    central = F.aggregate("shared.sets", F.lit(0).cast("long"), lambda total, sets: total + sets) / F.sqrt("n")
    indexed = ordered.filter(length > 0).select("node", "n", central.alias("central"), F.size("shared").alias("m"), F.posexplode(F.slice("shared", F.lit(1), length)).alias("place", "one"))
    return indexed.select(F.col("one.shingle").alias("shingle"), "node", "n", "central", "place", (F.col("m") - F.col("place") - 1).alias("rest"))


def open_pairs(entries: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of listed sets in different groups that may be alike, once for each list that shows them."""
    blocks = entries.groupBy("shingle", "root", "block").agg(F.min("n").alias("least_n"), F.max("rest").alias("most_rest"))
    small = entries.filter("root != largest").select("shingle", *(F.col(name).alias(f"own_{name}") for name in ("node", "n", "rest", "root", "distance")))
    reach = _alike(F.least("own_rest", "most_rest") + 1, F.col("own_n"), F.col("least_n"))
    open_blocks = small.join(blocks, "shingle").filter((F.col("root") != F.col("own_root")) & reach).drop("least_n", "most_rest")
    pairs = open_blocks.join(entries.drop("place", "largest"), ["shingle", "root", "block"])
    # By the triangle inequality, sets that are alike are about as far from the head as each other.
    apart = F.coalesce(F.abs(F.col("own_distance") - F.col("distance")), F.lit(0.0)) > 1 - LEAST_PERCENT / 100 + 1e-9
    pairs = pairs.filter(_alike(F.least("own_rest", "rest") + 1, F.col("own_n"), F.col("n")) & ~apart)
    return pairs.select(F.least("own_node", "node").alias("a"), F.greatest("own_node", "node").alias("b"))


def similar_sets(sets: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between different ``sets`` (``node``, ``shingles``) that join all that are alike.

    Pairs that other links join already may be left out, so the links give the same groups as all alike pairs.
    """
    index = stored(index_lists(sets), "shingle-index")
    heads = index.groupBy("shingle").agg(F.max(F.struct("central", "node", "n")).alias("head"), F.count("*").alias("sets")).filter("sets > 1")
    listed = index.join(heads.drop("sets"), "shingle").select("*", F.col("head.node").alias("a"), F.col("head.n").alias("head_n"), F.col("head.central").alias("head_central")).drop("head")
    possible = _alike(F.least("n", "head_n"), F.col("n"), F.col("head_n")) & (F.col("node") != F.col("a"))
    first = listed.filter(possible).groupBy(F.col("node").alias("b")).agg(F.sort_array(F.collect_set(F.struct("head_central", "a")), asc=False).alias("heads"))
    first = first.select(F.explode(F.slice("heads.a", 1, FIRST_HEADS)).alias("a"), "b")
    near = stored(_compared(first, sets), "compared-with-heads")
    links = near.filter("alike").select("a", "b")

    roots = smallest_reachable(links)
    known = near.select("a", F.col("b").alias("node"), "distance")
    entries = listed.join(known, ["a", "node"], "left").join(roots, "node", "left").select(
        "shingle", "node", "n", "place", "rest", F.coalesce("root", "node").alias("root"), F.when(F.col("node") == F.col("a"), 0.0).otherwise(F.col("distance")).alias("distance")
    )
    counts = entries.groupBy("shingle", "root").agg(F.count("*").alias("sets"))
    # Of two sets in different groups one at least is not in the largest group of the list.
    largest = counts.groupBy("shingle").agg(F.max_by("root", F.struct("sets", "root")).alias("largest"), F.count("*").alias("groups")).filter("groups > 1")
    entries = stored(entries.join(largest.drop("groups"), "shingle").withColumn("block", F.floor(F.col("place") / BLOCK_PLACES)), "open-lists")
    pairs = open_pairs(entries).distinct()
    return links.union(_compared(pairs, sets).filter("alike").select("a", "b"))


def group_texts(docs: DataFrame) -> DataFrame:
    """Group the rows of ``docs`` (``doc_id``, ``text``) whose shingle sets are alike, also through other texts.

    Returns for each row ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id of its group. Texts with
    equal sets are one set. Null texts and texts without words have no shingles and stand alone.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    shape = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_hash long, n_shingles long, node long"
    texts = stored(docs.mapInArrow(_measured, shape), "shingle-counts")
    total = texts.agg(F.sum("n_shingles")).first()[0] or 0
    nodes = texts.filter("n_shingles > 0").groupBy("node", "n_shingles").agg(F.min(F.struct("doc_id", "text_hash")).alias("first"), F.min("doc_id").alias("id"))
    short = F.col("node").bitwiseAND(F.lit(0xFFFFFFFF))
    likely = nodes.join(shared_shingles(docs, total), short == F.col("short")).filter(100 * F.col("shared") >= LEAST_PERCENT * F.col("n_shingles"))
    likely = likely.select(F.col("first.doc_id").alias("of_id"), F.col("first.text_hash").alias("of_hash"))
    wanted = docs.join(likely, F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.col("text_hash") == F.col("of_hash")), "left_semi")
    sets = stored(wanted.select("text").mapInArrow(_spelled, "node long, shingles array<long>").dropDuplicates(["node"]), "shingle-sets")
    roots = smallest_reachable(similar_sets(sets))
    members = nodes.select("node", "id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = members.groupBy("root").agg(F.min("id").alias("component_id"))
    grouped = members.join(smallest, "root").select("node", "component_id")
    found = texts.join(grouped, "node", "left")
    return found.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of different five-word shingles of every document, and the smallest id of its group."""
    return group_texts(read_table(spark, tables_dir, "documents"))
