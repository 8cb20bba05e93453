"""Remove passages of several lines that a corpus repeats, wherever they stand in a document.

Texts are cut into chunks of lines where a rolling hash over the last lines says so. The same lines are cut
alike wherever they stand, so long passages are found as whole chunks. What is left of a passage at its ends,
and passages shorter than a chunk, are found by looking up every two neighbouring lines outside these chunks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm.tables import marked, read_table, stored

# Shorter passages, such as a signature, are left where they are.
LEAST_PASSAGE_CHARS = 80
# A chunk ends where the rolling hash of so many lines is a multiple of ``CHUNK_LINES``, its usual length.
ROLLING_LINES = 3
CHUNK_LINES = 8
_BASE, _MASK = 0x9E3779B97F4A7C15, (1 << 64) - 1
# ``number`` counts the lines of a text; a pair lies in ``chunk`` and, by its second line, in ``next_chunk``.
_SPAN = ("number", "start", "stop", "chunk", "next_chunk", "digest")


def lines_of(text: str | None) -> list[tuple[int, int]]:
    """Start and end, in characters, of every line; blank lines are passed over."""
    spans, at = [], 0
    for line in text.splitlines(keepends=True) if text else []:
        if not line.isspace():
            spans.append((at, at + len(line)))
        at += len(line)
    return spans


def chunks_of(hashes: list[int]) -> list[int]:
    """The chunk of every line, by the hashes of the lines; all chunks but the last have two lines or more."""
    chunks, chunk, size, rolling = [], 0, 0, 0
    leaves = pow(_BASE, ROLLING_LINES, 1 << 64)
    for at, value in enumerate(hashes):
        gone = hashes[at - ROLLING_LINES] * leaves if at >= ROLLING_LINES else 0
        rolling = (rolling * _BASE + value - gone) & _MASK
        chunks.append(chunk)
        size += 1
        if size > 1 and (rolling >> 32) % CHUNK_LINES == 0:
            chunk, size = chunk + 1, 0
    return chunks


def passages(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Repeated pairs that share lines joined to whole passages; those under ``LEAST_PASSAGE_CHARS`` go."""
    found: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if found and start < found[-1][1]:
            found[-1] = (found[-1][0], max(stop, found[-1][1]))
        else:
            found.append((start, stop))
    return [(start, stop) for start, stop in found if stop - start >= LEAST_PASSAGE_CHARS]


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The place and digest of each chunk (``whole``) and of each pair of neighbouring lines."""
    for batch in batches:
        rows, found = [], []
        for row, text in enumerate(batch.column("text").to_pylist()):
            lines = lines_of(text)
            chunks = chunks_of([xxhash.xxh3_64_intdigest(text[start:stop].strip()) for start, stop in lines])
            begins = [at for at, chunk in enumerate(chunks) if not at or chunk != chunks[at - 1]]
            ranges = [(True, begin, end - 1) for begin, end in pairwise([*begins, len(lines)]) if end - begin > 1]
            ranges += [(False, at, at + 1) for at in range(len(lines) - 1)]
            for whole, at, last in ranges:
                start, stop = lines[at][0], lines[last][1]
                digest = xxhash.xxh3_64_intdigest(text[start:stop].strip()) - (1 << 63)
                found.append((at, start, stop, chunks[at], chunks[last], digest, whole))
            rows += [row] * len(ranges)
        columns = zip(*found, strict=True) if found else [()] * 7
        types = [pa.int64()] * len(_SPAN) + [pa.bool_()]
        arrays = [pa.array(values, kind) for values, kind in zip(columns, types, strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("text_id").take(pa.array(rows, pa.int64())), *arrays], ["text_id", *_SPAN, "whole"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of each of the places listed in ``spans``."""
    for batch in batches:
        rows, spans, texts = [], [], []
        for row, (text, listed) in enumerate(zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True)):
            rows += [row] * len(listed)
            spans += listed
            texts += [text[span["start"] : span["stop"]].strip() for span in listed]
        places = [pa.array([span[name] for span in spans], pa.int64()) for name in _SPAN]
        keys = batch.column("text_id").take(pa.array(rows, pa.int64()))
        yield pa.RecordBatch.from_arrays([keys, *places, pa.array(texts, pa.string())], ["text_id", *_SPAN, "lines"])


def _by_text(spans: DataFrame, name: str, *columns: str) -> DataFrame:
    return stored(spans.groupBy("text_id").agg(F.collect_set(F.struct(*columns)).alias("spans")), name)


def _repeated(source: DataFrame, spans: DataFrame, name: str) -> DataFrame:
    """Those of ``spans`` whose lines also stand at an earlier place, with the first such place."""
    # Only places whose digest occurs again need their texts, which are most of the data.
    shared = spans.groupBy("digest").agg(F.count("*").alias("n")).filter("n > 1").select("digest")
    likely = _by_text(spans.join(shared, "digest", "left_semi"), f"likely-{name}", *_SPAN)
    shape = source.select("text_id", *(F.lit(0).cast("long").alias(column) for column in _SPAN), F.lit("").alias("lines")).schema
    texts = marked(source, likely, "text_id").filter("listed").join(likely, "text_id").select("text_id", "text", "spans").mapInArrow(_texts, shape)
    texts = stored(texts.withColumn("place", F.struct("text_id", *_SPAN[:-1])), f"{name}-texts")
    # Grouping by the text itself compares the bytes of places with equal digests.
    first = texts.groupBy("digest", "lines").agg(F.min("place").alias("first"))
    return stored(texts.join(first, ["digest", "lines"]).filter("place != first").select("place.*", "first"), f"repeated-{name}")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, removed = [], []
        for text, spans in zip(batch.column("row").field("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
            cuts = passages([(span["start"], span["stop"]) for span in spans or ()])
            if cuts:
                text = "".join(text[before:start] for before, start in zip([0, *(stop for _, stop in cuts)], [*(start for start, _ in cuts), None], strict=True))
            texts.append(text)
            removed.append(len(cuts))
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string()), pa.array(removed, pa.int32())], ["row", "text", "n_removed"])


def _without(spans: DataFrame, others: DataFrame, **keys: str) -> DataFrame:
    """``spans`` without those whose columns, named by the values of ``keys``, equal the columns of a row of ``others``."""
    others = others.select(*(F.col(theirs).alias(f"other_{theirs}") for theirs in keys)).distinct()
    same = [F.col(ours) == F.col(f"other_{theirs}") for theirs, ours in keys.items()]
    return spans.join(others, same, "left_anti")


def _with_first_kept(pairs: DataFrame, chunks: DataFrame) -> DataFrame:
    """Those of the repeated ``pairs`` that can go while the first places of all that goes stay whole."""
    firsts = chunks.select("first.*")
    for chunk in ("chunk", "next_chunk"):
        pairs = _without(pairs, firsts, text_id="text_id", chunk=chunk)
        pairs = _without(pairs, chunks, text_id="first.text_id", chunk=f"first.{chunk}")
    # A pair that goes takes a line from the pairs before and after it, but of three equal lines the middle one stays.
    own = (F.col("first.text_id") == F.col("text_id")) & (F.col("first.number") == F.col("number") - 1)
    beside = F.when(own, F.array(F.col("number") + 1)).otherwise(F.array(F.col("number") - 1, F.col("number") + 1))
    return _without(pairs, pairs.select("text_id", F.explode(beside).alias("number")), text_id="first.text_id", number="first.number")


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Cut passages of two or more lines that also stand earlier out of the texts of ``docs`` (``doc_id``, ``text``, any others).

    Whatever goes, a chunk or two neighbouring lines, still stands whole at its first place by id and
    position. Lines count as repeated only if their texts are equal byte by byte, apart from white space
    around each place. Returns ``row``, the unchanged row as a struct; ``text``, what is left; and
    ``n_removed``, the number of passages cut. A null text stays null. Rows equal in id and text are
    treated alike.
    """
    text_id = F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("text_id")
    source = docs.select(text_id, "text")
    shape = source.select("text_id", *(F.lit(0).cast("long").alias(column) for column in _SPAN), F.lit(True).alias("whole")).schema
    spans = stored(source.mapInArrow(_spans, shape), "line-spans")

    chunks = _repeated(source, spans.filter("whole"), "chunks")
    # Pairs inside a chunk that goes have an earlier place too and need no look-up.
    pairs = spans.filter("NOT whole").withColumn("inside", F.when(F.col("chunk") == F.col("next_chunk"), F.col("chunk")))
    pairs = _repeated(source, _without(pairs, chunks, text_id="text_id", chunk="inside"), "pairs")
    pairs = _with_first_kept(pairs, chunks)
    # Of three equal lines in a row the middle one belongs to the first pair and stays.
    overlaps = F.col("first.text_id") == F.col("text_id")
    pairs = pairs.withColumn("start", F.when(overlaps, F.greatest("start", "first.stop")).otherwise(F.col("start")))
    gone = chunks.select("text_id", "start", "stop").unionByName(pairs.select("text_id", "start", "stop"))
    cuts = _by_text(gone, "cuts", "start", "stop")
    # Most texts lose nothing: they stay where they are and need no Python, whose batches take memory beside the heap.
    found = marked(docs.select(F.struct("*").alias("row"), text_id), cuts, "text_id")
    untouched = found.filter("NOT listed").select("row", "row.text", F.lit(0).alias("n_removed"))
    joined = found.filter("listed").join(cuts, "text_id", "left").select("row", "spans")
    return joined.mapInArrow(_cut, untouched.schema).union(untouched)


def deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without repeated passages, and how many passages and characters were cut."""
    found = remove_repeated_passages(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    cut = F.coalesce(F.length("row.text") - F.length("text"), F.lit(0))
    return found.select("row.doc_id", "text", F.col("n_removed").cast("long").alias("n_removed"), cut.cast("long").alias("n_chars_removed"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents without repeated passages; one of which nothing but white space is left goes."""
    found = remove_repeated_passages(docs).filter((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
    return found.select(*(F.col("text") if name == "text" else F.col("row")[name].alias(name) for name in docs.columns))
