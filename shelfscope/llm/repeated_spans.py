"""Remove long byte strings that a corpus holds more than once, with run-length compressed indexes.

A string of ``length`` bytes is assigned to an anchor: the place inside it whose short hash is lowest. Equal
strings have equal anchors and equal halves beside them, so only texts around equal halves can share a
string, and each set of them is indexed by itself. An index is the Burrows-Wheeler transform of the set, kept as runs: match lengths are
computed at the ends of runs only and streamed to all other places, for between them the end of the
longest match stays where it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm.tables import read_table, stored

LENGTH = 400
ANCHOR_BYTES = 32
# Texts are scanned in blocks of this many bytes, and sets are indexed together up to about this size.
SCAN_BYTES = 1 << 22
INDEX_BYTES = 1 << 16
# A half with more different surroundings than this would make too large an index. Its stretches are cut
# into single strings first, and then only equal ones meet.
MOST_IN_SET = 4_000
_END = 0xFF  # never a byte of UTF-8
_ODD = 0x9E3779B97F4A7C15


def _anchor_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``ANCHOR_BYTES`` bytes from each place, doubled up from single bytes."""
    hashes, width, factor = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(_ODD), 1, 0xD6E8FEB86659FD93
    while width < ANCHOR_BYTES:
        hashes = hashes[:-width] * np.uint64(factor) + hashes[width:]
        width, factor = 2 * width, factor * factor % (1 << 64)
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ hashes >> np.uint64(32)


def _lowest_ahead(values: np.ndarray, window: int) -> np.ndarray:
    """The lowest of the ``window`` values from each place."""
    width = 1
    while 2 * width <= window:
        values, width = np.minimum(values[:-width], values[width:]), 2 * width
    return np.minimum(values[: len(values) - (window - width)], values[window - width :])


def anchored_stretches(text: bytes, length: int = LENGTH) -> Iterator[tuple[int, int, int]]:
    """For runs of places whose strings share a half: a hash of the half, the first place and the end.

    The half lies behind the anchor, or before it for strings that reach less far behind. Together the
    runs cover every place at which a string of ``length`` bytes starts.
    """
    half = length // 2
    for first in range(0, len(text) - length + 1, SCAN_BYTES):
        data = np.frombuffer(text, np.uint8, min(SCAN_BYTES + length - 1, len(text) - first), first)
        hashes = _anchor_hashes(data)
        # The place in the low bits makes the leftmost of equal hashes the lowest.
        places = np.arange(len(hashes), dtype=np.uint64)
        ranked = hashes & ~np.uint64(2 * SCAN_BYTES - 1) | places
        anchors = _lowest_ahead(ranked, length - ANCHOR_BYTES + 1) & np.uint64(2 * SCAN_BYTES - 1)
        anchors = anchors.astype(np.int64)
        behind = anchors - np.arange(len(anchors)) <= half
        starts = np.flatnonzero(np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (behind[1:] != behind[:-1])]))
        ends = np.append(starts[1:], len(anchors))
        halves = anchors[starts] - np.where(behind[starts], 0, half)
        for start, end, at in zip((first + starts).tolist(), (first + ends).tolist(), (first + halves).tolist(), strict=True):
            yield xxhash.xxh3_64_intdigest(text[at : at + half]) - (1 << 63), start, end


def _suffix_order(data: np.ndarray) -> tuple[np.ndarray, list[tuple[int, np.ndarray]]]:
    """The suffixes of ``data`` in order, and for growing widths the rank of the bytes from each place."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    keys = np.zeros(len(data), np.uint64)
    for place in range(8):
        keys = keys << np.uint64(8) | padded[place : place + len(data)]
    width, levels = 8, []
    while True:
        order = np.argsort(keys)
        ranked = keys[order]
        steps = np.concatenate([[0], ranked[1:] != ranked[:-1]])
        ranks = np.empty(len(data), np.int64)
        ranks[order] = np.cumsum(steps) + 1
        levels.append((width, ranks))
        if ranks[order[-1]] == len(data):
            return order, levels
        # Three ranks side by side, or two large ones, order the bytes of as many times the width.
        bits = int(len(data)).bit_length()
        times = 3 if 3 * bits <= 64 else 2
        ahead = np.concatenate([ranks, np.zeros(2 * width, np.int64)]).astype(np.uint64)
        keys = ahead[: len(data)]
        for step in range(1, times):
            keys = keys << np.uint64(bits) | ahead[step * width : step * width + len(data)]
        width *= times


def _common_lengths(data: np.ndarray, levels: list[tuple[int, np.ndarray]], one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """How many bytes are equal from each place in ``one`` and the place beside it in ``other``."""
    common = np.zeros(len(one), np.int64)
    size = len(data)
    for width, ranks in reversed(levels):
        for _ in range(2):
            left, right = one + common, other + common
            inside = np.maximum(left, right) < size
            equal = inside & (ranks[np.minimum(left, size - 1)] == ranks[np.minimum(right, size - 1)])
            common[equal] += width
    for _ in range(7):
        left, right = one + common, other + common
        inside = np.maximum(left, right) < size
        common += inside & (data[np.minimum(left, size - 1)] == data[np.minimum(right, size - 1)])
        # Once a byte differs it is compared again without effect.
    return np.minimum(common, size - np.maximum(one, other))


def longest_matches(data: np.ndarray) -> np.ndarray:
    """For each place, the end of the longest string from there that also starts at another place.

    The lengths are worked out where a run of the Burrows-Wheeler transform begins or ends. Inside a run a
    suffix and its neighbours follow the same byte, so their match began at least one place earlier and
    ends where that one does.
    """
    order, levels = _suffix_order(data)
    before = data[order - 1]
    changes = np.flatnonzero(before[1:] != before[:-1])
    # Neighbours in order on both sides of each change, and of the suffix that has no byte before it.
    first = int(np.flatnonzero(order == 0)[0])
    changes = np.union1d(changes, [at for at in (first - 1, first) if 0 <= at < len(order) - 1]).astype(np.int64)
    upper, lower = order[changes], order[changes + 1]
    common = _common_lengths(data, levels, upper, lower)
    ends = np.arange(len(data))
    np.maximum.at(ends, upper, upper + common)
    np.maximum.at(ends, lower, lower + common)
    return np.maximum.accumulate(ends)


def repeated_starts(texts: list[bytes], copies: list[int], length: int = LENGTH) -> list[list[tuple[int, int]]]:
    """For each text, the runs of places from which ``length`` bytes also start elsewhere.

    Elsewhere is another place of the same text or of another one, or a further copy of the text.
    """
    data = np.frombuffer(bytes([_END]).join(texts) + bytes([_END]), np.uint8)
    sizes = np.array([len(text) for text in texts], np.int64)
    firsts = np.cumsum(sizes + 1) - sizes - 1
    repeated = longest_matches(data) - np.arange(len(data)) >= length
    found = []
    for first, size, many in zip(firsts.tolist(), sizes.tolist(), copies, strict=True):
        own = np.ones(size - length + 1, bool) if many > 1 else repeated[first : first + size - length + 1]
        edges = np.flatnonzero(np.diff(own.astype(np.int8), prepend=0, append=0))
        found.append(list(zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True)))
    return found


_PLACE = ("doc_id", "text_hash")
_SHAPE = "set_key long, digest long, start long, stop long"


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, int, bytes]]:
    """Every row's number in its batch and its text as bytes."""
    for batch in batches:
        for row, text in enumerate(batch.column("text").cast(pa.binary())):
            yield batch, row, text.as_py() or b""


def _rows(columns: dict[str, list], like: pa.Schema, kinds: dict[str, pa.DataType] | None = None) -> pa.RecordBatch:
    kinds = {"doc_id": like.field("doc_id").type if "doc_id" in like.names else None} | (kinds or {})
    return pa.RecordBatch.from_arrays([pa.array(values, kinds.get(name) or pa.int64()) for name, values in columns.items()], [*columns])


def _stretches(docs: DataFrame, length: int, wanted: str | None = None) -> DataFrame:
    """The stretches of every text, each with a digest of all bytes its strings cover.

    If ``wanted`` names a column of stretches, those are cut into single strings instead.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: dict[str, list] = {name: [] for name in ("doc_id", "text_hash", "set_key", "digest", "start", "stop")}
            for _, row, text in _texts([batch]):
                if wanted is None:
                    found = list(anchored_stretches(text, length))
                else:
                    starts = [at for part in batch.column(wanted)[row].as_py() or () for at in range(part["start"], part["stop"])]
                    found = [(xxhash.xxh3_64_intdigest(text[at : at + length], 1) - (1 << 63), at, at + 1) for at in starts]
                for key, start, stop in found:
                    columns["set_key"].append(key)
                    columns["digest"].append(xxhash.xxh3_64_intdigest(text[start : stop + length - 1]) - (1 << 63))
                    columns["start"].append(start)
                    columns["stop"].append(stop)
                for name in _PLACE:
                    columns[name].extend([batch.column(name)[row].as_py()] * len(found))
            yield _rows(columns, batch.schema)

    return docs.mapInArrow(run, f"doc_id {kind}, text_hash long, {_SHAPE}")


def _by_text(stretches: DataFrame, *columns: str) -> DataFrame:
    """One list ``parts`` of stretches for each text."""
    return stretches.groupBy(F.col("doc_id").alias("of_id"), F.col("text_hash").alias("of_hash")).agg(
        F.collect_list(F.struct(*columns)).alias("parts")
    )


def _join_texts(docs: DataFrame, parts: DataFrame) -> DataFrame:
    """Each text with its list of parts, null without any. All joins deal the texts alike, so Spark moves them once."""
    same = F.col("doc_id").eqNullSafe(F.col("of_id")) & F.col("text_hash").eqNullSafe(F.col("of_hash"))
    return docs.join(parts, same, "left").drop("of_id", "of_hash")


def _covered(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The bytes that the strings of each listed stretch cover."""
    for batch in batches:
        columns: dict[str, list] = {name: [] for name in ("set_key", "digest", "copies", "data")}
        for _, row, text in _texts([batch]):
            for part in batch.column("parts")[row].as_py() or ():
                for name in ("set_key", "digest", "copies"):
                    columns[name].append(part[name])
                columns["data"].append(text[part["start"] : part["stop"] + length - 1])
        yield _rows(columns, batch.schema, {"data": pa.binary()})


def _indexed(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The repeated places of each stretch; rows come in the order of ``set_key``."""
    held: list[tuple] = []
    size = 0

    def index() -> pa.RecordBatch:
        found = repeated_starts([row[3] for row in held], [row[2] for row in held], length) if held else []
        spans = [[{"first": first, "last": stop - 1} for first, stop in runs] for runs in found]
        kind = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
        columns = {"set_key": [row[0] for row in held], "digest": [row[1] for row in held], "spans": spans}
        return _rows(columns, pa.schema([]), {"spans": kind})

    for batch in batches:
        for row in zip(*(batch.column(name).to_pylist() for name in ("set_key", "digest", "copies", "data")), strict=True):
            if size > INDEX_BYTES and row[0] != held[-1][0]:
                yield index()
                held, size = [], 0
            held.append(row)
            size += len(row[3])
    yield index()


def _without(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """What is left of each text without the strings that start at the listed places."""
    for batch in batches:
        columns: dict[str, list] = {name: [] for name in ("kept", "n_removed", "n_spans")}
        for _, row, text in _texts([batch]):
            runs = sorted(
                (part["start"] + span["first"], part["start"] + span["last"] + length)
                for part in batch.column("parts")[row].as_py() or ()
                for span in part["spans"]
            )
            kept, at, removed, spans = [], 0, 0, 0
            for start, stop in runs:
                if start > at or not spans:
                    kept.append(text[at:start])
                    spans += 1
                    removed += stop - start
                elif stop > at:
                    removed += stop - at
                at = max(at, stop)
            columns["kept"].append(b"".join([*kept, text[at:]]))
            columns["n_removed"].append(removed)
            columns["n_spans"].append(spans)
        made = _rows(columns, batch.schema, {"kept": pa.binary()})
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text"), *made.columns], ["doc_id", "text", *made.schema.names])


def remove_repeated(docs: DataFrame, length: int = LENGTH, most_in_set: int = MOST_IN_SET) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts anywhere else.

    ``docs`` has ``doc_id`` and ``text``; texts are judged as UTF-8 bytes, null as empty, and no string
    crosses from one text to another. Returns ``doc_id``, ``text``, ``kept`` (the remaining bytes),
    ``n_removed`` and ``n_spans`` (the number of runs removed), one row per row of ``docs``. Every copy of a
    repeated string goes, also the first.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    stretches = stored(_stretches(texts, length), "stretches")
    repeated = stretches.groupBy("set_key").agg(F.count("*").alias("n")).filter("n > 1").select("set_key")
    likely = stored(stretches.join(repeated, "set_key", "left_semi"), "likely-stretches")
    kinds = likely.select("set_key", "digest").distinct().groupBy("set_key").agg(F.count("*").alias("n"))
    large = stored(kinds.filter(F.col("n") > most_in_set).select("set_key"), "large-sets")
    if not large.isEmpty():
        cut = _join_texts(texts, _by_text(likely.join(large, "set_key", "left_semi"), "start", "stop"))
        single = stored(_stretches(cut, length, "parts"), "single-strings")
        likely = likely.join(large, "set_key", "left_anti").unionByName(single)

    # Equal stretches are indexed once, with the number of their copies.
    place = F.struct("doc_id", "text_hash", "start", "stop")
    kinds = likely.groupBy("set_key", "digest").agg(F.count("*").alias("copies"), F.min(place).alias("place"))
    chosen = _by_text(kinds.select("set_key", "digest", "copies", "place.*"), "set_key", "digest", "copies", "start", "stop")
    data = _join_texts(texts, chosen).mapInArrow(lambda rows: _covered(rows, length), "set_key long, digest long, copies long, data binary")
    indexed = data.repartition("set_key").sortWithinPartitions("set_key").mapInArrow(
        lambda rows: _indexed(rows, length), "set_key long, digest long, spans array<struct<first long, last long>>"
    )
    found = likely.join(indexed.filter("size(spans) > 0"), ["set_key", "digest"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    return _join_texts(texts, _by_text(found, "start", "spans")).mapInArrow(
        lambda rows: _without(rows, length), f"doc_id {kind}, text string, kept binary, n_removed long, n_spans long"
    )


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that the corpus repeats."""
    found = remove_repeated(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return found.select("doc_id", size.alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
