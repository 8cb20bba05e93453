"""Align the tokens of two tokenizers over the same texts, and count which ids meet across a corpus.

Both tokenizers cut the same bytes, so tokens are compared by the bytes they cover. Every token points to
the token of the other side that overlaps it and reaches farthest right; following the pointers by doubling
leads all tokens between two common cuts to the same last token, which labels their group.

How often two ids meet is counted over the whole corpus. Texts are handled in blocks of a bounded size. A
block lists each pair of ids once, and gets back the counts of its own pairs only, so neither the pairs of
the corpus nor those of one text have to fit anywhere as a whole.
"""

from __future__ import annotations

import os
import re
import uuid
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfscope.llm.tables import read_table, stored

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
# Characters of text whose tokens are aligned at a time, and whose pairs of ids make up a block.
ALIGNED_CHARS = 1_000_000
BLOCK_CHARS = 4_000_000
# Encoded stretches of text that a Python worker keeps for either side; beyond it, the memory starts anew.
REMEMBERED_STRETCHES = 300_000


class StretchTokens:
    """Encodes texts with a space before them, stretch by stretch.

    No token of either tokenizer goes from another character over to white space, so the stretches that begin
    with white space can be encoded apart, and one that was seen lately need not be encoded again.
    """

    stretches: re.Pattern
    bytes: list[bytes]

    def __init__(self) -> None:
        self.known: dict[str, bytes] = {}
        self.changed: set[str] = set()

    def encode_stretches(self, stretches: list[str]) -> list[list[int]]:
        raise NotImplementedError

    def encode(self, texts: list[str]) -> list[bytes | None]:
        """The ids of each text as unsigned 32-bit integers; None if their bytes are not those of the text."""
        if len(self.known) > REMEMBERED_STRETCHES:
            self.known.clear()
            self.changed.clear()
        parts = [self.stretches.findall(" " + text) for text in texts]
        new = list(set().union(*parts).difference(self.known))
        for stretch, ids in zip(new, self.encode_stretches(new), strict=True):
            self.known[stretch] = array("I", ids).tobytes()
            if b"".join([self.bytes[number] for number in ids]) != stretch.encode():
                self.changed.add(stretch)
        return [b"".join(map(self.known.__getitem__, found)) if self.changed.isdisjoint(found) else None for found in parts]


class ByteLevelTokens(StretchTokens):
    """A byte-level BPE tokenizer file."""

    stretches = re.compile(r"\s*\S+|\s+")

    def __init__(self, content: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one task, one core
        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        # Byte-level vocabularies write printable bytes as themselves and the others from U+0100 on.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [value for value in range(256) if value not in printable]
        byte = {chr(value): value for value in printable} | {chr(256 + at): value for at, value in enumerate(others)}
        self.bytes = [b""] * self.tokenizer.get_vocab_size()
        for token, number in self.tokenizer.get_vocab().items():
            self.bytes[number] = bytes(map(byte.__getitem__, token)) if byte.keys() >= set(token) else token.encode()

    def encode_stretches(self, stretches: list[str]) -> list[list[int]]:
        return [found.ids for found in self.tokenizer.encode_batch_fast(stretches, add_special_tokens=False)]


class PieceTokens(StretchTokens):
    """A sentence-piece model with byte fallback, which puts a space before each text by itself."""

    stretches = re.compile(" +[^ ]*")

    def __init__(self, content: bytes):
        super().__init__()
        self.model = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.space = self.model.piece_to_id("▁")
        self.bytes = [
            bytes([int(piece[3:5], 16)]) if self.model.is_byte(number) else piece.replace("▁", " ").encode()
            for number, piece in enumerate(map(self.model.id_to_piece, range(self.model.get_piece_size())))
        ]

    def encode_stretches(self, stretches: list[str]) -> list[list[int]]:
        # The model adds the first space again, but not to an empty text.
        encoded = self.model.encode([stretch[1:] for stretch in stretches], num_threads=1)
        return [ids or [self.space] for ids in encoded]


def group_labels(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of every token, given the ends of the left and the right tokens over the same bytes.

    Ends are in order and the last ones are equal. A group is named by its last right token.
    """
    over_left, over_right = np.searchsorted(right, left), np.searchsorted(left, right)
    last = left[over_right] == right
    right_places = len(left) + np.arange(len(right))
    successor = np.concatenate([len(left) + over_left, np.where(last, right_places, over_right)])
    while True:
        further = successor[successor]
        if np.array_equal(further, successor):
            return successor[: len(left)] - len(left), successor[len(left) :] - len(left)
        successor = further


@dataclass
class Alignment:
    """The aligned tokens of some texts: counts and groups of each, and their linked pairs of ids in order."""

    counts: np.ndarray  # a row for each text: left tokens, right tokens, groups, links
    groups: list[str]
    pairs: np.ndarray  # left id * 2**32 + right id, for each link


class Aligner:
    """Aligns the tokens of two tokenizers, text by text."""

    def __init__(self, left: ByteLevelTokens, right: PieceTokens):
        self.sides = (left, right)
        self.lengths = [np.array([len(token) for token in side.bytes], np.int64) for side in self.sides]
        # Each id as text with the mark that follows it: between ids, between sides, between groups.
        most = max(len(side.bytes) for side in self.sides)
        self.marked = np.array([[f"{number}{mark}" for number in range(most)] for mark in ",|;"], object)

    def align(self, texts: list[str | None]) -> Alignment:
        """Align whole texts. A null or empty text, or one that a side changes, has no tokens."""
        some = [at for at, text in enumerate(texts) if text]
        encoded = zip(some, *(side.encode([texts[at] for at in some]) for side in self.sides), strict=True)
        whole = [found for found in encoded if None not in found]
        counts = np.zeros((len(texts), 4), np.int64)
        if not whole:
            return Alignment(counts, [""] * len(texts), np.zeros(0, np.int64))
        rows, *tokens = zip(*whole, strict=True)
        rows = np.array(rows)
        ids = [np.frombuffer(b"".join(side), np.uint32).astype(np.int64) for side in tokens]
        for at, side in enumerate(tokens):
            counts[rows, at] = np.fromiter(map(len, side), np.int64, len(side)) // 4
        ends = [np.cumsum(lengths[own]) for lengths, own in zip(self.lengths, ids, strict=True)]
        text_ends = ends[0][np.cumsum(counts[rows, 0]) - 1]

        def per_text(places: np.ndarray) -> np.ndarray:
            """How many of these byte places end a piece of each text."""
            return np.diff(np.searchsorted(places, text_ends, "right"), prepend=0)

        labels = group_labels(*ends)
        counts[rows, 2] = per_text(ends[1][labels[1][np.diff(labels[1], prepend=-1) > 0]])
        # Between two neighbouring cuts of either side lies the overlap of exactly one pair of tokens.
        cuts = np.sort(np.concatenate(ends), kind="stable")
        cuts = cuts[np.diff(cuts, prepend=-1) > 0]
        counts[rows, 3] = per_text(cuts)
        pairs = ids[0][np.searchsorted(ends[0], cuts)] << 32 | ids[1][np.searchsorted(ends[1], cuts)]

        # Tokens in order of their groups, the left ones first, each with the mark that follows it.
        order = np.argsort(np.concatenate(labels), kind="stable")
        marks = [np.zeros(len(own), np.int64) for own in labels]
        for side, own in enumerate(labels):
            marks[side][np.append(own[1:] != own[:-1], True)] = side + 1
        written = self.marked[np.concatenate(marks), np.concatenate(ids)][order].tolist()
        stops = np.cumsum(counts[:, 0] + counts[:, 1]).tolist()
        groups = ["".join(written[start:stop])[:-1] for start, stop in zip([0, *stops], stops, strict=False)]
        return Alignment(counts, groups, pairs)


_aligners: dict[int, Aligner] = {}


def _aligner(key: int, files: tuple[str, bytes]) -> Aligner:
    """The worker's aligner for two vocabulary files, kept between tasks."""
    if key not in _aligners:
        _aligners.clear()
        _aligners[key] = Aligner(ByteLevelTokens(files[0]), PieceTokens(files[1]))
    return _aligners[key]


def _blocks(texts: list[str | None], most: int) -> Iterator[tuple[int, int]]:
    """Bounds of neighbouring rows whose texts have about ``most`` characters together, or one row."""
    start = size = 0
    for row, text in enumerate(texts):
        length = len(text or "")
        if size and size + length > most:
            yield start, row
            start, size = row, 0
        size += length
    if start < len(texts):
        yield start, len(texts)


def align_tokens(docs: DataFrame, byte_level: str, pieces: bytes, text: str = "text") -> DataFrame:
    """Align the tokens of a byte-level BPE file (its content) and a sentence-piece model on every whole text.

    Adds ``n_a`` and ``n_b``, the tokens of either side; ``n_groups``; ``n_links``, the pairs of tokens that
    overlap; ``groups``, all ids as ``a1,a2|b1;a3|b2,b3``; and, for ``with_link_counts``, ``block``, ``links``
    and, on the first row of a block, ``block_pairs`` and ``block_counts``. Null and empty texts, and texts
    that a tokenizer does not give back unchanged, have zeros and no groups. Existing columns of these names
    are replaced; every row is kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast((byte_level, pieces))  # two vocabulary files, of a fixed size
    key = hash((byte_level, pieces))
    shape = {
        "n_a": "long", "n_b": "long", "n_groups": "long", "n_links": "long", "groups": "string",
        "block": "string", "links": "binary", "block_pairs": "binary", "block_counts": "binary",
    }
    kept = docs.drop(*shape)
    schema = kept.withColumns({name: F.lit(None).cast(kind) for name, kind in shape.items()}).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(key, shared.value)
        for whole in batches:
            all_texts = whole.column(text).to_pylist()
            for first, last in _blocks(all_texts, BLOCK_CHARS):
                texts = all_texts[first:last]
                parts = [aligner.align(texts[start:stop]) for start, stop in _blocks(texts, ALIGNED_CHARS)]
                counts = np.concatenate([part.counts for part in parts])
                pairs, places, met = np.unique(np.concatenate([part.pairs for part in parts]), return_inverse=True, return_counts=True)
                links, stops = places.astype("<u4").tobytes(), np.cumsum(4 * counts[:, 3]).tolist()
                rest = [None] * (len(texts) - 1)
                columns = [
                    *(pa.array(counts[:, at]) for at in range(4)),
                    pa.array([value for part in parts for value in part.groups], pa.string()),
                    pa.array([uuid.uuid4().hex] * len(texts), pa.string()),
                    pa.array([links[start:stop] for start, stop in zip([0, *stops], stops, strict=False)], pa.binary()),
                    pa.array([pairs.astype("<i8").tobytes(), *rest], pa.binary()),
                    pa.array([met.astype("<i8").tobytes(), *rest], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays([*whole.slice(first, last - first).columns, *columns], [*whole.schema.names, *shape])

    return kept.mapInArrow(run, schema)


def _listed_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each pair of a block: its place in the block, both ids, and its links there."""
    for batch in batches:
        for block, pairs, met in zip(*(batch.column(name).to_pylist() for name in ("block", "block_pairs", "block_counts")), strict=True):
            pairs = np.frombuffer(pairs, "<i8")
            if len(pairs):
                columns = [np.arange(len(pairs), dtype=np.int32), (pairs >> 32).astype(np.int32), pairs.astype(np.int32), np.frombuffer(met, "<i8")]
                block = pa.array([0] * len(pairs), pa.int32()), pa.array([block])
                yield pa.RecordBatch.from_arrays([pa.DictionaryArray.from_arrays(*block).cast(pa.string()), *map(pa.array, columns)], ["block", "place", "a", "b", "n"])


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """Count over all of ``aligned`` how many links hold each pair of ids, and sum that up by text.

    ``aligned`` is a stored result of ``align_tokens``. Adds ``n_best``, the text's links whose count is the
    highest of their right id, ties included, and ``count_sum``, the counts of all its links together; the
    columns that only serve this step go.
    """
    work = ("block", "links", "block_pairs", "block_counts")
    blocks = aligned.filter(F.col("block_pairs").isNotNull()).select("block", "block_pairs", "block_counts")
    pairs = blocks.mapInArrow(_listed_pairs, "block string, place int, a int, b int, n long")
    totals = pairs.groupBy("a", "b").agg(F.sum("n").alias("total"))
    highest = totals.groupBy("b").agg(F.max("total").alias("highest"))  # one row for each right id at most
    judged = totals.join(F.broadcast(highest), "b").select("a", "b", "total", (F.col("total") == F.col("highest")).alias("best"))
    answers = pairs.select("block", "place", "a", "b").join(judged, ["a", "b"]).select(F.col("block").alias("of_block"), "place", "total", "best")

    kept = aligned.drop("n_best", "count_sum")
    names = [name for name in kept.columns if name not in work]
    schema = kept.select(*names, F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum")).schema

    def sum_up(texts: pa.Table, answers: pa.Table) -> pa.Table:
        places = answers.column("place").to_numpy()
        total, best = np.zeros(len(places), np.int64), np.zeros(len(places), np.int64)
        total[places], best[places] = answers.column("total").to_numpy(), answers.column("best").to_numpy()
        sums = np.zeros((2, len(texts)), np.int64)
        for row, links in enumerate(texts.column("links")):
            at = np.frombuffer(links.as_buffer(), "<u4")
            sums[:, row] = best[at].sum(), total[at].sum()
        return pa.Table.from_arrays([*(texts.column(name) for name in names), *map(pa.array, sums)], names=schema.names)

    # A block is bounded, and so are its texts and its answers.
    return kept.drop("block_pairs", "block_counts").groupBy("block").cogroup(answers.groupBy("of_block")).applyInArrow(sum_up, schema)


def document_alignments(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Align two public tokenizers on every document: its tokens, groups and links, and how common its links are.

    The tokenizer files lie in ``tokenizer_dir`` (default: the folder TOKENIZER_DIR names).
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_LEVEL_FILE), encoding="utf-8") as file:
        byte_level = file.read()
    with open(os.path.join(folder, PIECE_FILE), "rb") as file:
        pieces = file.read()
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = align_tokens(docs, byte_level, pieces).drop("text").withColumn("groups_sha256", digest).drop("groups")
    counted = with_link_counts(stored(aligned, "aligned-tokens"))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
