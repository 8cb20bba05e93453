"""Byte-level BPE: encode texts to token ids by replaying a vocabulary's merges, and decode them.

The merges are replayed over many words at once. An inverted index leads from the rank of a token
pair to the places in all words where that pair stands; the lowest rank is merged everywhere, and only
the neighbours of a merged pair are looked at again. Every distinct word of a batch of rows is
replayed once, however often it occurs.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm.tables import read_table

# The split pattern published with the rank files: each match is encoded by itself.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters with the Unicode property White_Space.
WHITE_SPACE = "\t-\r \x85\xa0  -     　"
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# Encoded stretches that a Python worker keeps between batches; beyond it, the memory starts anew.
REMEMBERED_STRETCHES = 400_000
# New stretches gathered before their merges are replayed, and the characters replayed at a time.
NEW_STRETCHES = 100_000
REPLAYED_CHARS = 1_000_000
# Places whose first pairs are looked up at a time.
NOTED_PLACES = 200_000
# Longer texts are read in parts.
PART_CHARS = 250_000


def read_ranks(lines: Iterable[str]) -> dict[bytes, int]:
    """The vocabulary of a rank file: one base64 token and its rank per line."""
    pairs = (line.split() for line in lines if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


class MergeReplay:
    """Applies the merges of a byte-level BPE vocabulary to many words at a time."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        # Every pair of tokens that merges to a token, as one number per pair, in order.
        pairs = sorted(
            (self._pair(left, right), rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if (left := ranks.get(token[:cut])) is not None and (right := ranks.get(token[cut:])) is not None
        )
        self.pairs = np.array([pair for pair, _ in pairs] + [np.iinfo(np.int64).max])
        self.merged = np.array([rank for _, rank in pairs] + [-1], np.int32)
        self.byte_ranks = np.array([ranks[bytes([value])] for value in range(256)], np.int32)

    @staticmethod
    def _pair(left, right):
        """One number for a pair of tokens; negative if either place holds no token."""
        return np.left_shift(left, 32, dtype=np.int64) | right

    def _merge_ranks(self, pairs: np.ndarray) -> np.ndarray:
        """The rank of the token that each pair merges to, or -1."""
        found = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[found] == pairs, self.merged[found], np.int32(-1))

    def encode_word(self, word: bytes) -> list[int]:
        """One word by itself: merge the leftmost pair of the lowest rank until none is left."""
        parts = [word[at : at + 1] for at in range(len(word))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(parts[at] + parts[at + 1], len(self.ranks)), at) for at in range(len(parts) - 1))
            if rank == len(self.ranks):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[part] for part in parts]

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """The token ids of each word, as little-endian unsigned 32-bit integers.

        A word that is itself a token gives that token.
        """
        lengths = np.array([len(word) + 1 for word in words], np.int64)  # one more place ends each word
        if not words:
            return []
        ends = np.cumsum(lengths)
        token = self.byte_ranks[np.frombuffer(b"\0".join(words) + b"\0", np.uint8)]
        token[ends - 1] = -1
        after, before = np.arange(1, len(token) + 1, dtype=np.int32), np.arange(-1, len(token) - 1, dtype=np.int32)
        owner = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
        alone: set[int] = set()

        places: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        order: list[int] = []

        def note(at: np.ndarray, pairs: np.ndarray, ranks: np.ndarray) -> None:
            """Add places and the pairs that stand there to the index, under the ranks they merge to."""
            some = np.flatnonzero(ranks >= 0)
            some = some[np.argsort(ranks[some], kind="stable")]
            at, pairs, ranks = at[some], pairs[some], ranks[some]
            cuts = [0, *(np.flatnonzero(np.diff(ranks)) + 1).tolist(), len(ranks)]
            for start, end in zip(cuts, cuts[1:], strict=False):
                if start < end:
                    rank = int(ranks[start])
                    if rank not in places:
                        places[rank] = []
                        heapq.heappush(order, rank)
                    places[rank].append((at[start:end], pairs[start:end]))

        for start in range(0, len(token) - 1, NOTED_PLACES):
            at = np.arange(start, min(start + NOTED_PLACES, len(token) - 1), dtype=np.int32)
            first = self._pair(token[at], token[at + 1])
            first[token[at + 1] < 0] = -1
            note(at, first, self._merge_ranks(first))
        while order:
            rank = heapq.heappop(order)
            noted = places.pop(rank)
            at = np.concatenate([places_of for places_of, _ in noted])
            pairs = np.concatenate([pairs_of for _, pairs_of in noted])
            # Keep places where the noted pair still stands, each once, from left to right.
            at = np.unique(at[(token[at] >= 0) & (self._pair(token[at], token[after[at]]) == pairs)])
            # Where places overlap, as in a run of one letter, the left one is merged.
            number = np.arange(len(at))
            overlaps = np.zeros(len(at), bool)
            overlaps[1:] = after[at[:-1]] == at[1:]
            at = at[(number - np.maximum.accumulate(np.where(overlaps, 0, number))) % 2 == 0]
            if not len(at):
                continue
            right = after[at]
            beyond = after[right]
            ahead = token[beyond]
            token[at], token[right] = rank, -2
            after[at] = beyond
            before[beyond[beyond < len(token)]] = at[beyond < len(token)]
            behind = before[at]

            on_right, on_left = self._pair(rank, token[beyond]), self._pair(token[behind], rank)
            on_right[token[beyond] < 0] = -1
            on_left[(behind < 0) | (token[behind] < 0)] = -1
            spots, made = np.concatenate([at, behind]), np.concatenate([on_right, on_left])
            ranks = self._merge_ranks(made)
            # A new pair of a lower rank goes before this rank's other places in its word, also if it
            # only stands until the place ahead is merged. Such words are rare and encoded alone.
            passing = np.where(ahead >= 0, self._merge_ranks(self._pair(rank, ahead)), -1)
            early = np.concatenate([spots[(ranks >= 0) & (ranks < rank)], at[(passing >= 0) & (passing < rank)]])
            for number in set(owner[early].tolist()):
                alone.add(number)
                token[ends[number] - lengths[number] : ends[number]] = -1
            note(spots, made, ranks)

        kept = token >= 0
        stops = np.cumsum(4 * np.bincount(owner[kept], minlength=len(words))).tolist()
        packed = token[kept].astype("<u4").tobytes()
        found = [packed[start:stop] for start, stop in zip([0, *stops], stops, strict=False)]
        for number in alone:
            found[number] = np.array(self.encode_word(words[number]), "<u4").tobytes()
        for number, rank in enumerate(map(self.ranks.get, words)):
            if rank is not None:
                found[number] = rank.to_bytes(4, "little")
        return found


class TextEncoder:
    """Encodes whole texts, replaying merges only for stretches of text not seen lately."""

    def __init__(self, ranks: dict[bytes, int]):
        self.replay = MergeReplay(ranks)
        self.split = regex.compile(SPLIT_PATTERN)
        # White space with the run of other characters after it. The split pattern never matches
        # across the end of such a stretch, so each can be encoded apart from its surroundings.
        self.stretches = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")
        self.stretch_end = re.compile(f"(?<=[^{WHITE_SPACE}])(?=[{WHITE_SPACE}])")
        # Stretches and the words they split into, together: a word that stands alone is split no further.
        self.encoded: dict[str, bytes] = {}

    def _parts(self, text: str) -> Iterator[str]:
        """The text in parts of about ``PART_CHARS`` characters that end where a stretch ends."""
        start = 0
        while len(text) - start > PART_CHARS and (end := self.stretch_end.search(text, start + PART_CHARS)):
            yield text[start : end.start()]
            start = end.start()
        yield text[start:] if start else text

    def _learn(self, new: set[str]) -> None:
        """Encode the stretches in ``new`` and remember them, a bounded number of bytes at a time."""
        stretches = list(new)
        stops = np.cumsum(np.fromiter(map(len, stretches), np.int64, len(stretches))) // REPLAYED_CHARS
        cuts = [0, *(np.flatnonzero(np.diff(stops)) + 1).tolist(), len(stretches)]
        for start, stop in zip(cuts, cuts[1:], strict=False):
            pieces = [self.split.findall(stretch) for stretch in stretches[start:stop]]
            words = list({word for found in pieces for word in found}.difference(self.encoded))
            self.encoded.update(zip(words, self.replay.encode_words([word.encode() for word in words]), strict=True))
            for stretch, found in zip(stretches[start:stop], pieces, strict=True):
                if len(found) > 1:
                    self.encoded[stretch] = b"".join([self.encoded[word] for word in found])

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's token ids as little-endian unsigned 32-bit integers; null counts as empty.

        New stretches are gathered over many parts of texts, replayed together, and looked up when the
        same parts are read again, so memory depends on the bounds above and not on the texts.
        """
        found: list[list[bytes]] = [[] for _ in texts]
        waiting: list[tuple[int, str]] = []
        new: set[str] = set()

        def finish() -> None:
            if new:
                self._learn(new)
                new.clear()
            for row, part in waiting:
                found[row].append(b"".join(map(self.encoded.__getitem__, self.stretches.findall(part))))
            waiting.clear()
            if len(self.encoded) > REMEMBERED_STRETCHES:
                self.encoded.clear()

        for row, text in enumerate(texts):
            for part in self._parts(text) if text else ():
                new.update(set(self.stretches.findall(part)).difference(self.encoded))
                waiting.append((row, part))
                if len(new) > NEW_STRETCHES:
                    finish()
        finish()
        return [parts[0] if len(parts) == 1 else b"".join(parts) for parts in found]


_encoders: dict[str, TextEncoder] = {}


def _encoder(key: str, ranks: dict[bytes, int]) -> TextEncoder:
    """The worker's encoder for a vocabulary, kept between tasks."""
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = TextEncoder(ranks)
    return _encoders[key]


def _slices(batch: pa.RecordBatch, column: str, most: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``most`` bytes of ``column``, or one row."""
    start = size = 0
    for row, length in enumerate(pc.binary_length(batch.column(column)).fill_null(0).to_pylist()):
        if size and size + length > most:
            yield batch.slice(start, row - start)
            start, size = row, 0
        size += length
    yield batch.slice(start)


def _decode(ids: bytes, tokens: dict[int, bytes]) -> bytes:
    return b"".join(map(tokens.__getitem__, memoryview(ids).cast("I"))) if ids else b""


def encode(
    docs: DataFrame, ranks: dict[bytes, int], text: str = "text", ids: str = "token_ids", decoded: str | None = None
) -> DataFrame:
    """Add ``ids``: the token ids of the whole text, as little-endian unsigned 32-bit integers.

    With ``decoded`` the ids are decoded again in the same pass and their bytes added under that name, to
    check the round trip. A null text counts as empty and gives no ids. Existing columns of these names are
    replaced; all other columns and every row, repeated ones included, stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # one vocabulary file, of a fixed size
    name = hashlib.sha256(b"\n".join(sorted(ranks, key=ranks.get))).hexdigest()
    added = [ids] if decoded is None else [ids, decoded]
    kept = docs.drop(*added)
    schema = kept.withColumns({column: F.lit(b"") for column in added}).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(name, shared.value)
        tokens = {rank: token for token, rank in shared.value.items()} if decoded else {}
        for whole in batches:
            for batch in _slices(whole, text):
                found = encoder.encode(batch.column(text).to_pylist())
                columns = [*batch.columns, pa.array(found, pa.binary())]
                if decoded:
                    columns.append(pa.array([_decode(packed, tokens) for packed in found], pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, *added])

    return kept.mapInArrow(run, schema)


def decode(docs: DataFrame, ranks: dict[bytes, int], ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """Add ``out``: the bytes that the token ids in ``ids`` stand for (null ids: no bytes).

    Decoded bytes are kept as binary, since a list of ids may end inside a character.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    kept = docs.drop(out)
    schema = kept.withColumn(out, F.lit(b"")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {rank: token for token, rank in shared.value.items()}
        for whole in batches:
            for batch in _slices(whole, ids):
                found = [_decode(value, tokens) for value in batch.column(ids).to_pylist()]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.binary())], [*batch.schema.names, out])

    return kept.mapInArrow(run, schema)


def vocabulary(tokenizer_dir: str | None = None) -> dict[bytes, int]:
    """The multilingual vocabulary in ``tokenizer_dir`` (default: the folder TOKENIZER_DIR names)."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE), encoding="ascii") as lines:
        return read_ranks(lines)


def encoding_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document: token count, and digests of the ids and decoded bytes.

    A null text counts as empty: no tokens, and the digests of no bytes.
    """
    ranks = vocabulary()
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return encode(docs, ranks, decoded="decoded").select(
        "doc_id",
        F.expr("octet_length(token_ids) div 4").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents with ``token_ids`` (little-endian unsigned 32-bit integers) and ``n_tokens``.

    Null and empty texts stay and have no tokens.
    """
    return encode(docs, vocabulary()).withColumn("n_tokens", F.expr("octet_length(token_ids) div 4"))
