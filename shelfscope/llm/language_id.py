"""Language identification with unigram models over the pieces of a fixed public vocabulary.

Each language has a probability for every vocabulary piece. A word's probability in a language is the
sum over all ways to cut it into pieces, which a forward algorithm adds up without listing them. The
piece probabilities are learned the same way, from expected counts over all segmentations.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm.tables import drawn, fold, read_table, stored

PIECE_FILE = "piece_bpe_32k.model"
WORD_START = "▁"
UNDETERMINED = "und"
# A longer run without white space is scored in stretches of this many characters.
LONGEST_WORD = 64
# About the inverse of a character's probability; keeps products over a word near 1.
CHARACTER_SCALE = 12.0
REMEMBERED_WORDS = 300_000
# Texts whose words are held in memory together.
TEXTS_AT_ONCE = 250


def read_pieces(path: str) -> dict[str, int]:
    """The vocabulary's pieces of text and their ids; id 0 stands for a character without a piece."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return {
        model.id_to_piece(number): number
        for number in range(1, model.get_piece_size())
        if not model.is_control(number) and not model.is_byte(number)
    }


class PieceTree:
    """The vocabulary as a tree of characters, followed from every place of many words at once."""

    def __init__(self, pieces: dict[str, int]):
        nodes, keys, ids = {"": 0}, [], [-1]
        for piece, number in pieces.items():
            for stop in range(1, len(piece) + 1):
                if piece[:stop] not in nodes:
                    nodes[piece[:stop]] = len(ids)
                    keys.append(nodes[piece[: stop - 1]] << 21 | ord(piece[stop - 1]))
                    ids.append(-1)
            ids[nodes[piece]] = number
        order = np.argsort(keys)
        self.keys, self.children, self.ids = np.array(keys, np.int64)[order], order + 1, np.array(ids)

    def matches(self, characters: np.ndarray) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """For each length: the places at which pieces of that length start, the length, and the pieces' ids.

        The last character must be one that no piece has.
        """
        starts, nodes, length = np.arange(len(characters)), np.zeros(len(characters), np.int64), 0
        while len(starts):
            wanted = nodes << 21 | characters[starts + length]
            at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            known = self.keys[at] == wanted
            starts, nodes, length = starts[known], self.children[at[known]], length + 1
            whole = self.ids[nodes] >= 0
            yield starts[whole], length, self.ids[nodes[whole]]


class Lattice:
    """Every vocabulary piece at every place of many words: the edges that segmentations follow.

    Words have no white space and up to ``LONGEST_WORD`` characters. They stand one behind the other, each
    followed by a line end, so a place is one number; the line end's place is the end of its word.
    """

    def __init__(self, words: list[str], tree: PieceTree):
        text = "".join(word + "\n" for word in words)
        characters = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        self.sizes = np.fromiter(map(len, words), np.int64, len(words))
        self.lasts = np.cumsum(self.sizes + 1) - 1
        self.firsts = self.lasts - self.sizes
        self.places = len(characters)
        found = list(tree.matches(characters))
        without = np.ones(self.places, bool)  # characters that are no piece themselves
        without[self.lasts] = False
        for starts, length, _ in found[:1]:
            without[starts] = False
        alone = np.flatnonzero(without)
        found.append((alone, 1, np.zeros(len(alone), np.int64)))
        starts, ids = (np.concatenate([match[part] for match in found]) for part in (0, 2))
        lengths = np.repeat([length for _, length, _ in found], [len(match[0]) for match in found])
        within = (np.arange(self.places) - np.repeat(self.firsts, self.sizes + 1)).astype(np.uint8)
        order = np.argsort(within[starts], kind="stable")
        self.starts, self.stops, self.ids = starts[order], (starts + lengths)[order], ids[order]
        self.scale = CHARACTER_SCALE ** lengths[order]
        self.within = within

    def _steps(self, within: np.ndarray) -> list[slice]:
        """The stretches of equal values in a sorted array."""
        bounds = np.searchsorted(within, np.arange(int(within.max(initial=0)) + 2))
        return [slice(start, stop) for start, stop in zip(bounds[:-1], bounds[1:], strict=True)]

    def forward(self, weights: np.ndarray) -> np.ndarray:
        """Per place: the summed weight of all segmentations from the word's start to there.

        ``weights`` has a row for each edge, and may have a column for each of several models.
        """
        reached = np.zeros((self.places, *weights.shape[1:]))
        reached[self.firsts] = 1
        for edge in self._steps(self.within[self.starts]):
            # Edges from the same place of a word end at different ones, so no sum is lost.
            reached[self.stops[edge]] += reached[self.starts[edge]] * weights[edge]
        return reached

    def backward(self, weights: np.ndarray) -> np.ndarray:
        """Per place: the summed weight of all segmentations from there to the word's end."""
        left = np.zeros(self.places)
        left[self.lasts] = 1
        order = np.argsort(self.within[self.stops], kind="stable")
        for step in self._steps(self.within[self.stops[order]])[::-1]:
            edge = order[step]
            left[self.starts[edge]] += left[self.stops[edge]] * weights[edge]
        return left

    def log_totals(self, probabilities: np.ndarray) -> np.ndarray:
        """The log-probability of each word over all its segmentations, with a column for each row of ``probabilities``."""
        reached = self.forward(probabilities.T[self.ids] * self.scale[:, None])
        return np.log(reached[self.lasts]) - self.sizes[:, None] * np.log(CHARACTER_SCALE)

    def expected(self, probabilities: np.ndarray, times: np.ndarray) -> np.ndarray:
        """How often each piece is used on average, for words that occur ``times``."""
        weights = probabilities[self.ids] * self.scale
        reached, left = self.forward(weights), self.backward(weights)
        share = np.repeat(times / reached[self.lasts], self.sizes + 1)
        used = reached[self.starts] * weights * left[self.stops] * share[self.starts]
        return np.bincount(self.ids, used, len(probabilities))


@dataclass
class LanguageModel:
    """Piece probabilities, one row per language; the pieces themselves come from the vocabulary."""

    languages: list[str]
    probabilities: np.ndarray
    tree: PieceTree


def words_of(text: str) -> list[str]:
    """The words of a text, in lower case."""
    return text.lower().split()


def _stretches(word: str) -> list[str]:
    """A word as scored: marked at its start, in stretches of bounded length."""
    marked = WORD_START + word
    return [marked[at : at + LONGEST_WORD] for at in range(0, len(marked), LONGEST_WORD)]


def train(docs: DataFrame, pieces: dict[str, int], text: str = "text", lang: str = "lang", rounds: int = 3) -> LanguageModel:
    """Learn piece probabilities per language from the rows of ``docs`` that have a text and a language.

    Word counts per language are stored once. Each round adds up the expected piece counts over all
    segmentations of all words; what reaches the driver is one number per language and vocabulary piece.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter = Counter()
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                found.update((name, part) for word in words_of(value) for part in _stretches(word))
            yield pa.RecordBatch.from_pydict(
                {"lang": [key[0] for key in found], "word": [key[1] for key in found], "times": list(found.values())}
            )

    labelled = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    counts = labelled.mapInArrow(count, "lang string, word string, times long")
    words = stored(counts.groupBy("lang", "word").agg(F.sum("times").alias("times")), "language-words")
    languages = sorted(row.lang for row in words.select("lang").distinct().collect())
    size, tree = max(pieces.values()) + 1, PieceTree(pieces)
    probabilities = np.full((len(languages), size), 1 / size)
    for _ in range(rounds if languages else 0):
        given = probabilities

        def expect(batches: Iterator[pa.RecordBatch], given: np.ndarray = given) -> Iterator[pa.RecordBatch]:
            totals = np.zeros_like(given)
            for batch in batches:
                names = np.array(batch.column("lang").to_pylist())
                some, times = np.array(batch.column("word").to_pylist(), object), batch.column("times").to_numpy()
                for number, name in enumerate(languages):
                    own = names == name
                    if own.any():
                        totals[number] += Lattice(some[own].tolist(), tree).expected(given[number], times[own])
            number, piece = np.nonzero(totals)
            yield pa.RecordBatch.from_pydict({"number": number, "piece": piece, "times": totals[number, piece]})

        sums = words.mapInArrow(expect, "number long, piece long, times double").groupBy("number", "piece").agg(F.sum("times").alias("times"))
        found = sums.toArrow().to_pandas()
        expected = np.full_like(given, 0.1)  # so that no piece is impossible in a language
        expected[found["number"], found["piece"]] += found["times"]
        probabilities = expected / expected.sum(axis=1, keepdims=True)
    return LanguageModel(languages, probabilities, tree)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", lang_pred: str = "lang_pred", score: str = "score") -> DataFrame:
    """Add the likeliest language of each whole text and its probability among the model's languages.

    A text that is null or has no letter, or any text if the model knows no language, gets ``und`` and
    score 0. Of equally likely languages the first by name is taken. Existing columns with the new
    names are replaced; every row is kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # languages times a fixed vocabulary
    kept = docs.drop(lang_pred, score)
    schema = kept.withColumns({lang_pred: F.lit(""), score: F.lit(0.0)}).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        rows: dict[str, int] = {}
        logs = np.zeros((0, len(model.languages)))
        for batch in (whole.slice(at, TEXTS_AT_ONCE) for whole in batches for at in range(0, whole.num_rows, TEXTS_AT_ONCE)):
            texts = [value if model.languages and any(map(str.isalpha, value or "")) else "" for value in batch.column(text).to_pylist()]
            found = [words_of(value) for value in texts]
            if len(rows) > REMEMBERED_WORDS:
                rows, logs = {}, logs[:0]
            new = list(set().union(*found).difference(rows))
            for at in range(0, len(new), 20_000):
                some = new[at : at + 20_000]
                parts = [_stretches(word) for word in some]
                totals = Lattice([part for word in parts for part in word], model.tree).log_totals(model.probabilities)
                firsts = np.cumsum([0, *map(len, parts)])[:-1]
                rows.update(zip(some, range(len(rows), len(rows) + len(some)), strict=True))
                logs = np.concatenate([logs, np.add.reduceat(totals, firsts)])
            names, scores = [], []
            for words in found:
                if words:
                    total = logs[list(map(rows.__getitem__, words))].sum(axis=0)
                    names.append(model.languages[int(total.argmax())])
                    scores.append(float(1 / np.exp(total - total.max()).sum()))
                else:
                    names.append(UNDETERMINED)
                    scores.append(0.0)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())], [*batch.schema.names, lang_pred, score]
            )

    return kept.mapInArrow(run, schema)


def train_on_documents(
    docs: DataFrame, tokenizer_dir: str | None = None, train_rows: int = 10_000, language_rows: int = 2_500
) -> LanguageModel:
    """A model from about ``train_rows`` of the documents with a language outside the held-out fold.

    A language that would get fewer than about ``language_rows`` of them gets that many, or all it has, so a
    rare one is learned too. Rows are chosen by a hash of their text, so a rerun learns from the same ones.
    """
    pieces = read_pieces(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_FILE))
    known = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~F.coalesce(held_out(F.col("doc_id")), F.lit(False)))
    sizes = {row.lang: row.n for row in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    chosen = F.lit(False)
    for lang, size in sizes.items():
        share = min(1.0, max(train_rows / sum(sizes.values()), language_rows / size))
        chosen = chosen | ((F.col("lang") == lang) & drawn("text", share))
    return train(known.filter(chosen), pieces)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, to measure the model on."""
    return fold(doc_id, 4) == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, with whether it was held out from training.

    A null id counts as not held out.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = train_on_documents(docs)
    flagged = docs.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "text")
    return identify(flagged, model).select("doc_id", "held_out", "lang_pred", "score")


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str, least_score: float = 0.5) -> DataFrame:
    """The documents whose language the model tells; unchanged, in all their columns.

    Documents without a letter go, and those for which no language reaches ``least_score``. The model
    learns from the documents themselves.
    """
    model = train_on_documents(docs)
    # The text goes to Python once, not a second time inside its row.
    others = F.struct(*(name for name in docs.columns if name != "text")).alias("row")
    known = identify(docs.select(others, "text"), model)
    known = known.filter((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= least_score))
    return known.select(*(F.col("text") if name == "text" else F.col("row")[name].alias(name) for name in docs.columns))
