"""Toxicity scores from two Kneser-Ney language models, one of toxic and one of ordinary texts.

Each model gives the chance of a word after the one before it. Rare pairs back off to how many different words
a word follows in the class, and rare words to how many they follow in either class, so an expression that is
rare in one class is judged by how it is used anywhere. Texts are compared by the log-likelihood ratio of the
two models: its mean over all words, so a long text is not more toxic for its length, and its two highest
values, because a few insults hardly move the mean of a long text.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm.tables import drawn, fold, read_table, stored

# Taken off the counts of words and of pairs and given to the backoff, for ordinary and toxic texts. The larger
# one asks for more than a few chance meetings before an expression speaks for the toxic class.
WORD_DISCOUNTS = (0.75, 3.0)
PAIR_DISCOUNTS = (1.0, 3.0)
REMEMBERED_WORDS = 300_000
_EDGES = string.punctuation + string.whitespace
_FEATURES = ("highest", "second", "mean")


def words_of(text: str | None) -> list[str]:
    """The words of a text, in lower case; punctuation is cut off later, once per distinct word."""
    return text.lower().split() if text else []


@dataclass
class ToxicityModel:
    """Log-likelihood ratios, toxic to ordinary. Number 0 stands for an unknown word.

    ``pair_ratios`` belong to ``pairs``, the sorted numbers ``before * len(word_ratios) + word``. Any other
    pair has the sum of ``backoff_ratios[before]`` and ``word_ratios[word]``. ``weights`` and ``offset`` turn
    the ratios of a text into the log-odds that it is toxic.
    """

    word_ids: dict[str, int]
    word_ratios: np.ndarray
    backoff_ratios: np.ndarray
    pairs: np.ndarray
    pair_ratios: np.ndarray
    weights: tuple[float, ...] = (1.0, 3.0, 1.0)
    offset: float = -8.0

    def ids(self, words: list[str], known: dict[str, int]) -> np.ndarray:
        """Word numbers, 0 for an unknown word; ``known`` remembers words as written."""
        for word in set(words).difference(known):
            known[word] = self.word_ids.get(word.strip(_EDGES), 0)
        return np.fromiter(map(known.__getitem__, words), np.int64, len(words))

    def ratios(self, ids: np.ndarray) -> np.ndarray:
        """The log-likelihood ratio of each word of a text, given the word before it."""
        before = np.append(self.word_ids.get("", 0), ids[:-1])
        found = self.backoff_ratios[before] + self.word_ratios[ids]
        if len(self.pairs):
            keys = before * len(self.word_ratios) + ids
            at = np.searchsorted(self.pairs, keys).clip(max=len(self.pairs) - 1)
            found = np.where(self.pairs[at] == keys, self.pair_ratios[at], found)
        return found

    def features(self, ids: np.ndarray) -> tuple[float, float, float]:
        """The two highest ratios of a text and the mean of all; 0 for those that a short text lacks."""
        if not len(ids):
            return 0.0, 0.0, 0.0
        ratios = self.ratios(ids)
        second, highest = np.partition(ratios, -2)[-2:] if len(ratios) > 1 else (0.0, ratios[0])
        return float(highest), float(second), float(ratios.mean())


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct runs of three words by class; the first one as a hash, 0 where a text begins."""
    for batch in batches:
        found = set()
        for toxic, text in zip(batch.column("toxic").to_pylist(), batch.column("text").to_pylist(), strict=True):
            words = ["", *(word.strip(_EDGES) for word in words_of(text))]
            firsts = [0, *(xxhash.xxh3_64_intdigest(word) >> 1 for word in words[:-2])]
            found.update(zip([toxic] * (len(words) - 1), firsts, words[:-1], words[1:], strict=True))
        columns = zip(*found, strict=True) if found else ((), (), (), ())
        types = (pa.int64(), pa.int64(), pa.string(), pa.string())
        yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(columns, types, strict=True)], ["toxic", "first", "before", "word"])


def train(texts: DataFrame) -> ToxicityModel:
    """Learn from ``texts``, a bounded sample of rows with ``toxic`` (0 or 1) and ``text``.

    A pair of words counts once for each different word before it, and a word once for each different word
    that it follows, so a text that is copied many times does not count more. Three quarters of the rows give
    the counts; the rest set the weights, so that they hold for texts that the counts have not seen. Without
    texts of both classes every text scores below one half.
    """
    part = F.pmod(F.xxhash64("text"), F.lit(4))
    texts = texts.select(F.col("toxic").cast("long").alias("toxic"), "text")
    runs = texts.filter(part != 0).mapInArrow(_runs, "toxic long, first long, before string, word string").distinct()
    seen = stored(runs.groupBy("before", "word").agg(*(F.count_if(F.col("toxic") == side).alias(f"n{side}") for side in (0, 1))), "word-pairs")
    kept = {side: F.greatest(F.col(f"n{side}") - discount, F.lit(0.0)) for side, discount in enumerate(PAIR_DISCOUNTS)}

    words = seen.groupBy("word").agg(*(F.count_if(F.col(f"n{side}") > 0).alias(f"words{side}") for side in (0, 1)), F.count("*").alias("contexts"))
    before = seen.groupBy(F.col("before").alias("word")).agg(
        *(F.sum(f"n{side}").alias(f"all{side}") for side in (0, 1)), *(F.sum(kept[side]).alias(f"kept{side}") for side in (0, 1))
    )
    words = words.join(before, "word", "full").na.fill(0).toArrow().to_pandas()  # at most the words of the sample
    word_ids = dict(zip(words["word"], range(1, len(words) + 1), strict=True))
    # Pairs that no discount leaves anything of have the value of the backoff.
    pairs = seen.filter((kept[0] > 0) | (kept[1] > 0)).toArrow().to_pandas()
    if not (words[["words0", "words1"]].sum() > 0).all():
        nothing = np.zeros(len(words) + 1)
        return ToxicityModel(word_ids, nothing, nothing, np.zeros(0, np.int64), np.zeros(0))

    before, word = (pairs[name].map(word_ids).to_numpy(np.int64) for name in ("before", "word"))
    # The shared backoff: in how many contexts a word stands in either class.
    shared = np.append(1, 1 + words["contexts"]) / (1 + len(words) + words["contexts"].sum())
    of_words, of_backoff, of_pairs = [], [], []
    for side in (0, 1):
        own = np.append(0, words[f"words{side}"])
        left = np.maximum(own - WORD_DISCOUNTS[side], 0)
        chance = (left + (1 + own.sum() - left.sum()) * shared) / (1 + own.sum())
        total = 1 + np.append(0, words[f"all{side}"])
        backoff = (total - np.append(0, words[f"kept{side}"])) / total
        pair_kept = np.maximum(pairs[f"n{side}"].to_numpy() - PAIR_DISCOUNTS[side], 0)
        of_words.append(np.log(chance))
        of_backoff.append(np.log(backoff))
        of_pairs.append(np.log(pair_kept / total[before] + backoff[before] * chance[word]))
    keys = before * (len(words) + 1) + word
    order = np.argsort(keys)
    model = ToxicityModel(word_ids, of_words[1] - of_words[0], of_backoff[1] - of_backoff[0], keys[order], (of_pairs[1] - of_pairs[0])[order])

    rest = _with_features(texts.filter(part == 0), model, "text", "ratios").select("toxic", "ratios.*").toArrow().to_pandas()
    model.weights, model.offset = _fit_weights(rest)
    return model


def _fit_weights(rest: pd.DataFrame) -> tuple[tuple[float, ...], float]:
    """Weights and offset of a logistic curve over the ratios of texts, by damped Newton steps."""
    if rest["toxic"].nunique() < 2:
        return ToxicityModel.weights, ToxicityModel.offset
    x = np.column_stack([rest[list(_FEATURES)], np.ones(len(rest))])
    y = rest["toxic"].to_numpy(float)
    found = np.zeros(x.shape[1])
    for _ in range(60):
        chance = 1 / (1 + np.exp(-np.clip(x @ found, -30, 30)))
        curve = (x * (chance * (1 - chance))[:, None]).T @ x + 1e-2 * np.eye(len(found))
        found = found + np.clip(np.linalg.solve(curve, x.T @ (y - chance) - 1e-2 * found), -2, 2)
    return tuple(map(float, found[:-1])), float(found[-1])


def _with_features(docs: DataFrame, model: ToxicityModel, text: str, out: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the rows it was trained on
    shape = pa.struct([(name, pa.float64()) for name in _FEATURES])
    schema = docs.withColumn(out, F.struct(*(F.lit(0.0).alias(name) for name in _FEATURES))).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known = shared.value, {}
        for batch in batches:
            if len(known) > REMEMBERED_WORDS:
                known.clear()
            found = [dict(zip(_FEATURES, model.features(model.ids(words_of(value), known)), strict=True)) for value in batch.column(text).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, shape)], [*batch.schema.names, out])

    return docs.mapInArrow(run, schema)


def score(docs: DataFrame, model: ToxicityModel, text: str = "text", out: str = "score") -> DataFrame:
    """Add ``out``: how likely each whole text is toxic, from 0 to 1.

    A null or empty text has no word that speaks for either class and scores as a neutral one. An
    existing column named ``out`` is replaced; every row is kept.
    """
    odds = sum((F.col(out)[name] * weight for name, weight in zip(_FEATURES, model.weights, strict=True)), F.lit(model.offset))
    return _with_features(docs.drop(out), model, text, out).withColumn(out, 1 / (1 + F.exp(-odds)))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training, to measure the model on."""
    return F.coalesce(fold(doc_id, 5) == 0, F.lit(False))


def training_texts(docs: DataFrame, labels: DataFrame, class_rows: int) -> DataFrame:
    """About ``class_rows`` labelled texts of each class, none of them held out, chosen by a hash."""
    known = labels.select("doc_id", "toxic").dropna().distinct().filter(~held_out(F.col("doc_id")))
    sizes = {row.toxic: row.n for row in known.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    chosen = F.lit(False)
    for side in (0, 1):
        share = min(1.0, class_rows / max(1, sizes.get(side, 0)))
        chosen = chosen | ((F.col("toxic") == side) & drawn("doc_id", share))
    sample = F.broadcast(known.filter(chosen))  # at most about twice class_rows ids
    return docs.select("doc_id", "text").filter(F.col("text").isNotNull()).join(sample, "doc_id").select("toxic", "text")


def document_toxicity(spark: SparkSession, tables_dir: str, class_rows: int = 8_000) -> DataFrame:
    """Score every document for toxicity, with the label it would get at a threshold of one half.

    The models learn from about ``class_rows`` labelled documents of each class.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = train(training_texts(docs, read_table(spark, tables_dir, "labels"), class_rows))
    scored = score(docs, model).drop("text")
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
