"""Toxicity is told from words in their context; all texts here are made up."""

import math
import random

import numpy as np
import pytest

from shelfscope.llm import toxicity


def _texts(draw: random.Random, count: int) -> list[tuple[int, str]]:
    """Both classes hold the same words; only in toxic texts does "rotten" stand right before "apple"."""
    rows = []
    for number in range(count):
        words = [f"w{draw.randrange(300)}" for _ in range(draw.randint(20, 120))]
        toxic = number % 2
        for _ in range(2):
            at = draw.randrange(1, len(words) - 1)
            words[at:at] = ["rotten", "apple"] if toxic else ["rotten", f"w{draw.randrange(300)}", "apple"]
        rows.append((toxic, " ".join(words)))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    return toxicity.train(spark.createDataFrame(_texts(random.Random(1), 1200), "toxic int, text string"))


def test_expressions_of_ordinary_words_are_recognised(spark, model):
    rows = _texts(random.Random(2), 400)
    found = toxicity.score(spark.createDataFrame(rows, "toxic int, text string"), model).collect()
    assert np.mean([(row.score >= 0.5) == row.toxic for row in found]) >= 0.95


def test_a_pair_is_worth_its_smoothed_chances(spark):
    # In ordinary texts "a b" follows two different words, every other pair one.
    rows = [(0, "x a b"), (0, "y a b"), (0, "z a c"), (1, "a b"), (1, "b c")] * 8
    rows = [(toxic, text + " " * at) for at, (toxic, text) in enumerate(rows)]
    model = toxicity.train(spark.createDataFrame(rows, "toxic int, text string"))
    assert set(model.word_ids) == {"", "x", "y", "z", "a", "b", "c"}
    size, a, b = len(model.word_ratios), model.word_ids["a"], model.word_ids["b"]
    assert model.pairs.tolist() == [a * size + b]
    # Of 11 different pairs in either class, 2 end in b; 7 words and an unknown one get one more each.
    shared = 3 / 19
    # Ordinary texts have 8 different pairs: 3 end in a, 1 in each other word. 0.75 of each word's goes to the backoff.
    ordinary_word = (0.25 + (1 + 8 - 2.25 - 5 * 0.25) * shared) / 9
    # "a" is followed 3 times, and the discount leaves 1 of them, for b. Toxic texts lose all counts to the backoff.
    assert math.isclose(model.pair_ratios[0], math.log(shared / (1 / 4 + 3 / 4 * ordinary_word)))


def test_short_and_missing_texts_are_neutral(spark, model):
    rows = [(1, None), (2, ""), (3, " \n"), (4, "unheard")]
    found = {row.toxic: row.score for row in toxicity.score(spark.createDataFrame(rows, "toxic int, text string"), model).collect()}
    assert found[1] == found[2] == found[3] < 0.5 and found[4] < 0.5


def test_one_class_alone_makes_nothing_toxic(spark):
    texts = spark.createDataFrame([(1, f"word {at}") for at in range(20)], "toxic int, text string")
    assert all(row.score < 0.5 for row in toxicity.score(texts, toxicity.train(texts)).collect())
