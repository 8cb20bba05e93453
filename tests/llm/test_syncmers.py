"""Fingerprints from closed syncmers; all texts are made up."""

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from shelfscope.llm.syncmers import LONGEST_WORD, RUN_WORDS, anchors, fingerprint, likeness


def _runs(text: str | None) -> set[tuple[str, ...]]:
    """The anchors of a text, as runs of words."""
    units = [unit for word in (text or "").split() for unit in (word if len(word) > LONGEST_WORD else [word])]
    hashes = [(xxhash.xxh64_intdigest(unit, 42) ^ (1 << 63)) for unit in units]  # in signed order
    starts = range(len(units) - RUN_WORDS + 1)
    closed = {tuple(units[at : at + RUN_WORDS]) for at in starts if min(hashes[at : at + RUN_WORDS]) in (hashes[at], hashes[at + RUN_WORDS - 1])}
    return closed or {tuple(units)}


@pytest.fixture(scope="module")
def pairs(spark):
    draw = random.Random(1)

    def text(words: int) -> str:
        return " ".join(f"w{draw.randrange(10_000)}" for _ in range(words))

    shared = text(150)
    letters = "".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=900))
    return [
        (None, ""), ("", "a"), ("one two", " one\n two "), (text(40), text(40)), (shared, shared), ("x" * 500, "x" * 499 + "y"),
        (letters, letters[:600] + letters[:300][::-1]), (f"{text(20_000)} {shared} {text(300)}", f"{text(50)} {shared} {text(20_000)}"),
        *((text(size), text(size)) for size in range(1, 10) for _ in range(8)),
    ]


def test_likeness_is_the_share_of_common_anchors(spark, pairs):
    rows = spark.createDataFrame([(at, *pair) for at, pair in enumerate(pairs)], "at int, one string, other string")
    found = rows.select("at", likeness(anchors(F.col("one")), anchors(F.col("other"))).alias("near")).collect()
    for at, near in found:
        one, other = map(_runs, pairs[at])
        assert near == pytest.approx(len(one & other) / len(one | other)), at
    near = dict(found)
    assert near[6] > 0.3 and near[7] > 0  # a text without spaces, and one passage in two long texts


def test_equal_texts_have_equal_fingerprints(spark, pairs):
    rows = spark.createDataFrame(pairs, "one string, other string")
    found = rows.select(*(fingerprint(anchors(F.col(name))).alias(name) for name in ("one", "other"))).collect()
    assert all(row.one and len(row.one) % 8 == 0 for row in found)
    assert [row.one == row.other for row in found] == [True, False, True, False, True, False, False, False] + [False] * 72
