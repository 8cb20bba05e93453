"""Document fingerprints from closed syncmers.

A run of words is taken as an anchor if its lowest word hash is that of its first or last word. That is
seen from the run alone, so an edit elsewhere never changes which runs are taken, and texts that share a
passage share its anchors. A fingerprint lists all anchors in the order of the text. Everything is built from
DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RUN_WORDS = 5
# Longer words count character by character, as in scripts that put no spaces between words.
LONGEST_WORD = 24
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def _let(value: Column, use) -> Column:
    """``use`` of a value that is worked out once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def anchors(text: Column, size: int = RUN_WORDS) -> Column:
    """The 32-bit hashes of the anchors of a text, each once, in the order of the text.

    A short text may have no such run; all its words are then its one anchor. A null text counts as empty,
    and a text without words has the anchor of an empty one, so every text has a fingerprint.
    """

    def units(words: Column) -> Column:
        characters = F.transform(words, lambda word: F.when(F.length(word) > LONGEST_WORD, F.split(word, "")).otherwise(F.array(word)))
        return F.when(F.exists(words, lambda word: F.length(word) > LONGEST_WORD), F.flatten(characters)).otherwise(words)

    def taken(hashes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(hashes) - (size - 1), F.lit(1)))
        runs = F.transform(starts, lambda at: F.slice(hashes, at, size))
        closed = F.filter(runs, lambda run: F.array_min(run).isin(F.get(run, F.lit(0)), F.get(run, F.size(run) - 1)))
        some = _let(closed, lambda found: F.when(F.size(found) > 0, found).otherwise(F.array(hashes)))
        return F.transform(some, lambda run: F.shiftright(F.xxhash64(run), 32).cast("int"))

    words = F.split(F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")), " ")
    return F.array_distinct(_let(F.transform(_let(words, units), lambda unit: F.xxhash64(unit)), taken))


def fingerprint(found: Column) -> Column:
    """The text form of a list of anchors: eight hexadecimal digits for each."""
    return F.lower(F.array_join(F.transform(found, lambda value: F.lpad(F.hex(value.bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), ""))


def likeness(one: Column, other: Column) -> Column:
    """The share of common anchors among all anchors of two texts, from 0 to 1."""
    return _let(F.size(F.array_intersect(one, other)).cast("double"), lambda shared: shared / (F.size(one) + F.size(other) - shared))
