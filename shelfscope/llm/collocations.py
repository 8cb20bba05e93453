"""Phrases whose words occur together far more often than chance, from counts over a whole corpus.

Counts come from suffix trees that are cut off below the longest phrase. The occurrences of all phrases are
split by their first words into groups that fit a memory budget, and the subtree of each group is built by
itself: its windows of words are sorted, so every node is a stretch of neighbouring windows, and its count is
the sum of the leaves in it.

A first word that alone would burst a group is told apart by the words behind it, until one that is rare
enough follows. The few nodes above that point are spread over several groups, whose sums are added up.

No phrase is more frequent than a word or a pair of words in it. So words, then pairs, are counted first, and
only windows made of frequent pairs are sent to their groups.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from shelfscope.llm.hashes import chained
from shelfscope.llm.tables import read_table, stored

MOST_WORDS = 5
LEAST_COUNT = 100
PHRASES_PER_LANGUAGE = 2000
# Windows of words in a group, at most on average; a first word with more occurrences is split further.
GROUP_WINDOWS = 1_000_000
MOST_SPLIT_WORDS = 100_000
# Bytes of text whose pairs or windows are put together before they are sent to their groups.
BLOCK_BYTES = 4_000_000
REMEMBERED_WORDS = 500_000
# Frequent words and pairs are marked in so many bits by their hash. Others may share a bit; they go by their count.
MARK_BITS = 25
_TOKENS = re.compile(rb"[^ \t.,;:!?\n-\r]+|[.,;:!?\n-\r]")
_BREAKS = frozenset(bytes([value]) for value in b".,;:!?\n\v\f\r")


def word_hash(word: bytes, language: str) -> int:
    """A signed 64-bit number for a word of a language; never 0, which stands for a break."""
    return xxhash.xxh3_64_intdigest(word, xxhash.xxh3_64_intdigest(language)) - (1 << 63) or 1


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """Language and tokens, words and breaks, of every text; letters A to Z in lower case."""
    for batch in batches:
        for language, text in zip(batch.column("lang"), batch.column("text"), strict=True):
            if text.is_valid:
                yield language.as_py() or "und", _TOKENS.findall(text.as_py().encode().lower())


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, Counter[bytes]] = {}

    def told() -> Iterator[pa.RecordBatch]:
        for language, found in counts.items():
            words = [word for word in found if word not in _BREAKS]
            columns = [
                pa.array([language] * len(words), pa.string()), pa.array([word.decode() for word in words], pa.string()),
                pa.array([word_hash(word, language) for word in words], pa.int64()), pa.array([found[word] for word in words], pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "word", "hash", "n"])
        counts.clear()

    for language, tokens in _texts(batches):
        counts.setdefault(language, Counter()).update(tokens)
        if sum(map(len, counts.values())) > REMEMBERED_WORDS:
            yield from told()
    yield from told()


def pair_keys(words: np.ndarray) -> np.ndarray:
    """A number for every word and the one behind it."""
    return chained(chained(np.ones(len(words) - 1, np.uint64), words[:-1]), words[1:])


def grouped_windows(words: np.ndarray, paired: np.ndarray, split: np.ndarray, groups: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The windows of up to ``MOST_WORDS`` words at each place of ``words``, ended by the first pair not in ``paired``.

    Returns the group of each different window, its words (0 behind its end), and how often it stands here.
    Windows of one word are left out. ``split`` holds, in order, the words that may not fill a group alone.
    """
    starts = np.flatnonzero(paired)
    steps = np.arange(MOST_WORDS)
    windows = np.append(words, np.zeros(MOST_WORDS, np.int64))[starts[:, None] + steps]
    paired = np.append(paired, np.zeros(MOST_WORDS, bool))[starts[:, None] + steps[:-1]]
    windows[:, 1:][~np.logical_and.accumulate(paired, axis=1)] = 0
    prefix = key = chained(np.ones(len(starts), np.uint64), windows[:, 0].copy())
    open_ = np.isin(windows[:, 0], split)
    for depth in range(1, MOST_WORDS):
        key = chained(key, windows[:, depth].copy())
        prefix = np.where(open_, key, prefix)
        open_ &= np.isin(windows[:, depth], split)
    group = (prefix % np.uint64(groups)).astype(np.int64)
    order = np.lexsort((key, group))
    group, key = group[order], key[order]
    first = np.flatnonzero(np.append(True, (group[1:] != group[:-1]) | (key[1:] != key[:-1]))) if len(order) else order
    return group[first], windows[order[first]], np.diff(np.append(first, len(order)))


def subtree_counts(windows: np.ndarray, counts: np.ndarray, split: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The phrases of two words on, and their counts, of each depth of the subtree over these windows.

    Phrases below ``least`` are left out, but for those of split words only, which other groups hold too.
    """
    order = np.lexsort(windows.T[::-1])
    windows, counts = windows[order], counts[order]
    differs = np.ones(len(windows), bool)
    differs[1:] = windows[1:, 0] != windows[:-1, 0]
    shared = np.isin(windows, split)
    for depth in range(1, MOST_WORDS):
        differs[1:] |= windows[1:, depth] != windows[:-1, depth]
        nodes = np.flatnonzero(differs)
        totals = np.add.reduceat(counts, nodes)
        kept = (windows[nodes, depth] != 0) & ((totals >= least) | shared[nodes, : depth + 1].all(axis=1))
        yield windows[nodes[kept], : depth + 1], totals[kept]


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word (``word``, ``hash``) occurs in the texts of each language (``lang``, ``text``)."""
    found = docs.select("lang", "text").mapInArrow(_word_counts, "lang string, word string, hash long, n long")
    return found.groupBy("lang", "word", "hash").agg(F.sum("n").alias("n"))


def _marks(hashes: DataFrame) -> np.ndarray:
    """Bits that tell which hashes (``hash``) may be in this table: ``2 ** MARK_BITS`` bits, whatever its size."""
    place = F.shiftrightunsigned("hash", 64 - MARK_BITS)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(F.lit(63)).cast("int"))
    found = hashes.groupBy(F.shiftright(place, 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    marks = np.zeros(1 << MARK_BITS - 6, np.uint64)
    marks[found.column("at").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
    return marks


def _marked(marks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes.view(np.uint64) >> np.uint64(64 - MARK_BITS)
    return marks[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1) != 0


def _word_blocks(batches: Iterator[pa.RecordBatch], marks: np.ndarray) -> Iterator[np.ndarray]:
    """The word hashes of many texts in a row, with 0 for breaks and for words that are not frequent."""
    known: dict[str, dict[bytes, int]] = {}
    waiting: list[np.ndarray] = []

    def block() -> np.ndarray:
        words = np.concatenate(waiting)
        words[~_marked(marks, words)] = 0
        waiting.clear()
        return words

    size = 0
    for language, tokens in _texts(batches):
        hashes = known.setdefault(language, dict.fromkeys(_BREAKS, 0))
        for word in set(tokens).difference(hashes):
            hashes[word] = word_hash(word, language)
        waiting.append(np.fromiter(chain(map(hashes.__getitem__, tokens), (0,)), np.int64, len(tokens) + 1))
        size += sum(map(len, tokens))
        if sum(map(len, known.values())) > REMEMBERED_WORDS:
            known.clear()
        if size > BLOCK_BYTES:
            yield block()
            size = 0
    if waiting:
        yield block()


def _by_group(group: np.ndarray, values: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """One row for each group, whose numbers stand together, with its values and counts as bytes."""
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(group)] if len(group) else [0]
    packed = ([part[start:stop].tobytes() for start, stop in zip(cuts, cuts[1:], strict=False)] for part in (values, counts.astype(np.int32)))
    columns = [pa.array(group[cuts[:-1]].astype(np.int64)), *(pa.array(part, pa.binary()) for part in packed)]
    return pa.RecordBatch.from_arrays(columns, _GROUPED)


_GROUPED = ["group", "values", "counts"]
_GROUPED_SHAPE = "group long, values binary, counts binary"


def _together(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values, counts = (b"".join(group.column(name).to_pylist()) for name in _GROUPED[1:])
    return np.frombuffer(values, np.int64), np.frombuffer(counts, np.int32).astype(np.int64)


def frequent_pairs(docs: DataFrame, marks: np.ndarray, groups: int, least: int) -> DataFrame:
    """The keys (``hash``) of all pairs of neighbouring marked words with ``least`` occurrences."""
    shared = docs.sparkSession.sparkContext.broadcast(marks)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _word_blocks(batches, shared.value):
            keys = np.sort(pair_keys(words)[(words[:-1] != 0) & (words[1:] != 0)])
            first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
            found = keys[first]
            yield _by_group((found >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32), found, np.diff(np.append(first, len(keys))))

    def count(group: pa.Table) -> pa.Table:
        keys, counts = _together(group)
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        return pa.table({"hash": keys[first][np.add.reduceat(counts, first) >= least]})

    return docs.select("lang", "text").mapInArrow(send, _GROUPED_SHAPE).groupBy("group").applyInArrow(count, "hash long")


def count_phrases(docs: DataFrame, words: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """All phrases of 2 to ``MOST_WORDS`` words with ``least`` occurrences: ``words`` (their hashes) and ``a``.

    ``words`` is a stored result of ``count_words``.
    """
    total = words.agg(F.sum("n")).first()[0] or 0
    groups = total // GROUP_WINDOWS + 1
    # So at most MOST_SPLIT_WORDS words are split, whatever the size of the corpus.
    too_many = max(GROUP_WINDOWS, total // MOST_SPLIT_WORDS)
    split = np.sort(words.filter(F.col("n") > too_many).select("hash").toArrow().column(0).to_numpy())
    marks = _marks(words.filter(F.col("n") >= least))
    shared = docs.sparkSession.sparkContext.broadcast((marks, _marks(frequent_pairs(docs, marks, groups, least)), split))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks, pair_marks, split = shared.value
        for words in _word_blocks(batches, marks):
            paired = (words[:-1] != 0) & (words[1:] != 0) & _marked(pair_marks, pair_keys(words))
            yield _by_group(*grouped_windows(words, paired, split, groups))

    def count(group: pa.Table) -> pa.Table:
        windows, counts = _together(group)
        found = list(subtree_counts(windows.reshape(-1, MOST_WORDS), counts, shared.value[2], least))
        lengths = np.concatenate([np.full(len(totals), phrases.shape[1]) for phrases, totals in found])
        ends = pa.array(np.append(0, np.cumsum(lengths)).astype(np.int32))
        phrases = pa.ListArray.from_arrays(ends, pa.array(np.concatenate([phrases.ravel() for phrases, _ in found])))
        return pa.Table.from_arrays([phrases, pa.array(np.concatenate([totals for _, totals in found]))], names=["words", "a"])

    sent = docs.select("lang", "text").mapInArrow(send, _GROUPED_SHAPE)
    nodes = sent.groupBy("group").applyInArrow(count, "words array<long>, a long")
    return nodes.groupBy("words").agg(F.sum("a").alias("a")).filter(F.col("a") >= least)


def _whole(value: str) -> Column:
    return F.col(value).cast("decimal(19,0)")


def score_phrases(phrases: DataFrame, words: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """Score each phrase by its weakest cut, and leave out those that only occur inside a longer one.

    ``phrases`` and ``words`` are stored results of ``count_phrases`` and ``count_words``. Returns ``lang``,
    ``phrase``, ``a``, and of the cut ``l``, ``r``, ``n`` and ``score``: 1000 times how much more often its two
    parts stand together than they would by chance, rounded down.
    """
    size = F.size("words")
    inner = phrases.filter(size > 2).select("a", F.explode(F.expr(
        "flatten(transform(sequence(2, size(words) - 1), k -> transform(sequence(1, size(words) - k + 1), i -> slice(words, i, k))))"
    )).alias("words"))
    covered = inner.groupBy("words").agg(F.max("a").alias("longer"))
    kept = phrases.join(covered, "words", "left").filter(F.col("longer").isNull() | (F.col("longer") < F.col("a"))).drop("longer")

    frequent = words.filter(F.col("n") >= least)
    counts = phrases.select("words", "a").union(frequent.select(F.array("hash"), "n"))
    cuts = kept.select("words", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.withColumns({"first": F.slice("words", F.lit(1), F.col("k")), "rest": F.slice("words", F.col("k") + 1, size)})
    for part, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.select(F.col("words").alias(part), F.col("a").alias(name)), part)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))  # one row for each language
    spelled = kept.select("words", F.posexplode("words").alias("at", "hash")).join(frequent.select("hash", "lang", "word"), "hash")
    spelled = spelled.groupBy("words").agg(F.min("lang").alias("lang"), F.sort_array(F.collect_list(F.struct("at", "word"))).alias("spelled"))
    spelled = spelled.select("words", "lang", F.array_join("spelled.word", " ").alias("phrase"))
    whole = cuts.join(spelled, "words").join(broadcast(totals), "lang")
    above = (_whole("a") * _whole("n")).cast("decimal(35,0)") * F.lit(1000).cast("decimal(4,0)")
    whole = whole.withColumns({"above": above.cast("decimal(38,0)"), "below": (_whole("l") * _whole("r")).cast("decimal(38,0)")})
    weakest = whole.withColumn("score", F.expr("above div below")).groupBy("lang", "phrase", "a", "n").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut")
    )
    return weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def mine_collocations(docs: DataFrame, least: int = LEAST_COUNT, most: int = PHRASES_PER_LANGUAGE) -> DataFrame:
    """The ``most`` best phrases of each language in ``docs`` (``lang``, ``text``), ranked by score.

    Null texts have no words; a null language is named ``und``. Ties go to the more frequent phrase, then by
    its spelling. Without a phrase of ``least`` occurrences there are no rows.
    """
    words = stored(count_words(docs), "word-counts")
    phrases = stored(count_phrases(docs, words, least), "phrase-counts")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = score_phrases(phrases, words, least).withColumn("rank", F.row_number().over(order).cast("long"))
    return ranked.filter(F.col("rank") <= most).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best phrases of 2 to 5 words of every language of ``documents``."""
    return mine_collocations(read_table(spark, tables_dir, "documents"))
