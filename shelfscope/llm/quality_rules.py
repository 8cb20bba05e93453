"""Quality rules for texts: counts of repetition and symbols, and how far a text's make-up is from its language's.

A text is described by two histograms: its characters by class, and its words by how common they are in the
language. Both are compared with those of all texts of the language by Jensen-Shannon distance. Everything
is built from DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscope.llm.tables import read_table, stored

WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
# Distances say little about shorter texts, which are judged by the base rules alone.
LEAST_WORDS_TO_COMPARE = 50
# The common words of a language, from the commonest on, lie in bands that cover about equally much text. A
# histogram with a place for every word would be mostly empty for a short text, and so far from any other.
COMMON_WORDS = 300
BANDS = "abcdefghijkl"
# A word is looked up by its hash in a table of so many slots. Of common words in one slot, the commonest counts.
SLOTS = 4096
MOST_DISTANCE = 0.33
# How far the words of a text may be from its language's is told by other texts of the language that are about
# as long: the upper quartile and this many times the distance between quartiles. Fewer texts tell nothing.
FENCE = 1.5
LEAST_TEXTS = 20
# Classes of characters that are not letters: digits, white space, marks that end or part sentences.
OTHER_CLASSES = (r"\p{N}", r"\s", r".,;:!?'()\-")
CHARACTER_CLASSES = 3 + len(OTHER_CLASSES)


def words_of(text: Column) -> Column:
    """The words of a text: runs of anything but ASCII white space; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(words: Column, size: int = WINDOW_WORDS) -> Column:
    """How many words lie in a run of ``size`` words that the text holds at least twice."""

    def with_later(step: int) -> Callable[[Column], Column]:
        """Each hash combined with the one ``step`` places on."""
        return lambda hashes: F.zip_with(hashes, F.slice(hashes, step + 1, F.size(hashes)), lambda one, later: F.xxhash64(one, later))

    def runs(hashes: Column) -> Column:
        covers = 1
        while covers < size:
            step = min(covers, size - covers)
            hashes, covers = _let(hashes, with_later(step)), covers + step
        # The last hashes lack words.
        return _let(hashes, lambda found: F.slice(found, 1, F.size(found) - (size - 1)))

    def covered(found: Column) -> Column:
        # Equal runs lie side by side once sorted.
        again = F.filter(
            found,
            lambda one, at: (F.get(found, at - 1)["run"] == one["run"]) | (F.get(found, at + 1)["run"] == one["run"]),
        )
        return F.aggregate(
            F.array_sort(F.transform(again, lambda one: one["at"])),
            F.struct(F.lit(0).alias("count"), F.lit(-size).alias("last")),
            lambda seen, at: F.struct((seen["count"] + F.least(F.lit(size), at - seen["last"])).alias("count"), at.alias("last")),
            lambda seen: seen["count"],
        )

    def count(found: Column) -> Column:
        placed = F.array_sort(F.transform(found, lambda run, at: F.struct(run.alias("run"), at.alias("at"))))
        # Most texts repeat nothing and need no sorting.
        return F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(_let(placed, covered))

    hashes = F.transform(words, lambda word: F.xxhash64(word))
    return F.when(F.size(words) <= size, 0).otherwise(_let(runs(hashes), count))


def repeated_lines(text: Column) -> Column:
    """How many lines with a word are equal to an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n", -1), lambda line: line.rlike(WORD))
    return _let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found)))


def with_base_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``row``, the unchanged row as a struct, with its words and the counts that the base rules judge."""
    worded = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"), words_of(F.col(text)).alias("words"))
    symbols = F.length("text") - F.length(F.translate("text", SYMBOLS, ""))
    return worded.select(
        "row",
        "text",
        "words",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.coalesce(symbols, F.lit(0)).cast("long").alias("n_symbols"),
        repeated_lines(F.col("text")).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
    )


def base_failed() -> Column:
    """Too few words, or too many in repeated runs."""
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))


def character_counts(text: Column) -> Column:
    """The number of upper-case letters, of other letters, of ``OTHER_CLASSES`` and of all other characters."""
    upper = F.length(F.regexp_replace(text, r"[^\p{Lu}\p{Lt}]+", ""))

    def counts(others: Column) -> Column:
        # Few characters are no letters, so the classes among them are cheap to tell apart.
        known = [F.length(others) - F.length(F.regexp_replace(others, f"[{kind}]+", "")) for kind in OTHER_CLASSES]
        rest = F.length(F.regexp_replace(others, f"[{''.join(OTHER_CLASSES)}]+", ""))
        return F.array(*(value.cast("double") for value in [upper, F.length(text) - F.length(others) - upper, *known, rest]))

    return _let(F.regexp_replace(text, r"\p{L}+", ""), counts)


def _slot(hashed: Column) -> Column:
    return hashed.bitwiseAND(F.lit(SLOTS - 1)).cast("int")


def common_word_counts(words: Column, hashes: Column, bands: Column) -> Column:
    """How many words lie in each band of common words, the last for all other words.

    ``hashes`` and ``bands`` have the common word of each slot, by its hash, and its band.
    """
    letters = F.array(*map(F.lit, BANDS))

    def band(hashed: Column) -> Column:
        return F.when(F.get(hashes, _slot(hashed)) == hashed, F.get(letters, F.get(bands, _slot(hashed)).cast("int")))

    def counts(found: Column) -> Column:
        each = [F.length(found) - F.length(F.replace(found, F.lit(letter), F.lit(""))) for letter in BANDS]
        return F.array(*(value.cast("double") for value in [*each, F.size(words) - F.length(found)]))

    # Joined to a text of one letter for each common word, which is quick to count.
    return _let(F.array_join(F.transform(F.transform(words, lambda word: F.xxhash64(word)), band), ""), counts)


def distance(one: Column, other: Column) -> Column:
    """The Jensen-Shannon distance of two histograms, from 0 (alike) to 1 (nothing in common)."""

    def share(counts: Column) -> Column:
        total = F.aggregate(counts, F.lit(0.0), lambda total, value: total + value)
        return _let(F.greatest(total, F.lit(1e-9)), lambda all_: F.transform(counts, lambda value: value / all_))

    def part(left: Column, right: Column) -> Column:
        return F.when(left > 0, left * F.log2(2 * left / (left + right))).otherwise(0.0)

    parts = F.zip_with(_let(one, share), _let(other, share), lambda left, right: part(left, right) + part(right, left))
    return F.sqrt(F.greatest(F.aggregate(parts, F.lit(0.0), lambda total, value: total + value) / 2, F.lit(0.0)))


def common_words(docs: DataFrame) -> DataFrame:
    """Per ``lang`` of ``docs`` (``lang``, ``text``), over all its texts: its common words and how often they occur.

    ``hashes`` and ``bands`` have an entry for each slot, null without a common word. ``common_times`` has one
    for each band and a last one for all other words. Texts without a language form one of their own.
    """
    words = docs.select("lang", F.explode(words_of(F.col("text"))).alias("word")).groupBy("lang", "word").agg(F.count("*").alias("times"))
    words = stored(words, "language-word-counts")
    # Spark keeps only the commonest words of each task before it brings a language's words together.
    order = Window.partitionBy("lang").orderBy(F.desc("times"), "word")
    top = words.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= COMMON_WORDS)
    top = top.withColumn("hash", F.xxhash64("word")).withColumn("slot", _slot(F.col("hash")))
    top = top.withColumn("first", F.min("place").over(Window.partitionBy("lang", "slot"))).filter("place = first")
    before = F.sum("times").over(Window.partitionBy("lang").orderBy("place")) - F.col("times")
    band = F.floor(len(BANDS) * before / F.sum("times").over(Window.partitionBy("lang")))
    top = top.withColumn("band", band.cast("int"))
    times = [F.sum(F.when(F.col("band") == number, F.col("times")).otherwise(0)).cast("double") for number in range(len(BANDS))]
    top = top.groupBy("lang").agg(
        F.collect_list(F.struct("slot", F.struct("hash", F.col("band").cast("byte").alias("band")))).alias("entries"), F.array(*times).alias("times")
    )
    totals = words.groupBy(F.col("lang").alias("of_total")).agg(F.sum("times").alias("total"))
    joined = top.join(totals, F.col("lang").eqNullSafe(F.col("of_total")))

    def by_slot(name: str) -> Column:
        slots = F.sequence(F.lit(0), F.lit(SLOTS - 1))
        return _let(F.map_from_entries("entries"), lambda found: F.transform(slots, lambda slot: found[slot][name]))

    rest = F.col("total") - F.aggregate("times", F.lit(0.0), lambda total, value: total + value)
    columns = [F.col("lang").alias("of_lang"), by_slot("hash").alias("hashes"), by_slot("band").alias("bands")]
    return stored(joined.select(*columns, F.concat("times", F.array(rest)).alias("common_times")), "common-words")


def judge(docs: DataFrame, most_distance: float = MOST_DISTANCE) -> DataFrame:
    """Base counts, distances and the verdict ``kept`` for every row of ``docs`` (``text``, ``lang``, any others).

    A text is kept if it passes the base rules and neither histogram is too far from its language's: for
    characters ``most_distance``, for words what other texts of the language and of about its length tell, or
    ``most_distance`` if there are fewer than ``LEAST_TEXTS``. Texts of fewer than ``LEAST_WORDS_TO_COMPARE`` words are not compared. A null text
    has no words and fails. Returns ``row``, the row as a struct without its text, and the new columns.
    """
    common = common_words(docs.select("lang", "text"))
    counted = with_base_counts(docs).withColumn("base_failed", base_failed())
    counted = counted.join(common, F.col("row.lang").eqNullSafe(F.col("of_lang")), "left")
    compare = ~F.col("base_failed") & (F.col("n_words") >= LEAST_WORDS_TO_COMPARE)
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    # The histograms of a text are worked out once, for its language's sums and for its own distances.
    measured = stored(
        counted.select(
            F.col("row").dropFields("text").alias("row"),
            *columns,
            character_counts(F.col("text")).alias("characters"),
            F.when(compare, distance(common_word_counts(F.col("words"), F.col("hashes"), F.col("bands")), F.col("common_times"))).alias("word_distance"),
            F.floor(F.log2(F.greatest("n_words", F.lit(1)))).alias("doublings"),
        ),
        "measured-texts",
    )
    sums = [F.sum(F.get("characters", F.lit(kind))) for kind in range(CHARACTER_CLASSES)]
    characters = measured.groupBy(F.col("row.lang").alias("of_characters")).agg(F.array(*sums).alias("all_characters"))
    joined = measured.join(characters, F.col("row.lang").eqNullSafe(F.col("of_characters")), "left")
    alike = measured.filter("word_distance IS NOT NULL").groupBy(F.col("row.lang").alias("of_words"), F.col("doublings").alias("of_doublings"))
    quartiles = alike.agg(F.count("*").alias("texts"), F.percentile_approx("word_distance", [0.25, 0.75]).alias("quartiles"))
    low, high = (F.get("quartiles", F.lit(place)) for place in (0, 1))
    fences = quartiles.filter(F.col("texts") >= LEAST_TEXTS).select("of_words", "of_doublings", (high + FENCE * (high - low)).alias("fence"))
    same = F.col("row.lang").eqNullSafe(F.col("of_words")) & (F.col("doublings") == F.col("of_doublings"))
    joined = joined.join(stored(fences, "word-distances"), same, "left")
    joined = joined.withColumn("character_distance", F.when(compare, distance(F.col("characters"), F.col("all_characters"))))
    far = (F.col("character_distance") > most_distance) | (F.col("word_distance") > F.coalesce("fence", F.lit(most_distance)))
    kept = ~F.col("base_failed") & ~F.coalesce(far, F.lit(False))
    return joined.select("row", *columns, kept.alias("kept"), "character_distance", "word_distance")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts of every document, and whether it is kept."""
    return judge(read_table(spark, tables_dir, "documents").select("doc_id", "lang", "text")).select("row.doc_id", "*").drop("row")
