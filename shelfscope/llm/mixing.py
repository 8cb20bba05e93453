"""Mix sources to target weights by weighted fair queueing.

Every source hands out its documents in a shuffled order that never changes. A document's virtual finish
time is how much of its source's target has been handed out when it is through. All documents are put in
the order of these times, across sources, and taken until the total budget is spent; each source has then
given close to its target, however unequal the sources are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscope.llm.tables import read_table, stored

# The words of a text: runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
SOURCE_WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MOST_REPEATS = 2
# Documents of a source are dealt to so many shuffled slices, and times to so many ranges, so that running
# sums are taken inside small groups and over one sum for each group.
SLICES = 4096


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS, share: float = TOTAL_SHARE) -> DataFrame:
    """The target of each source, from its ``source_size``.

    Sources, in order of their names with null last, weigh ``weights`` in turn and divide ``share`` of all
    sizes. No target exceeds ``MOST_REPEATS`` times its source; what is left over goes to the others by
    weight. That settles at one level of words per weight: sources whose limit lies below it give their
    limit, all others the level times their weight.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turn = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    limits = sizes.withColumn("weight", turn).withColumn("most", MOST_REPEATS * F.col("source_size"))
    # One row for each source, so these windows are small.
    everything = Window.partitionBy()
    filled = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    below = filled.rowsBetween(Window.unboundedPreceding, -1)
    budget = share * F.sum("source_size").over(everything)
    spent = F.coalesce(F.sum("most").over(below), F.lit(0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(below), F.lit(0))
    level = (budget - spent) / weight_left
    limits = limits.withColumn("level", F.when(level * F.col("weight") <= F.col("most"), level))
    level = F.coalesce(F.max("level").over(everything), F.lit(float("inf")))  # the first that holds is the largest
    return limits.select("source", "source_size", F.least(F.col("most").cast("double"), level * F.col("weight")).alias("target"))


def _running_total(rows: DataFrame, value: str, out: str, group: list[str], slice_of: Column, order: list[Column]) -> DataFrame:
    """Add ``out``: the sum of ``value`` up to each row of its group, in the order of slice and ``order``."""
    sliced = rows.withColumn("slice", slice_of)
    sums = sliced.groupBy(*group, "slice").agg(F.sum(value).alias("slice_sum"))
    before = Window.partitionBy(*group).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(
        *(F.col(name).alias(f"of_{name}") for name in group),
        F.col("slice").alias("of_slice"),
        F.coalesce(F.sum("slice_sum").over(before), F.lit(0)).alias("slice_start"),
    )
    same = sliced["slice"] == sums["of_slice"]
    for name in group:
        same = same & sliced[name].eqNullSafe(sums[f"of_{name}"])
    inside = Window.partitionBy(*group, "slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    joined = sliced.join(sums, same).withColumn(out, F.col("slice_start") + F.sum(value).over(inside))
    return joined.drop("slice", "slice_start", "of_slice", *(f"of_{name}" for name in group))


def mix(docs: DataFrame, seed: int = 17) -> DataFrame:
    """How many words a mix takes from each row of ``docs`` (``doc_id``, ``source``, ``size``).

    Returns the rows with ``source_size``, ``target`` (of the source) and ``taken``: 0, ``size`` or twice
    ``size``. The order of a source depends on ids, sizes and ``seed`` alone, so reruns agree; equal rows
    are interchangeable. Null is a source like any other. Documents without words take part with size 0.
    """
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes).withColumnRenamed("source", "of_source")
    rows = docs.select("doc_id", "source", "size").withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "size"))
    rows = rows.join(targets, F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source")
    order = [F.col("draw"), F.col("doc_id"), F.col("size")]
    rows = _running_total(rows, "size", "through", ["source"], F.pmod(F.shiftright("draw", 40), F.lit(SLICES)), order)
    rows = stored(rows.drop("draw"), "mix-order")

    # The second time around, a source starts when all its documents are through once.
    finish = (F.col("through") + F.col("again") * F.col("source_size")) / F.col("target")
    passes = rows.filter("size > 0").withColumn("again", F.explode(F.array(F.lit(0), F.lit(1)))).select("size", finish.alias("finish"))
    time_range = F.floor(F.col("finish") / (1 + F.col("finish")) * SLICES)  # in order of time, without an upper end
    spent = passes.groupBy("finish").agg(F.sum("size").alias("size"))
    spent = _running_total(spent, "size", "spent", [], time_range, [F.col("finish")])
    budget = rows.agg((TOTAL_SHARE * F.sum("size")).alias("budget")).scalar()
    last = spent.filter(F.col("spent") <= budget).agg(F.coalesce(F.max("finish"), F.lit(0.0)).alias("last")).scalar()
    first_pass, second_pass = (F.col("through") / F.col("target"), (F.col("through") + F.col("source_size")) / F.col("target"))
    times = F.when(F.col("size") == 0, 0).otherwise((first_pass <= last).cast("long") + (second_pass <= last).cast("long"))
    return rows.select("doc_id", "source", "size", "source_size", "target", (times * F.col("size")).alias("taken"))


def word_count(text: Column) -> Column:
    """The number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix takes that gives each source its target."""
    docs = read_table(spark, tables_dir, "documents")
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    return mix(sized).select("doc_id", "size", "source_size", "target", "taken")


def take_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the mix takes, unchanged; one that it takes twice comes twice."""
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(F.struct("*")).alias("doc_id"), "source", word_count(F.col("text")).alias("size"))
    rows = stored(rows, "sized-documents")
    # Rows are named by a hash of all their values; equal rows share one name and one row of the plan.
    names = rows.groupBy("doc_id", "source").agg(F.sum("size").alias("size"))
    taken = mix(names).filter("taken > 0").select(F.col("doc_id").alias("name"), (F.col("taken") / F.col("size")).cast("int").alias("times"))
    joined = rows.join(taken, rows["doc_id"] == taken["name"])
    return joined.select("row", F.explode(F.sequence(F.lit(1), "times"))).select("row.*")
