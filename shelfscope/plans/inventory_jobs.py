"""Stock history jobs: daily snapshots, day-over-day change, summaries and data-quality audits.

The stock history is the largest table and one store holds a large share of its rows. Every job
here aggregates with partial (map-side) aggregation on keys that include the item, so the busy
store is spread over many reducers; wide audits compute all their measures in one pass with
conditional aggregates instead of multiplying rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscope.config import CODE_WIDTHS, DEFAULT_DAY, RULES_VARIANT_A, CategoryRule
from shelfscope.functions.columns import is_code
from shelfscope.functions.joins import bounded_broadcast
from shelfscope.operators import eligibility as elig
from shelfscope.schemas import INVENTORY_NAMES
from shelfscope.sources.tables import Tables

STOCK_KEY = ["store_nbr", "division_nbr", "item_nbr", "sku_nbr"]


def in_stock_snapshot(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Sellable stock of one day per store, item and SKU: units, rows and stock value."""
    rows = elig.stock_status_filter(elig.snapshot_filter(Tables(spark, tables_dir).inventory_history, day))
    return rows.groupBy(*STOCK_KEY).agg(
        F.sum(F.col("on_hand_qty").cast("long")).alias("on_hand"),
        F.count(F.lit(1)).alias("snapshot_rows"),
        F.sum(F.col("current_sell_price_amt") * F.col("on_hand_qty")).alias("stock_value"),
    )


def stock_change_between_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-over-day change of on-hand quantity per store, item and SKU over the whole history.

    A key absent on a day has quantity 0 that day, so besides the days a key is present, a change
    also happens on the day after its last present day of a run (back to 0). Both come from one
    window pass over each key's present days, ordered by day, each present day giving one or two
    change rows; no calendar is materialised. The last day of the history is a scalar subquery
    with a scan of its own that reads one column, not a value fetched to the driver.
    """
    history = Tables(spark, tables_dir).inventory_history
    daily = history.groupBy(*STOCK_KEY, "create_dt").agg(
        F.coalesce(F.sum(F.col("on_hand_qty").cast("long")), F.lit(0)).alias("q")
    )
    last_day = daily.select(F.max("create_dt")).scalar()
    w = Window.partitionBy(*STOCK_KEY).orderBy("create_dt")
    marked = daily.select(
        *STOCK_KEY, "create_dt", "q",
        F.lag("create_dt").over(w).alias("prev_day"),
        F.lag("q").over(w).alias("prev_q"),
        F.lead("create_dt").over(w).alias("next_day"),
    )
    next_day = F.date_add("create_dt", 1)
    present = F.struct(
        F.col("create_dt").alias("day"),
        F.when(F.col("prev_day") == F.date_sub("create_dt", 1), F.col("prev_q")).otherwise(F.lit(0)).alias("prev"),
        F.col("q").alias("now"),
    )
    gone = (F.col("q") != 0) & (next_day <= last_day) & (F.col("next_day").isNull() | (F.col("next_day") > next_day))
    back_to_zero = F.when(
        F.col("_gone"), F.struct(next_day.alias("day"), F.col("q").alias("prev"), F.lit(0).cast("long").alias("now"))
    )
    events = F.filter(F.array(present, back_to_zero), lambda e: e.isNotNull())
    exploded = marked.withColumn("_gone", gone).select(*STOCK_KEY, F.explode(events).alias("e"))
    changes = exploded.select(
        F.col("e.day").alias("create_dt"), *STOCK_KEY, F.col("e.prev").alias("prev_qty"), F.col("e.now").alias("on_hand")
    ).where(F.col("prev_qty") != F.col("on_hand"))
    return changes.withColumn("qty_change", F.col("on_hand") - F.col("prev_qty"))


def division_stock_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, stores, quantity and price totals per day, division and status (exact codes)."""
    history = Tables(spark, tables_dir).inventory_history
    return history.groupBy("create_dt", "division_nbr", "status_cd").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("store_nbr").alias("stores"),
        F.sum(F.col("on_hand_qty").cast("long")).alias("on_hand"),
        F.sum("current_sell_price_amt").alias("price_total"),
    )


def inventory_repeated_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inventory rows that occur more than once (all columns compared), with their copy count."""
    history = Tables(spark, tables_dir).inventory_history.select(*INVENTORY_NAMES)
    counted = history.groupBy(*INVENTORY_NAMES).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") >= 2)


def hierarchy_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hierarchy keys with more than one row, and how many stock rows the eligibility join multiplies."""
    t = Tables(spark, tables_dir)
    keys = elig.HIERARCHY_KEYS
    fanout = t.item_hierarchy.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("hierarchy_rows"), F.count_distinct("cost_amt").alias("distinct_costs")
    ).where(F.col("hierarchy_rows") >= 2)
    # Only stock rows of fanned-out keys are counted: a semi join with the (small) key list first.
    stock = t.inventory_history.select(*keys).join(bounded_broadcast(fanout.select(*keys)), keys, "left_semi")
    counts = stock.groupBy(*keys).agg(F.count(F.lit(1)).alias("inventory_rows"))
    out = fanout.join(counts, keys, "left")
    return out.select(
        *keys, "hierarchy_rows", "distinct_costs", F.coalesce("inventory_rows", F.lit(0)).alias("inventory_rows")
    )


AUDITED_CODES = ["division_nbr", "line_nbr", "subline_nbr", "class_nbr", "item_nbr", "sku_nbr", "store_nbr"]


def code_width_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per day and column whose code is not exactly its width in ASCII digits, with an example.

    Only rows with a bad code are aggregated, since the smallest text of a group takes a sort. One pass
    computes every column's count and smallest bad value per day; the small per-day result is then
    unpivoted into one row per column.
    """
    history = Tables(spark, tables_dir).inventory_history
    bad = {name: ~is_code(name, CODE_WIDTHS[name]) for name in AUDITED_CODES}
    measures = []
    for name in AUDITED_CODES:
        measures += [
            F.sum(bad[name].cast("long")).alias(f"{name}__bad"),
            F.min(F.when(bad[name], F.col(name))).alias(f"{name}__example"),
        ]
    per_day = history.where(reduce(or_, bad.values())).groupBy("create_dt").agg(*measures)
    stack = ", ".join(f"'{n}', `{n}__bad`, `{n}__example`" for n in AUDITED_CODES)
    long = per_day.select(
        "create_dt", F.expr(f"stack({len(AUDITED_CODES)}, {stack}) as (column_name, bad_rows, example)")
    )
    return long.where(F.col("bad_rows") > 0)


def late_arrivals(
    spark: SparkSession,
    tables_dir: str,
    rules: Sequence[CategoryRule] = RULES_VARIANT_A,
    store_ids: Iterable[str] | DataFrame | None = None,
) -> DataFrame:
    """Per day: rows that landed two or more days after the day began, and how many were eligible."""
    history = Tables(spark, tables_dir).inventory_history
    late = F.col("load_ts").cast("timestamp_ntz") >= F.date_add("create_dt", 2).cast("timestamp_ntz")
    eligible = elig.sellable_predicate() & elig.rules_predicate(rules)
    if store_ids is not None and not isinstance(store_ids, DataFrame):
        eligible = eligible & F.col("store_nbr").isin(sorted(set(store_ids)))
    rows = history
    if isinstance(store_ids, DataFrame):
        listed = store_ids.select(F.col(store_ids.columns[0]).alias("store_nbr")).distinct()
        rows = history.join(bounded_broadcast(listed.withColumn("_listed", F.lit(True))), "store_nbr", "left")
        eligible = eligible & F.col("_listed").isNotNull()
    return rows.groupBy("create_dt").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.sum(late.cast("long")).alias("late_rows"),
        F.sum((late & F.coalesce(eligible, F.lit(False))).cast("long")).alias("late_eligible"),
        F.max(F.datediff(F.col("load_ts").cast("timestamp_ntz").cast("date"), F.col("create_dt")))
        .cast("int").alias("max_delay_days"),
    )


def top_stocked_items(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY, k: int = 100) -> DataFrame:
    """The ``k`` items with the most sellable units on ``day``, chain-wide, ranked.

    ``orderBy`` + ``limit`` plans a top-k that keeps ``k`` rows per task and merges them, so no
    task sees more than the per-item totals of its own partition.
    """
    rows = elig.stock_status_filter(elig.snapshot_filter(Tables(spark, tables_dir).inventory_history, day))
    items = rows.groupBy("division_nbr", "item_nbr").agg(
        F.sum(F.col("on_hand_qty").cast("long")).alias("units"), F.count_distinct("store_nbr").alias("stores")
    )
    order = [F.col("units").desc(), F.col("division_nbr").asc(), F.col("item_nbr").asc()]
    top = items.orderBy(*order).limit(k)
    ranked = top.withColumn("rank_nbr", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank_nbr", "division_nbr", "item_nbr", "units", "stores")


def store_allow_list_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check every store list against the store table: unknown, repeated or closed store numbers."""
    t = Tables(spark, tables_dir)
    counts = t.store_lists.groupBy("list_nm", "store_nbr").agg(F.count(F.lit(1)).alias("listed"))
    stores = t.outlet_stores.groupBy("store_nbr").agg(
        F.count(F.lit(1)).alias("store_rows"),
        F.max((F.col("status_cd") == "CLOSED").cast("int")).alias("closed"),
    )
    joined = counts.join(stores, "store_nbr", "left")
    issue = (
        F.when(F.col("store_rows").isNull(), "unknown")
        .when(F.col("listed") > 1, "repeated")
        .when(F.col("closed") == 1, "closed")
    )
    out = joined.select(
        "list_nm", "store_nbr", issue.alias("issue"), "listed", F.coalesce("store_rows", F.lit(0)).alias("store_rows")
    )
    return out.where(F.col("issue").isNotNull())


def rule_coverage(
    spark: SparkSession,
    tables_dir: str,
    rules: Sequence[CategoryRule] = RULES_VARIANT_A,
    store_ids: Iterable[str] | DataFrame | None = None,
) -> DataFrame:
    """Rows and units each category rule matches per day, and rows matched by that rule alone.

    Each stock row lists the numbers of the rules it matches (one SQL expression) and is repeated
    once per matching rule: rules overlap little, so most rows appear once and rows matching no rule
    not at all. A small aggregation per day and rule then counts rows, units and sole matches.
    """
    history = Tables(spark, tables_dir).inventory_history
    rows = elig.store_allow_list(history.where(elig.sellable_predicate()), store_ids)
    matched = F.expr(
        "filter(array(" + ", ".join(f"CASE WHEN {elig.rule_hit_sql(r)} THEN {r.number} END" for r in rules)
        + "), x -> x IS NOT NULL)"
    )
    per_rule = rows.select(
        "create_dt", F.col("on_hand_qty").cast("long").alias("qty"), matched.alias("rules")
    ).select("create_dt", "qty", F.size("rules").alias("n"), F.explode("rules").alias("rule_nbr"))
    return per_rule.groupBy("create_dt", F.col("rule_nbr").cast("int").alias("rule_nbr")).agg(
        F.count(F.lit(1)).alias("matched_rows"),
        F.sum("qty").alias("matched_qty"),
        F.sum((F.col("n") == 1).cast("long")).alias("only_rule_rows"),
    )
