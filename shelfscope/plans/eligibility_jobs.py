"""Eligibility report jobs over a folder of retail tables.

Each job takes ``(spark, tables_dir)`` and returns a lazy DataFrame. The store allow-list defaults to
``None``: every store of the store table, which the inner join to that table already enforces. Pass
``store_ids`` (a list, or a one-column DataFrame for long lists) to restrict the report further.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.config import DEFAULT_DAY, RULES_VARIANT_A, RULES_VARIANT_B, CategoryRule
from shelfscope.operators import eligibility as elig
from shelfscope.sources.tables import Tables

StoreList = Iterable[str] | DataFrame | None


def eligible_inventory(
    spark: SparkSession,
    tables_dir: str,
    day: str = DEFAULT_DAY,
    rules: Sequence[CategoryRule] = RULES_VARIANT_A,
    store_ids: StoreList = None,
) -> DataFrame:
    """Eligibility report, variant A: in-stock items at allowed stores on ``day`` meeting a rule."""
    t = Tables(spark, tables_dir)
    return elig.eligible_inventory(t.inventory_history, t.outlet_stores, t.item_hierarchy, day, rules, store_ids)


def eligible_inventory_variant_b(
    spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY, store_ids: StoreList = None
) -> DataFrame:
    """Eligibility report with the variant B rules (no extra division 009 lines)."""
    return eligible_inventory(spark, tables_dir, day, RULES_VARIANT_B, store_ids)


def eligible_inventory_all_days(
    spark: SparkSession,
    tables_dir: str,
    rules: Sequence[CategoryRule] = RULES_VARIANT_A,
    store_ids: StoreList = None,
) -> DataFrame:
    """The eligibility report of every snapshot day at once, keyed by ``create_dt``.

    One pass over the history: the day becomes a grouping key instead of a filter, so a backfill
    costs one scan and one shuffle rather than one job per day.
    """
    t = Tables(spark, tables_dir)
    return elig.eligible_inventory(
        t.inventory_history, t.outlet_stores, t.item_hierarchy, None, rules, store_ids, by_day=True
    )


def eligible_store_rollup(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Eligible totals by store and division, by store, and overall, for one day."""
    report = eligible_inventory(spark, tables_dir, day)
    rolled = report.rollup("LOC_NO", "DIV_NO").agg(
        F.count(F.lit(1)).alias("report_rows"),
        F.sum("COST_AMT").alias("COST_AMT"),
        F.sum("CUR_SLL_PRC").alias("CUR_SLL_PRC"),
        F.sum("ON_HAND").alias("ON_HAND"),
        F.grouping_id().alias("_level"),
    )
    level = (
        F.when(F.col("_level") == 0, "store_division").when(F.col("_level") == 1, "store").otherwise("total")
    )
    return rolled.select(
        level.alias("rollup_level"), "LOC_NO", "DIV_NO", "report_rows", "COST_AMT", "CUR_SLL_PRC", "ON_HAND"
    )


def variant_difference(
    spark: SparkSession,
    tables_dir: str,
    day: str = DEFAULT_DAY,
    store_ids_a: StoreList = None,
    store_ids_b: StoreList = None,
) -> DataFrame:
    """Keys of the two eligibility variants that are present in only one, or whose totals differ.

    Stock is read, joined and summed once; each variant adds up the rows that it admits. Sums that differ by
    rounding only count as equal.
    """
    t = Tables(spark, tables_dir)
    rows = elig.stock_status_filter(elig.snapshot_filter(t.inventory_history, day))
    rows = elig.variant_rows(rows, {"a": (RULES_VARIANT_A, store_ids_a), "b": (RULES_VARIANT_B, store_ids_b)})
    joined = elig.join_hierarchy_cost(
        elig.join_stores(rows, t.outlet_stores), t.item_hierarchy, (*RULES_VARIANT_A, *RULES_VARIANT_B)
    )
    sums = {"cost": F.col("cost_amt"), "price": F.col("current_sell_price_amt"), "on_hand": F.col("on_hand_qty").cast("long")}
    totals = joined.groupBy(*(F.col(source).alias(name) for name, source in elig.GROUP_COLUMNS)).agg(
        *(F.bool_or(f"in_{side}").alias(f"in_{side}") for side in "ab"),
        *(F.sum(F.when(F.col(f"in_{side}"), value)).alias(f"{name}_{side}") for name, value in sums.items() for side in "ab"),
    )
    same = F.col("in_a") & F.col("in_b")
    for name in sums:
        one, other = F.col(f"{name}_a"), F.col(f"{name}_b")
        close = F.abs(one - other) <= 1e-9 * F.greatest(F.abs(one), F.abs(other))
        same = same & F.coalesce(close, one.isNull() & other.isNull())
    return totals.where(~same)


def store_list_table(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Both eligibility reports of ``day``, each for the stores of its own list in the table of store lists.

    List ``A`` goes with the variant A rules and ``B`` with the variant B rules; other lists are ignored.
    """
    t = Tables(spark, tables_dir)
    reports = []
    for name, rules in (("A", RULES_VARIANT_A), ("B", RULES_VARIANT_B)):
        listed = t.store_lists.where(F.col("list_nm") == name).select("store_nbr")
        report = eligible_inventory(spark, tables_dir, day, rules, listed)
        reports.append(report.select(F.lit(name).alias("list_nm"), "*"))
    return reports[0].unionByName(reports[1])


def rule_matched_inventory(
    spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY, store_ids: StoreList = None
) -> DataFrame:
    """Each inventory row of ``day`` passing the status, stock, store and rule tests, with its rules."""
    t = Tables(spark, tables_dir)
    rows = elig.eligible_rows(t.inventory_history, day, RULES_VARIANT_A, store_ids)
    flagged = elig.rule_flags(rows, RULES_VARIANT_A)
    return flagged.select(
        "create_dt", "store_nbr", "division_nbr", "line_nbr", "subline_nbr", "class_nbr", "item_nbr",
        "sku_nbr", "status_cd", "age_cd", "item_desc", "current_sell_price_amt", "on_hand_qty",
        "first_rule", "rule_count",
    )
