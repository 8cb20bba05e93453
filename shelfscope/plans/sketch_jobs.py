"""Approximate distinct counts and quantiles, cheap enough to run on every load.

HyperLogLog++ (``approx_count_distinct``) and the Greenwald-Khanna sketch behind
``percentile_approx`` keep a small fixed-size state per group that merges across tasks, so these
jobs never shuffle the distinct values or the sorted prices themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.operators import eligibility as elig
from shelfscope.sources.tables import Tables

# Relative standard deviation of the distinct-count sketches (1%).
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: the rank error is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_units_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of distinct units listed per store."""
    units = Tables(spark, tables_dir).unit_inventory
    return units.groupBy("store_nbr").agg(F.approx_count_distinct("snc_uid_cd", DISTINCT_RSD).alias("approx_units"))


def approx_price_quantiles_by_division(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of shelf prices per division over the whole history."""
    prices = Tables(spark, tables_dir).inventory_history.where(F.col("current_sell_price_amt").isNotNull())
    q = F.percentile_approx("current_sell_price_amt", [0.5, 0.9], QUANTILE_ACCURACY)
    out = prices.groupBy("division_nbr").agg(F.count(F.lit(1)).alias("row_count"), q.alias("_q"))
    return out.select("division_nbr", "row_count", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_distinct_items_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct items and stores with sellable stock, per day."""
    rows = elig.stock_status_filter(Tables(spark, tables_dir).inventory_history)
    return rows.groupBy("create_dt").agg(
        F.approx_count_distinct(F.struct("division_nbr", "item_nbr"), DISTINCT_RSD).alias("approx_items"),
        F.approx_count_distinct("store_nbr", DISTINCT_RSD).alias("approx_stores"),
    )
