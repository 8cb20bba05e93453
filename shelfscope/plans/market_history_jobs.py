"""Jobs over past market feeds: the snapshot history, price spans, and our position on each day.

Also holds the jobs that compare or complete the current market snapshot: the price changes that a new
feed would bring, and estimates for items without a market price.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.config import DEFAULT_DAY, DEFAULT_PRICING, PricingConfig
from shelfscope.functions.joins import bounded_broadcast
from shelfscope.operators import eligibility as elig
from shelfscope.operators import enrichment as enr
from shelfscope.operators import price_estimates, price_history, stock_response
from shelfscope.operators import pricing as pr
from shelfscope.operators import report as rep
from shelfscope.schemas import MARKET_COLUMNS
from shelfscope.session import run_folder
from shelfscope.sources.feed import parse_feed
from shelfscope.sources.sinks import path_exists
from shelfscope.sources.tables import Tables


def land_snapshots(deliveries: DataFrame, store_path: str) -> None:
    """Add delivered feeds (``run_dt``, ``landed_ts``, ``feed_line``) to the snapshots stored by run day.

    Only run days whose delivery landed later than the stored one are replaced, as a whole; so deliveries
    may be processed in any order and again. Each day also stores one row without a line that tells
    when it landed, so a delivery of empty lines replaces its day too.
    """
    spark = deliveries.sparkSession
    days = deliveries.groupBy("run_dt").agg(F.max("landed_ts").alias("landed_ts"))
    if path_exists(spark, store_path):
        stored = spark.read.parquet(store_path).where(~F.col("is_line")).select("run_dt", F.col("landed_ts").alias("stored_ts"))
        newer = F.col("stored_ts").isNull() | (F.col("landed_ts") > F.col("stored_ts"))
        days = days.join(stored, "run_dt", "left").where(newer).select("run_dt", "landed_ts")
    # One row for each run day to replace; fixed here, since the write below changes what is stored.
    days = spark.createDataFrame(days.collect(), days.schema)
    lines = deliveries.join(bounded_broadcast(days), ["run_dt", "landed_ts"], "left_semi")
    rows = parse_feed(lines, keep=["run_dt", "landed_ts"]).withColumn("is_line", F.lit(True))
    rows = rows.unionByName(days.withColumn("is_line", F.lit(False)), allowMissingColumns=True)
    writer = rows.hint("rebalance", "run_dt").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("run_dt").parquet(store_path)


def stored_snapshots(spark: SparkSession, store_path: str) -> DataFrame:
    """Every stored market snapshot row with its run day."""
    rows = spark.read.parquet(store_path).where("is_line")
    return rows.select("run_dt", *(name for name, _ in MARKET_COLUMNS))


def feed_snapshot_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store every delivered market feed by run day and return the stored snapshots."""
    store_path = f"{out_dir or run_folder(spark, 'feed_snapshots')}/market_snapshots"
    land_snapshots(Tables(spark, tables_dir).feed_deliveries, store_path)
    return stored_snapshots(spark, store_path)


def market_price_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each item's periods of unchanged market price across runs, with the price before each."""
    deliveries = Tables(spark, tables_dir).feed_deliveries
    return price_history.price_spans(price_history.item_prices_by_run(deliveries), deliveries.select("run_dt"))


def market_position_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and division: sellable units and how their shelf value stood against the market's.

    Each day meets the market snapshot of the latest run on or before it; an older snapshot never fills in
    for a missing price.
    """
    t = Tables(spark, tables_dir)
    stock = elig.stock_status_filter(t.inventory_history)
    prices = price_history.item_prices_by_run(t.feed_deliveries)
    return price_history.market_position(stock, prices, t.feed_deliveries.select("run_dt").distinct())


def report_changes_with_new_feed(spark: SparkSession, tables_dir: str, cfg: PricingConfig = DEFAULT_PRICING) -> DataFrame:
    """Units whose reported price starts, stops or moves if the delivered feed becomes the market snapshot.

    Both snapshots are joined to the units as one lookup whose rows know their side, so units, specials and
    all other lookups are read and joined once. Nothing stored is touched.
    """
    t = Tables(spark, tables_dir)
    sides = t.market_prices.withColumn("is_new", F.lit(False)).unionByName(parse_feed(t.market_feed).withColumn("is_new", F.lit(True)))
    units = enr.priced_units(
        t.unit_inventory, t.manager_specials, t.item_models, t.item_hierarchy, t.store_profiles, t.core_costs, sides, cfg,
        keep_market=["is_new"],
    )
    reported = rep.actionable_filter(pr.decision_columns(units, cfg, keep=["is_new"]), cfg)
    prices = {"old_price": ~F.col("is_new"), "new_price": F.col("is_new")}
    both = reported.groupBy("snc_uid_cd", "division_nbr", F.col("current_store_nbr").alias("store_nbr")).agg(
        *(F.min(F.when(side, F.col("price_after_rules"))).alias(name) for name, side in prices.items())
    )
    change = (
        F.when(F.col("old_price").isNull(), "starts").when(F.col("new_price").isNull(), "stops")
        .when(F.col("new_price") < F.col("old_price"), "lower").when(F.col("new_price") > F.col("old_price"), "higher")
    )
    changed = both.withColumn("change", change).where(F.col("change").isNotNull())
    return changed.select("snc_uid_cd", "division_nbr", "store_nbr", "change", "old_price", "new_price")


def market_price_estimates(
    spark: SparkSession, tables_dir: str, least_items: int = price_estimates.LEAST_ITEMS
) -> DataFrame:
    """An estimated market price for every catalog item that has none."""
    t = Tables(spark, tables_dir)
    facts = price_estimates.item_facts(t.item_hierarchy, t.core_costs, t.market_prices)
    return price_estimates.estimate_prices(facts, least_items)


def markdown_sell_through(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every shelf price cut, with the units sold in the week before it and in its first week."""
    return stock_response.sell_through(Tables(spark, tables_dir).inventory_history)


def listed_stock_gaps(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Items whose sellable stock in a store and units listed online differ: not listed, or without stock."""
    t = Tables(spark, tables_dir)
    stock = elig.stock_status_filter(elig.snapshot_filter(t.inventory_history, day))
    return stock_response.stock_and_listings(stock, t.unit_inventory.where(F.col("active_flg") == "1"))
