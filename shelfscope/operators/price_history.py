"""Market prices over time, from the feeds delivered for past pricing runs.

A run day may be delivered more than once; its latest delivery counts as a whole. An item's price on a
run day is the smallest market price among its rows of that day, under its zero-padded item number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.columns import pad_code
from shelfscope.functions.joins import bounded_broadcast
from shelfscope.sources.feed import parse_feed

ITEM = ["division_nbr", "item_nbr"]


def latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """The lines of each run day's latest delivery. Only one row for each run day is joined back."""
    newest = deliveries.groupBy("run_dt").agg(F.max("landed_ts").alias("landed_ts"))
    return deliveries.join(bounded_broadcast(newest), ["run_dt", "landed_ts"], "left_semi")


def item_prices_by_run(deliveries: DataFrame) -> DataFrame:
    """``market_price`` of every item on every run day that has one; rows without a division or item go."""
    rows = parse_feed(latest_deliveries(deliveries), keep=["run_dt"])
    rows = rows.select("run_dt", "division_nbr", pad_code("item_nbr", 5).alias("item_nbr"), "final_all")
    return rows.dropna().groupBy("run_dt", *ITEM).agg(F.min("final_all").alias("market_price"))


def price_spans(prices: DataFrame, run_days: DataFrame) -> DataFrame:
    """Periods of unchanged price over neighbouring run days, with the price of the period before.

    ``run_days`` holds every ``run_dt``, also those on which an item has no price: such a day ends a span.
    """
    numbered = run_days.distinct().withColumn("run_nbr", F.row_number().over(Window.orderBy("run_dt")))
    by_item = Window.partitionBy(*ITEM).orderBy("run_nbr")
    goes_on = (F.lag("run_nbr").over(by_item) == F.col("run_nbr") - 1) & (
        F.lag("market_price").over(by_item) == F.col("market_price")
    )
    rows = prices.join(bounded_broadcast(numbered), "run_dt").withColumn("starts", F.coalesce(~goes_on, F.lit(True)))
    rows = rows.withColumn("span_nbr", F.sum(F.col("starts").cast("int")).over(by_item))
    spans = rows.groupBy(*ITEM, "span_nbr").agg(
        F.min("run_dt").alias("first_run_dt"), F.max("run_dt").alias("last_run_dt"), F.count("*").alias("runs"),
        F.min("market_price").alias("market_price"),
    )
    before = F.lag("market_price").over(Window.partitionBy(*ITEM).orderBy("span_nbr"))
    return spans.withColumn("previous_price", before).drop("span_nbr")


def run_in_force(days: DataFrame, run_days: DataFrame) -> DataFrame:
    """For each ``create_dt`` the latest ``run_dt`` on or before it, NULL before the first run.

    Both inputs are lists of days. They are put in one order and the last run day is carried on.
    """
    marks = days.select(F.col("create_dt").alias("day"), F.lit(None).cast("date").alias("run_dt"), F.lit(True).alias("asked"))
    marks = marks.union(run_days.select("run_dt", "run_dt", F.lit(False))).distinct()
    latest = F.max("run_dt").over(Window.orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return marks.withColumn("run_dt", latest).where("asked").select(F.col("day").alias("create_dt"), "run_dt")


def market_position(stock: DataFrame, prices: DataFrame, run_days: DataFrame) -> DataFrame:
    """Per day and division: units in ``stock``, and shelf and market value of those with both prices.

    Stock rows are summed per day and item before they meet the prices, so a busy store or a popular item
    is one row for each day.
    """
    qty = F.col("on_hand_qty").cast("long")
    priced = F.col("current_sell_price_amt").isNotNull()
    items = stock.groupBy("create_dt", *ITEM).agg(
        F.sum(qty).alias("units"), F.sum(F.when(priced, qty)).alias("priced_units"),
        F.sum(F.col("current_sell_price_amt") * qty).alias("value"),
    )
    in_force = run_in_force(stock.select("create_dt").distinct(), run_days)
    joined = items.join(bounded_broadcast(in_force), "create_dt").join(bounded_broadcast(prices), ["run_dt", *ITEM], "left")
    market = F.col("market_price")
    return joined.groupBy("create_dt", "division_nbr", "run_dt").agg(
        F.sum("units").alias("units"),
        F.coalesce(F.sum(F.when(market.isNotNull(), F.col("priced_units"))), F.lit(0)).alias("compared_units"),
        F.sum(F.when(market.isNotNull(), F.col("value"))).alias("shelf_value"),
        F.sum(market * F.col("priced_units")).alias("market_value"),
    ).select("create_dt", "division_nbr", "run_dt", "units", "compared_units", "shelf_value", "market_value")
