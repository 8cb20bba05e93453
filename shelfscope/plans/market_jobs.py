"""Market feed and competitor price jobs: parsing, quarantine, duplicates, changes and coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.config import MARKET_COMPETITORS
from shelfscope.functions.columns import pad_code
from shelfscope.sources.feed import feed_fields, feed_line_reason, parse_feed
from shelfscope.sources.tables import Tables


def parsed_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivered feed parsed into the typed 37-column market snapshot (one row per non-empty line)."""
    return parse_feed(Tables(spark, tables_dir).market_feed)


def feed_bad_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine report: feed lines with the wrong field count or an unreadable number."""
    lines = Tables(spark, tables_dir).market_feed
    flagged = lines.select("feed_line", feed_line_reason("feed_line").alias("reason")).where(
        F.col("reason").isNotNull()
    )
    return flagged.groupBy("feed_line", "reason").agg(F.count(F.lit(1)).alias("copies")).select(
        "feed_line", "reason", F.size(feed_fields("feed_line")).cast("int").alias("fields"), "copies"
    )


def feed_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items on more than one parsed feed row, and whether those rows disagree on the market price."""
    parsed = parse_feed(Tables(spark, tables_dir).market_feed, keep_line=True)
    keyed = parsed.where(F.col("division_nbr").isNotNull() & F.col("item_nbr").isNotNull())
    out = keyed.groupBy("division_nbr", "item_nbr").agg(
        F.count(F.lit(1)).alias("feed_rows"),
        F.count_distinct("feed_line").alias("distinct_lines"),
        F.count_distinct("final_all").alias("price_values"),
    )
    return out.where(F.col("feed_rows") >= 2)


def _item_prices(market: DataFrame) -> DataFrame:
    return market.select(
        "division_nbr", pad_code("item_nbr", 5).alias("item_nbr"), "final_all"
    ).groupBy("division_nbr", "item_nbr").agg(F.min("final_all").alias("low"))


def feed_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items added to, dropped from, or re-priced in the delivered feed against the current snapshot."""
    t = Tables(spark, tables_dir)
    new = _item_prices(parse_feed(t.market_feed)).withColumn("_new", F.lit(True))
    old = _item_prices(t.market_prices).withColumn("_old", F.lit(True))
    cond = new["division_nbr"].eqNullSafe(old["division_nbr"]) & new["item_nbr"].eqNullSafe(old["item_nbr"])
    both = new.join(old, cond, "full_outer").select(
        F.coalesce(new["division_nbr"], old["division_nbr"]).alias("division_nbr"),
        F.coalesce(new["item_nbr"], old["item_nbr"]).alias("item_nbr"),
        old["low"].alias("old_min"),
        new["low"].alias("new_min"),
        F.col("_new"),
        F.col("_old"),
    )
    kind = (
        F.when(F.col("_old").isNull(), "added")
        .when(F.col("_new").isNull(), "dropped")
        .when(~F.col("old_min").eqNullSafe(F.col("new_min")), "changed")
    )
    out = both.withColumn("change_kind", kind).where(F.col("change_kind").isNotNull())
    return out.select("division_nbr", "item_nbr", "change_kind", "old_min", "new_min")


def competitor_price_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per division and competitor: rows, priced rows, average price and rows below the market price.

    One aggregation pass per division computes all eleven competitors' measures; the small result
    is unpivoted into one row per competitor.
    """
    market = Tables(spark, tables_dir).market_prices
    measures = [F.count(F.lit(1)).alias("row_count")]
    for c in MARKET_COMPETITORS:
        measures += [
            F.count(c).alias(f"{c}__priced"),
            F.avg(c).alias(f"{c}__avg"),
            F.sum((F.col(c) < F.col("final_all")).cast("long")).alias(f"{c}__below"),
        ]
    per_division = market.groupBy("division_nbr").agg(*measures)
    stack = ", ".join(f"'{c}', `{c}__priced`, `{c}__avg`, `{c}__below`" for c in MARKET_COMPETITORS)
    long = per_division.select(
        "division_nbr", "row_count",
        F.expr(f"stack({len(MARKET_COMPETITORS)}, {stack}) as (competitor, priced, avg_price, below_market)"),
    )
    return long.select(
        "division_nbr", "competitor", "row_count", "priced", "avg_price",
        F.coalesce("below_market", F.lit(0)).cast("long").alias("below_market"),
    )


def _lowest_offer(columns) -> Column:
    """The (price, competitor) pair with the lowest price, alphabetically first on a tie; NULL if none."""
    offers = F.array(*[F.struct(F.col(c).alias("price"), F.lit(c).alias("competitor")) for c in columns])
    return F.array_min(F.filter(offers, lambda o: o["price"].isNotNull()))


def cheapest_competitor_per_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each tracked item, the competitor with the lowest listed price over all its market rows."""
    market = Tables(spark, tables_dir).market_prices
    offers = F.lit(0)
    for c in MARKET_COMPETITORS:
        offers = offers + F.col(c).isNotNull().cast("long")
    rows = market.select("division_nbr", "item_nbr", _lowest_offer(MARKET_COMPETITORS).alias("low"), offers.alias("n"))
    items = rows.groupBy("division_nbr", "item_nbr").agg(F.min("low").alias("low"), F.sum("n").alias("offers"))
    return items.where(F.col("low").isNotNull()).select(
        "division_nbr", "item_nbr", F.col("low.competitor").alias("competitor"),
        F.col("low.price").alias("low_price"), F.col("offers").cast("long").alias("offers"),
    )


def market_coverage_by_division(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of catalog items per division that have a market price."""
    t = Tables(spark, tables_dir)
    catalog = t.item_hierarchy.select("division_nbr", "item_nbr").distinct()
    tracked = t.market_prices.groupBy("division_nbr", "item_nbr").agg(
        F.max(F.col("final_all").isNotNull().cast("int")).alias("priced")
    )
    items = catalog.join(tracked, ["division_nbr", "item_nbr"], "left")
    out = items.groupBy("division_nbr").agg(
        F.count(F.lit(1)).alias("catalog_items"),
        F.count("priced").alias("tracked_items"),
        F.sum(F.coalesce("priced", F.lit(0))).cast("long").alias("priced_items"),
    )
    return out.withColumn("coverage", F.col("priced_items") / F.col("catalog_items"))

