"""How stock reacts to prices and to online listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNIT = ["store_nbr", "division_nbr", "item_nbr", "sku_nbr"]
PLACE = ["store_nbr", "division_nbr", "item_nbr"]


def sell_through(history: DataFrame, days: int = 7) -> DataFrame:
    """Every shelf price cut, with the units sold in the ``days`` days before it and from it on.

    Units sold on a day are the fall in stock from the calendar day before. A day without rows has no
    stock, so the day after the last row of a series may have sales of its own: it is added where the
    table still covers it. Rows are summed per day first; everything else happens inside one item of a store.
    """
    price = F.when(F.col("current_sell_price_amt") > 0, F.col("current_sell_price_amt"))
    daily = history.groupBy(*UNIT, "create_dt").agg(
        F.min(price).alias("price"), F.coalesce(F.sum(F.col("on_hand_qty").cast("long")), F.lit(0)).alias("stock")
    )
    last_day = history.select(F.max("create_dt")).scalar()
    in_order = Window.partitionBy(*UNIT).orderBy("create_dt")
    follows = F.lag("create_dt").over(in_order) == F.date_sub("create_dt", 1)
    next_day = F.date_add("create_dt", 1)
    alone = ~F.coalesce(F.lead("create_dt").over(in_order) == next_day, F.lit(False)) & (next_day <= last_day)
    before = F.when(follows, F.lag("stock").over(in_order)).otherwise(0)
    old_price = F.last("price", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    rows = daily.select(
        *UNIT,
        F.struct("create_dt", F.greatest(before - F.col("stock"), F.lit(0)).alias("sold"), "price", old_price.alias("old_price")).alias("own"),
        F.when(alone, F.struct(next_day.alias("create_dt"), F.greatest("stock", F.lit(0)).alias("sold"))).alias("after"),
    )
    own = F.col("own")
    absent = F.struct(
        F.col("after.create_dt"), F.col("after.sold"), F.lit(None).cast("double").alias("price"), F.lit(None).cast("double").alias("old_price")
    )
    both = rows.select(*UNIT, F.inline(F.when(F.col("after").isNull(), F.array(own)).otherwise(F.array(own, absent))))
    by_day = Window.partitionBy(*UNIT).orderBy(F.unix_date("create_dt"))
    sums = {
        "sold_before": F.coalesce(F.sum("sold").over(by_day.rangeBetween(-days, -1)), F.lit(0)),
        "sold_after": F.sum("sold").over(by_day.rangeBetween(0, days - 1)),
    }
    cuts = both.withColumns(sums).where(F.col("price") < F.col("old_price"))
    return cuts.select("create_dt", *UNIT, "old_price", F.col("price").alias("new_price"), *sums)


def stock_and_listings(stock: DataFrame, units: DataFrame) -> DataFrame:
    """Places where the quantity on hand and the number of listed units differ.

    Repeated stock rows count once, and so do repeated units. Both sides are counted apart and then added
    up together, so a place that only one side knows has 0 on the other.
    """
    none = F.lit(0).cast("long")
    on_hand = stock.distinct().select(*PLACE, F.col("on_hand_qty").cast("long").alias("on_hand"), none.alias("listed"))
    listed = units.select(*PLACE, "snc_uid_cd").distinct().select(*PLACE, none.alias("on_hand"), F.lit(1).cast("long").alias("listed"))
    both = on_hand.union(listed).groupBy(*PLACE).agg(F.sum("on_hand").alias("on_hand"), F.sum("listed").alias("listed"))
    gap = F.col("on_hand") - F.col("listed")
    return both.where(gap != 0).select(*PLACE, F.when(gap > 0, "not_listed").otherwise("no_stock").alias("issue"), "on_hand", "listed", gap.alias("gap"))
