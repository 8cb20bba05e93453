"""Estimated market prices for items that no competitor price is known for.

The estimate is the item's cost times the usual markup, or, without a cost, the usual price. Both are
medians over similar items that have a price: those of the same division and brand, else of the division,
else all. A group counts only if it has enough items; medians keep single wrong prices from mattering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.joins import bounded_broadcast

ITEM = ["division_nbr", "item_nbr"]
LEAST_ITEMS = 8


def _positive(value: str) -> Column:
    """The value if it is a finite number above 0."""
    return F.when((F.col(value) > 0) & (F.col(value) < float("inf")), F.col(value))


def item_facts(hierarchy: DataFrame, costs: DataFrame, market: DataFrame) -> DataFrame:
    """One row per item of the hierarchy: its brand, cost and market price, each NULL if unknown.

    The core cost goes before the hierarchy's cost; several costs are averaged.
    """
    items = hierarchy.groupBy(*ITEM).agg(F.min("brand_nm").alias("brand_nm"), F.avg(_positive("cost_amt")).alias("listed_cost"))
    core = costs.groupBy(*ITEM).agg(F.avg(_positive("core_cost")).alias("core_cost"))
    prices = market.groupBy(*ITEM).agg(F.min("final_all").alias("price"))
    joined = items.join(core, ITEM, "left").join(prices, ITEM, "left")
    return joined.select(*ITEM, "brand_nm", F.coalesce("core_cost", "listed_cost").alias("cost"), "price")


def usual_prices(facts: DataFrame, keys: list[str], least_items: int) -> DataFrame:
    """The median markup over cost and the median price of each group, where it has enough items."""
    known = facts.select(*keys, _positive("price").alias("price"), "cost").where(F.col("price").isNotNull())
    medians = {"markup": F.col("price") / F.col("cost"), "usual_price": F.col("price")}
    return known.groupBy(*keys).agg(*(
        F.when(F.count(value) >= least_items, F.percentile_approx(value, 0.5, 10_000)).alias(name) for name, value in medians.items()
    ))


def estimate_prices(facts: DataFrame, least_items: int = LEAST_ITEMS) -> DataFrame:
    """``estimated_price`` for every item without a price; no rows if no item has a price above 0."""
    overall = usual_prices(facts, [], 1)
    wanted = facts.where(F.col("price").isNull())
    markups, prices = [], []
    for level, keys in enumerate((["division_nbr", "brand_nm"], ["division_nbr"])):
        names = f"markup_{level}", f"usual_price_{level}"
        usual = usual_prices(facts, keys, least_items).withColumnsRenamed(dict(zip(("markup", "usual_price"), names, strict=True)))
        wanted = wanted.join(bounded_broadcast(usual), keys, "left")
        markups.append(F.col(names[0]))
        prices.append(F.col(names[1]))
    markup = F.coalesce(*markups, overall.select("markup").scalar())
    estimate = F.coalesce(_positive("cost") * markup, *prices, overall.select("usual_price").scalar())
    return wanted.select(*ITEM, estimate.alias("estimated_price")).where(F.col("estimated_price").isNotNull())
