"""Pricing jobs over a folder of retail tables: candidates, decisions, report and their audits.

Each job takes ``(spark, tables_dir)`` and returns a lazy DataFrame. Jobs that read the decision
table build it from the raw tables in the same plan; ``market`` may replace the stored market
snapshot (for instance with a freshly parsed feed).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.config import DECISION_COMPETITORS, DEFAULT_PRICING, PricingConfig
from shelfscope.operators import enrichment as enr
from shelfscope.operators import pricing as pr
from shelfscope.operators import report as rep
from shelfscope.sources.tables import Tables


def repricing_candidates(spark: SparkSession, tables_dir: str, cfg: PricingConfig = DEFAULT_PRICING) -> DataFrame:
    """Discounted, active online units of the priced divisions, prices in dollars."""
    return enr.repricing_candidates(Tables(spark, tables_dir).unit_inventory, cfg)


def approved_specials(spark: SparkSession, tables_dir: str, cfg: PricingConfig = DEFAULT_PRICING) -> DataFrame:
    """Approved markdowns of the pricing year with zero-padded unit keys."""
    return enr.approved_specials(Tables(spark, tables_dir).manager_specials, cfg)


def units_without_specials(spark: SparkSession, tables_dir: str, cfg: PricingConfig = DEFAULT_PRICING) -> DataFrame:
    """Candidate units left after removing those under an approved special."""
    t = Tables(spark, tables_dir)
    candidates = enr.repricing_candidates(t.unit_inventory, cfg)
    return enr.exclude_specials(candidates, enr.approved_specials(t.manager_specials, cfg)).select(
        *enr.CANDIDATE_COLUMNS
    )


def price_decisions(
    spark: SparkSession,
    tables_dir: str,
    cfg: PricingConfig = DEFAULT_PRICING,
    market: DataFrame | None = None,
) -> DataFrame:
    """The 50-column decision table, against the stored market snapshot unless ``market`` is given."""
    t = Tables(spark, tables_dir)
    return pr.price_decisions(
        t.unit_inventory, t.manager_specials, t.item_models, t.item_hierarchy, t.store_profiles,
        t.core_costs, t.market_prices if market is None else market, cfg,
    )


def recommendation_report(spark: SparkSession, tables_dir: str, cfg: PricingConfig = DEFAULT_PRICING) -> DataFrame:
    """The 45-column report of actionable price changes."""
    return rep.recommendation_report(price_decisions(spark, tables_dir, cfg), cfg)


def actionable_decisions(spark: SparkSession, tables_dir: str, cfg: PricingConfig = DEFAULT_PRICING) -> DataFrame:
    """Decision rows that qualify for the report, unchanged (all 50 columns)."""
    return rep.actionable_filter(price_decisions(spark, tables_dir, cfg), cfg)


def market_gap_by_unit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap and relative gap between our price and the market price, per unit and market row."""
    d = price_decisions(spark, tables_dir).select("snc_uid_cd", "Current_Price_amt", "min_market_price").distinct()
    return d.select("*", pr.market_gap().alias("gap"), pr.market_gap_ratio().alias("gap_ratio"))


def market_outlier_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units flagged, clear and undecided for each doubtful-price flag, per division.

    The five flag columns are unpivoted into (flag, value) rows, then counted with exact distinct
    units per state.
    """
    d = price_decisions(spark, tables_dir)
    long = d.select(
        "division_nbr", "snc_uid_cd",
        F.expr(
            "stack(5, 'outlier1', outlier1, 'outlier2', outlier2, 'outlier3', outlier3, "
            "'outlier4', outlier4, 'outlier5', outlier5) as (flag, value)"
        ),
    ).distinct()
    return long.groupBy("division_nbr", "flag").agg(
        F.count_distinct(F.when(F.col("value") == 1, F.col("snc_uid_cd"))).alias("flagged"),
        F.count_distinct(F.when(F.col("value") == 0, F.col("snc_uid_cd"))).alias("clear"),
        F.count_distinct(F.when(F.col("value").isNull(), F.col("snc_uid_cd"))).alias("unknown"),
    )


def tiered_price_by_unit(spark: SparkSession, tables_dir: str, cfg: PricingConfig = DEFAULT_PRICING) -> DataFrame:
    """The new price and the tier that set it, per unit and market row."""
    d = price_decisions(spark, tables_dir, cfg).select(
        "snc_uid_cd", "store_group", "division_nbr", "min_market_price", "outlier4"
    ).distinct()
    return d.select(
        "*", pr.tier_number(cfg).cast("int").alias("tier"), pr.tiered_price(cfg).alias("price_after_rules")
    )


def recommendation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Y, N and undecided counts and total loss by store group and division."""
    d = price_decisions(spark, tables_dir)
    return d.groupBy("store_group", "division_nbr", "price_change_recommendation").agg(
        F.count(F.lit(1)).alias("decision_rows"),
        F.count_distinct("snc_uid_cd").alias("units"),
        F.sum("loss_value").alias("loss_total"),
    )


def _reported_rows(spark: SparkSession, tables_dir: str, cfg: PricingConfig = DEFAULT_PRICING) -> DataFrame:
    """Report rows before formatting: actionable decisions collapsed to the largest cost, with their tier.

    The tier depends on the store group, division, market price and ``outlier4``; all of them are
    fixed within a report row, so it is carried through the collapse as an extra key.
    """
    actionable = rep.unformatted_report_rows(price_decisions(spark, tables_dir, cfg), cfg)
    tiered = actionable.withColumn("tier", pr.tier_number(cfg).cast("int"))
    return rep.max_cost_collapse(tiered, ("tier",))


def _set_sum(c: str) -> Column:
    """Sum of the distinct non-NULL values of ``c`` within a group (NULL when there are none)."""
    values = F.collect_set(c)
    return F.when(F.size(values) > 0, F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x))


def tier_summary(spark: SparkSession, tables_dir: str, cfg: PricingConfig = DEFAULT_PRICING) -> DataFrame:
    """Reported changes per pricing tier: units, loss and average new price.

    A first aggregation per (tier, unit) keeps each unit's distinct losses and its price sum; the
    second rolls units up to tiers. Both aggregate partially before their shuffle.
    """
    rows = _reported_rows(spark, tables_dir, cfg)
    per_unit = rows.groupBy("tier", "snc_uid_cd").agg(
        _set_sum("loss_value").alias("loss"),
        F.sum("price_after_rules").alias("price_sum"),
        F.count("price_after_rules").alias("price_rows"),
    )
    return per_unit.groupBy("tier").agg(
        F.count(F.lit(1)).alias("units"),
        F.sum("loss").alias("loss_total"),
        (F.sum("price_sum") / F.sum("price_rows")).alias("avg_new_price"),
    )


def markdown_loss_by_store(spark: SparkSession, tables_dir: str, cfg: PricingConfig = DEFAULT_PRICING) -> DataFrame:
    """Total markdown loss of reported changes per store, with its region and district.

    Each unit's loss and current price are counted once per distinct value.
    """
    keys = ["current_store_nbr", "region", "district"]
    rows = _reported_rows(spark, tables_dir, cfg)
    per_unit = rows.groupBy(*keys, "snc_uid_cd").agg(
        _set_sum("loss_value").alias("loss"), _set_sum("Current_Price_amt").alias("current")
    )
    return per_unit.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("units"),
        F.sum("loss").alias("loss_total"),
        F.sum("current").alias("current_total"),
    )


def below_cost_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approved changes whose new price is below the unit's core cost."""
    d = price_decisions(spark, tables_dir).where(
        (F.col("price_change_recommendation") == "Y") & (F.col("adjusted_price_vs_cost") < 0)
    )
    out = d.select("snc_uid_cd", "division_nbr", "current_store_nbr", "sho_cost", "price_after_rules")
    out = out.dropDuplicates(["snc_uid_cd", "sho_cost", "price_after_rules"])
    return out.withColumn("below_cost", F.col("sho_cost") - F.col("price_after_rules"))


def gap_ratio_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average and spread of our price against the market, per store group and division."""
    d = price_decisions(spark, tables_dir).where(F.col("min_market_price").isNotNull())
    d = d.dropDuplicates(["snc_uid_cd", "min_market_price", "store_group"])
    return d.groupBy("store_group", "division_nbr").agg(
        F.count(F.lit(1)).alias("units"),
        F.avg("percent_off_from_market_price").alias("avg_ratio"),
        F.sum((F.col("Current_Price_amt") > F.col("min_market_price")).cast("long")).alias("above_market"),
    )


def competitor_undercut_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Priced units where a named competitor is cheaper than us, with the cheapest such competitor."""
    d = price_decisions(spark, tables_dir).select("snc_uid_cd", "Current_Price_amt", *DECISION_COMPETITORS).distinct()
    offers = F.array(
        *[F.struct(F.col(c).alias("price"), F.lit(c).alias("competitor")) for c in DECISION_COMPETITORS]
    )
    priced = F.filter(offers, lambda o: o["price"].isNotNull())
    lowest = F.array_min(priced)
    out = d.select("snc_uid_cd", "Current_Price_amt", lowest.alias("low"))
    out = out.where(F.col("low.price") < F.col("Current_Price_amt"))
    return out.select(
        "snc_uid_cd", "Current_Price_amt",
        F.col("low.competitor").alias("competitor"),
        F.col("low.price").alias("low_price"),
        (F.col("Current_Price_amt") - F.col("low.price")).alias("undercut"),
    )


def multi_row_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units on more than one decision row, with how many distinct values each fanned-out column has."""
    d = price_decisions(spark, tables_dir)
    out = d.groupBy("snc_uid_cd").agg(
        F.count(F.lit(1)).alias("decision_rows"),
        F.count_distinct("model_nbr").alias("models"),
        F.count_distinct("IMA_brand_name").alias("brands"),
        F.count_distinct("sho_cost").alias("costs"),
        F.count_distinct("min_market_price").alias("market_prices"),
        F.count_distinct("store_group").alias("group_values"),
    )
    return out.where(F.col("decision_rows") >= 2)
