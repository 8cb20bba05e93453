"""The recommendation report: actionable price changes, one row per unit and attribute set.

Decisions are filtered to approved changes with a real loss in the reported store groups, rows that
differ only in cost are collapsed keeping the largest cost, and values are formatted for the text
file (quoted descriptions, '-' for a missing number). Aggregation runs on the raw values and
formatting after it, so the hash aggregate never has to compare formatted text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.config import DECISION_COMPETITORS, DEFAULT_PRICING, PricingConfig
from shelfscope.functions.columns import empty_to_null, null_placeholder, quote_text
from shelfscope.schemas import REPORT_NAMES

# Grouping keys of the collapse: every report column except the cost and the two margins.
COLLAPSE_KEYS = [
    "store_group", "division_nbr", "item_nbr", "model_nbr", "current_store_nbr", "ha_non_ha", "region",
    "district", "location_city_desc", "store_type", "sku_nbr", "snc_uid_cd", "IMA_brand_name",
    "ecom_item_desc", "market_data_brand_name", "market_item_desc", "Current_Price_amt", "regular_price_amt",
    "min_market_price", "avg_market_price", "price_comp_amazon_or_other", "percent_off_from_market_price",
    "price_change_recommendation", "price_after_rules", "loss_value", "comments", "price_match_incart",
    "price_match_avail", "price_match_url", "price_match_competetor", "item_condition",
    *DECISION_COMPETITORS, "cadence_level_flg",
]


def actionable_filter(decisions: DataFrame, cfg: PricingConfig = DEFAULT_PRICING) -> DataFrame:
    """Keep approved changes ('Y') in the reported store groups with a loss of at least ``min_loss``."""
    return decisions.where(
        (F.col("price_change_recommendation") == F.lit(cfg.recommend_yes))
        & F.col("store_group").isin(list(cfg.report_groups))
        & (F.col("loss_value") >= F.lit(cfg.min_loss))
    )


def max_cost_collapse(actionable: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per distinct key set, with the largest ``sho_cost`` as ``max_cost``.

    ``extra_keys`` may add columns that are functions of the keys (they do not split groups).
    """
    return actionable.groupBy(*COLLAPSE_KEYS, *extra_keys).agg(F.max("sho_cost").alias("max_cost"))


def report_margin() -> Column:
    """New price minus the largest cost, or '-' without a cost."""
    margin = F.col("price_after_rules") - F.col("max_cost")
    return F.when(F.col("max_cost").isNull(), F.lit("-")).otherwise(margin.cast("string"))


def format_report(collapsed: DataFrame) -> DataFrame:
    """Format collapsed rows into the 45 report columns, in file order."""
    dashed = {name: null_placeholder(name) for name in [*DECISION_COMPETITORS, "cadence_level_flg", "loss_value"]}
    out = collapsed.select(
        "*",
        null_placeholder("max_cost").alias("sho_cost"),
        report_margin().alias("price_diff_SHO_vs_market"),
        report_margin().alias("adj_price_vs_cost"),
    )
    out = out.withColumns(
        {
            **dashed,
            "location_city_desc": quote_text("location_city_desc"),
            "ecom_item_desc": quote_text("ecom_item_desc"),
            "market_item_desc": quote_text("market_item_desc"),
            "comments": F.coalesce(F.col("comments"), F.lit("")),
        }
    )
    return out.select(*REPORT_NAMES)


def recommendation_report(decisions: DataFrame, cfg: PricingConfig = DEFAULT_PRICING) -> DataFrame:
    """The 45-column report from decision rows (empty strings are read as NULL first)."""
    actionable = actionable_filter(empty_to_null(decisions), cfg)
    return format_report(max_cost_collapse(actionable))


def unformatted_report_rows(decisions: DataFrame, cfg: PricingConfig = DEFAULT_PRICING) -> DataFrame:
    """Decision rows that reach the report, before collapsing and formatting."""
    return actionable_filter(empty_to_null(decisions), cfg)
