"""Market comparison, doubtful-price flags, tiered new price and the decision table.

``c`` is our current price, ``m`` the market price (``final_all``), ``a`` the market average and ``g``
the store group. Every conditional is NULL when its test is NULL, so a unit whose store has no group,
or whose market row lacks a needed number, gets no price or recommendation rather than a guess.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.config import DECISION_COMPETITORS, DEFAULT_PRICING, PriceTier, PricingConfig
from shelfscope.functions.columns import flag, nullable_conditional
from shelfscope.operators.enrichment import priced_units
from shelfscope.schemas import DECISION_NAMES


def _c() -> Column:
    return F.col("Current_Price_amt")


def _m() -> Column:
    return F.col("min_market_price")


def _a() -> Column:
    return F.col("avg_market_price")


def _g() -> Column:
    return F.col("store_group")


def market_gap() -> Column:
    """``c - m``, or 0 when there is no market price."""
    return F.when(_m().isNull(), F.lit(0.0)).otherwise(_c() - _m())


def market_gap_ratio() -> Column:
    """``(c - m) / c``, 0 when there is no market price, NULL when ``c`` is 0."""
    return F.when(_m().isNull(), F.lit(0.0)).otherwise(F.try_divide(_c() - _m(), _c()))


def outlier_missing_or_tiny(cfg: PricingConfig = DEFAULT_PRICING) -> Column:
    """1 when the market price is missing, tiny, or low for an item we price above 100."""
    return flag(
        (_m().isNull() | (_m() < cfg.tiny_market))
        | ((_c() > cfg.low_market_price_floor) & (_m() < cfg.low_market) & (_a() < cfg.low_market))
    )


def outlier_scale_mismatch(cfg: PricingConfig = DEFAULT_PRICING) -> Column:
    """1 when market and average are under 100 while we price above 1000."""
    return flag((_m() < cfg.scale_market) & (_a() < cfg.scale_market) & (_c() > cfg.scale_current))


def outlier_relative_gap(cfg: PricingConfig = DEFAULT_PRICING) -> Column:
    """1 when the market price is under 400 and we are more than half above it."""
    return flag((_m() < cfg.gap_market_ceiling) & (F.col("percent_off_from_market_price") > cfg.gap_ratio_limit))


def outlier_already_cheaper(cfg: PricingConfig = DEFAULT_PRICING) -> Column:
    """0 when ``c > m - m * 0.1``, else 1: we are already 10% or more under the market."""
    return nullable_conditional(_c() > (_m() - _m() * cfg.cheaper_margin), F.lit(0), F.lit(1))


def outlier_absolute_gap(cfg: PricingConfig = DEFAULT_PRICING) -> Column:
    """1 when we are more than 900 above the market."""
    return flag((_c() - _m()) > cfg.absolute_gap_limit)


def tier_test(tier: PriceTier) -> Column | None:
    tests: list[Column] = []
    if tier.groups is not None:
        tests.append(_g().isin(list(tier.groups)))
    if tier.needs_market_ok:
        tests.append(F.col("outlier4") == 0)
    if tier.divisions is not None:
        tests.append(F.col("division_nbr").isin(list(tier.divisions)))
    if tier.min_market is not None:
        tests.append(_m() >= tier.min_market)
    if tier.max_market is not None:
        tests.append(_m() < tier.max_market if tier.max_exclusive else _m() <= tier.max_market)
    if not tests:
        return None
    out = tests[0]
    for t in tests[1:]:
        out = out & t
    return out


def tier_price(tier: PriceTier) -> Column:
    price = _m() * tier.factor if tier.factor != 1.0 else _m()
    return price - tier.offset if tier.offset else price


def tiered(cfg: PricingConfig = DEFAULT_PRICING, value=tier_price) -> Column:
    """The first matching tier's ``value``; a NULL test ends the search with NULL."""
    tiers = list(cfg.tiers)
    result = value(tiers[-1])
    for tier in reversed(tiers[:-1]):
        result = nullable_conditional(tier_test(tier), value(tier), result)
    return result


def tiered_price(cfg: PricingConfig = DEFAULT_PRICING) -> Column:
    """The new price ``price_after_rules`` from the first matching tier."""
    return tiered(cfg)


def tier_number(cfg: PricingConfig = DEFAULT_PRICING) -> Column:
    """The number of the tier that sets the new price (NULL when undecided)."""
    return tiered(cfg, lambda t: F.lit(t.number))


def recommendation_flag(cfg: PricingConfig = DEFAULT_PRICING) -> Column:
    """'Y' when no flag is set and the new price is positive, 'N' when not, NULL when unknown."""
    flags = F.col("outlier1") + F.col("outlier2") + F.col("outlier3") + F.col("outlier4") + F.col("outlier5")
    cond = (flags == 0) & (F.col("price_after_rules") > 0)
    return nullable_conditional(cond, F.lit(cfg.recommend_yes), F.lit(cfg.recommend_no))


def decision_columns(
    enriched: DataFrame, cfg: PricingConfig = DEFAULT_PRICING, keep: Sequence[str] = ()
) -> DataFrame:
    """Rename enriched units to the decision vocabulary and add every computed column, in table order.

    Further columns of ``enriched`` named in ``keep`` come last.
    """
    named = enriched.select(
        "store_group", "division_nbr", "item_nbr", "model_nbr",
        F.col("store_nbr").alias("current_store_nbr"),
        F.lit("HA").alias("ha_non_ha"),
        "region", "district", "location_city_desc",
        F.col("store_format").alias("store_type"),
        "sku_nbr",
        F.col("core_cost").alias("sho_cost"),
        "snc_uid_cd",
        F.col("brand_nm").alias("IMA_brand_name"),
        F.col("item_desc").alias("ecom_item_desc"),
        F.col("manufacturer").alias("market_data_brand_name"),
        F.col("product_name").alias("market_item_desc"),
        "Current_Price_amt", "regular_price_amt",
        F.col("final_all").alias("min_market_price"),
        F.col("avg_price").alias("avg_market_price"),
        F.col("amazon_price_match").cast("string").alias("price_comp_amazon_or_other"),
        F.lit("").alias("comments"),
        "price_match_incart", "price_match_avail", "price_match_url",
        F.col("price_match_all_items").alias("price_match_competetor"),
        "item_condition", *DECISION_COMPETITORS, "cadence_level_flg", *keep,
    )
    scored = named.withColumns(
        {
            "price_diff_SHO_vs_market": market_gap(),
            "percent_off_from_market_price": market_gap_ratio(),
            "outlier1": outlier_missing_or_tiny(cfg),
            "outlier2": outlier_scale_mismatch(cfg),
            "outlier4": outlier_already_cheaper(cfg),
            "outlier5": outlier_absolute_gap(cfg),
        }
    )
    scored = scored.withColumns({"outlier3": outlier_relative_gap(cfg), "price_after_rules": tiered_price(cfg)})
    scored = scored.withColumns(
        {
            "loss_value": _c() - F.col("price_after_rules"),
            "adjusted_price_vs_cost": F.col("price_after_rules") - F.col("sho_cost"),
            "price_change_recommendation": recommendation_flag(cfg),
        }
    )
    return scored.select(*DECISION_NAMES, *keep)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Keep identical rows once (all columns compared, NULL equal to NULL)."""
    return df.distinct()


def price_decisions(
    units: DataFrame,
    specials: DataFrame,
    models: DataFrame,
    hierarchy: DataFrame,
    profiles: DataFrame,
    costs: DataFrame,
    market: DataFrame,
    cfg: PricingConfig = DEFAULT_PRICING,
) -> DataFrame:
    """The 50-column decision table: one row per distinct unit decision, Y, N and undecided alike.

    Rows come out distinct without a final de-duplication: ``priced_units`` joins distinct unit
    rows to distinct lookup rows, and every column it carries reaches the table unchanged.
    """
    enriched = priced_units(units, specials, models, hierarchy, profiles, costs, market, cfg)
    return decision_columns(enriched, cfg)
