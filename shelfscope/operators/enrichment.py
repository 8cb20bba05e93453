"""Candidate units for repricing and their enrichment with model, brand, store, cost and market data.

Units grow with volume; every lookup is reference data that grows with the catalog. Each lookup is
pruned to the columns used and de-duplicated before its join: the decision table keeps identical
rows once, so identical lookup rows could only add copies that are removed at the end anyway.
Lookups are broadcast when provably small, so the unit rows are not shuffled for these joins.
Each join takes ``distinct_lookup=False`` to keep repeated lookup rows (and the rows they multiply)
when it is used on its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.config import DEFAULT_PRICING, PricingConfig
from shelfscope.functions.columns import pad_code
from shelfscope.functions.joins import bounded_broadcast

ITEM_KEY = ["division_nbr", "item_nbr"]
CANDIDATE_COLUMNS = [
    "snc_uid_cd", "division_nbr", "item_nbr", "line_nbr", "subline_nbr", "store_nbr", "sku_nbr",
    "transaction_nbr", "item_desc", "Current_Price_amt", "regular_price_amt", "cadence_level_flg",
]
SPECIAL_KEYS = ["division_nbr", "item_nbr", "transaction_nbr", "snc_uid_cd"]
# Unit columns that reach the decision table (line, subline and transaction numbers do not).
DECIDED_UNIT_COLUMNS = [
    "snc_uid_cd", "division_nbr", "item_nbr", "store_nbr", "sku_nbr", "item_desc", "Current_Price_amt",
    "regular_price_amt", "cadence_level_flg",
]


def description_ok(pattern: str = DEFAULT_PRICING.description_exclusion) -> Column:
    """False when the lower-cased description matches ``.*<pattern>.*`` as a whole-text match.

    The wildcard does not cross line breaks, so a description holding a line break never matches
    and passes. A NULL description gives NULL, so filters drop it.
    """
    text = F.lower(F.col("item_desc"))
    return ~text.rlike(f"\\A.*{pattern}.*\\z")


def candidate_predicate(cfg: PricingConfig = DEFAULT_PRICING, with_description: bool = True) -> Column:
    cond = (
        (F.col("active_flg") == F.lit(cfg.active_flag))
        & (F.col("store_unit_type_cd") == F.lit(cfg.unit_type))
        & (F.col("sku_nbr") == F.lit(cfg.sku))
        & F.col("division_nbr").isin(list(cfg.divisions))
        & (F.col("cadence_level_flg") != F.lit(cfg.excluded_cadence))
        & (F.col("current_price_amt") < F.col("regular_price_amt"))
    )
    return cond & description_ok(cfg.description_exclusion) if with_description else cond


def repricing_candidates(units: DataFrame, cfg: PricingConfig = DEFAULT_PRICING) -> DataFrame:
    """Discounted, active online units of the priced divisions, prices converted from cents."""
    return units.where(candidate_predicate(cfg)).select(
        "snc_uid_cd", "division_nbr", "item_nbr", "line_nbr", "subline_nbr", "store_nbr", "sku_nbr",
        "transaction_nbr", "item_desc",
        (F.col("current_price_amt").cast("double") / 100).alias("Current_Price_amt"),
        (F.col("regular_price_amt").cast("double") / 100).alias("regular_price_amt"),
        "cadence_level_flg",
    )


def approved_specials(specials: DataFrame, cfg: PricingConfig = DEFAULT_PRICING) -> DataFrame:
    """Approved markdowns of the pricing year with unit keys zero-padded to the unit table's widths."""
    kept = specials.where(
        (F.col("approval_flag") == F.lit(cfg.special_approval)) & (F.col("year_nbr") == F.lit(cfg.special_year))
    )
    return kept.select(
        "special_id",
        pad_code("division_number", 3).alias("division_nbr"),
        pad_code("item_number", 5).alias("item_nbr"),
        pad_code("plus_4_number", 4).alias("plus_4_nbr"),
        F.col("item_uid").alias("uid_cd"),
    )


def special_keys(approved: DataFrame) -> DataFrame:
    """The approved specials as unit keys, once each."""
    return approved.select(
        "division_nbr", "item_nbr",
        F.col("plus_4_nbr").alias("transaction_nbr"),
        F.col("uid_cd").alias("snc_uid_cd"),
    ).distinct()


def exclude_specials(units: DataFrame, approved: DataFrame) -> DataFrame:
    """Remove units under an approved special (anti join; a NULL key removes nothing)."""
    return units.join(special_keys(approved), SPECIAL_KEYS, "left_anti")


MODEL_FIELDS = [*ITEM_KEY, "model_nbr"]
BRAND_FIELDS = [*ITEM_KEY, "brand_nm"]
STORE_FIELDS = ["store_nbr", "region", "district", "location_city_desc", "store_format", "store_group"]
COST_FIELDS = [*ITEM_KEY, "core_cost"]


def join_models(units: DataFrame, models: DataFrame, distinct_lookup: bool = True) -> DataFrame:
    """Inner join to item models: adds ``model_nbr``; items without a model drop out."""
    lookup = models.select(*MODEL_FIELDS)
    lookup = lookup.distinct() if distinct_lookup else lookup
    return units.join(bounded_broadcast(lookup), ITEM_KEY, "inner")


def join_brands(units: DataFrame, hierarchy: DataFrame, distinct_lookup: bool = True) -> DataFrame:
    """Left join to the item hierarchy on division and item only: adds ``brand_nm``."""
    lookup = hierarchy.select(*BRAND_FIELDS)
    lookup = lookup.distinct() if distinct_lookup else lookup
    return units.join(bounded_broadcast(lookup), ITEM_KEY, "left")


def join_store_attributes(units: DataFrame, profiles: DataFrame, distinct_lookup: bool = True) -> DataFrame:
    """Left join to store profiles: adds region, district, city, format and store group."""
    lookup = profiles.select(*STORE_FIELDS)
    lookup = lookup.distinct() if distinct_lookup else lookup
    return units.join(bounded_broadcast(lookup), "store_nbr", "left")


def join_core_costs(units: DataFrame, costs: DataFrame, distinct_lookup: bool = True) -> DataFrame:
    """Left join to core costs: adds ``core_cost``; an item with two costs gets two rows."""
    lookup = costs.select(*COST_FIELDS)
    lookup = lookup.distinct() if distinct_lookup else lookup
    return units.join(bounded_broadcast(lookup), ITEM_KEY, "left")


MARKET_FIELDS = [
    "division_nbr", "item_nbr", "manufacturer", "product_name", "price_match_all_items", "final_all",
    "amazon_price_match", "avg_price", "abt_electronics_us_price", "amazon_marketplace_us_price",
    "amazon_us_price", "bestbuy_us_price", "costco_us_price", "home_depot_us_price", "jc_penney_us_price",
    "lowes_us_price", "menards_us_price", "sears_us_price", "price_match_url", "price_match_avail",
    "item_condition", "price_match_incart",
]


def join_market_prices(
    units: DataFrame, market: DataFrame, distinct_lookup: bool = True, keep: Sequence[str] = ()
) -> DataFrame:
    """Inner join to the market snapshot: adds the market price, average, competitor prices and match details,
    and the further market columns named in ``keep``."""
    lookup = market.select(*MARKET_FIELDS, *keep)
    lookup = lookup.distinct() if distinct_lookup else lookup
    return units.join(bounded_broadcast(lookup), ITEM_KEY, "inner")


def join_lookups(
    units: DataFrame,
    models: DataFrame,
    hierarchy: DataFrame,
    profiles: DataFrame,
    costs: DataFrame,
    market: DataFrame,
    keep_market: Sequence[str] = (),
    distinct_lookups: bool = True,
) -> DataFrame:
    """Enrich units with every lookup.

    The two inner joins (models, market) run first so units without a model or market row drop out early.
    """
    priced = join_market_prices(join_models(units, models, distinct_lookups), market, distinct_lookups, keep_market)
    stores = join_store_attributes(join_brands(priced, hierarchy, distinct_lookups), profiles, distinct_lookups)
    return join_core_costs(stores, costs, distinct_lookups)


def priced_units(
    units: DataFrame,
    specials: DataFrame,
    models: DataFrame,
    hierarchy: DataFrame,
    profiles: DataFrame,
    costs: DataFrame,
    market: DataFrame,
    cfg: PricingConfig = DEFAULT_PRICING,
    dedupe_units: bool = True,
    keep_market: Sequence[str] = (),
) -> DataFrame:
    """Candidates without approved specials, each once, enriched with every lookup.

    Only the unit columns the decision table keeps are carried past the special check, and they are
    de-duplicated there: together with the de-duplicated lookups this makes every enriched row
    distinct, so the decision table needs no de-duplication of its own wide rows. The one shuffle of
    unit rows is thus on narrow rows, before any lookup can multiply them. A stream
    passes ``dedupe_units=False`` and removes repeated units with its own watermarked state. Market columns
    named in ``keep_market`` are carried along.
    """
    candidates = exclude_specials(repricing_candidates(units, cfg), approved_specials(specials, cfg))
    kept = candidates.select(*DECIDED_UNIT_COLUMNS)
    kept = kept.distinct() if dedupe_units else kept
    return join_lookups(kept, models, hierarchy, profiles, costs, market, keep_market)
