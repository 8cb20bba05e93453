"""Each building block of the eligibility and pricing jobs, run on its own over whole tables.

These jobs expose one operator at a time (a scan, a filter, a join, an aggregate, a column rule) so
that its output can be inspected, tested and timed in isolation. The end-to-end jobs compose the
same operator functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.config import DECISION_COMPETITORS, DEFAULT_DAY, DEFAULT_PRICING, RULES_VARIANT_A
from shelfscope.functions import columns as cols
from shelfscope.operators import eligibility as elig
from shelfscope.operators import enrichment as enr
from shelfscope.operators import pricing as pr
from shelfscope.operators import report as rep
from shelfscope.schemas import MARKET_SCHEMA
from shelfscope.session import run_folder
from shelfscope.sources import sinks
from shelfscope.sources.tables import TABLE_NAMES, Tables, read_table
from shelfscope.sources.tables import catalog_scan as scan_catalog_table

# -- Scans, sources and sinks ------------------------------------------------------------------


def catalog_scan(spark: SparkSession, tables_dir: str, name: str = "inventory_history") -> DataFrame:
    """Register every table of ``tables_dir`` in the session catalog and scan ``name`` through it."""
    for table in TABLE_NAMES:
        read_table(spark, tables_dir, table).createOrReplaceTempView(table)
    return scan_catalog_table(spark, name)


def _feed_text(spark: SparkSession, tables_dir: str) -> str:
    """Write the delivered feed lines as the text file they arrive as; returns its folder."""
    path = f"{run_folder(spark, 'feed_text')}/market_feed"
    Tables(spark, tables_dir).market_feed.write.mode("overwrite").text(path)
    return path


def delimited_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the delivered feed text as headerless 0x01-delimited fields against the 37-column schema."""
    return sinks.delimited_scan(spark, _feed_text(spark, tables_dir), MARKET_SCHEMA)


def external_table(spark: SparkSession, tables_dir: str, name: str = "market_feed_text") -> DataFrame:
    """Declare a catalog table with the fixed market schema over the delivered feed text."""
    return sinks.external_table(
        spark, name, MARKET_SCHEMA, _feed_text(spark, tables_dir), "Competitor market feed, as delivered"
    )


def overwrite_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace a stored decision table (Parquet) and read the committed output back."""
    from shelfscope.plans.pricing_jobs import price_decisions

    path = f"{run_folder(spark, 'overwrite_sink')}/price_decisions"
    sinks.overwrite_sink(price_decisions(spark, tables_dir), path)
    return sinks.read_parquet_complete(spark, path)


# -- Projections and filters ---------------------------------------------------------------------

MARKET_LOOKUP_RENAMES = [
    ("division_nbr", "division_nbr"), ("item_nbr", "item_nbr"), ("div_item", "div_item"),
    ("manufacturer", "manufacturer"), ("market_item_desc", "product_name"),
    ("price_match_all_items", "price_match_all_items"), ("final_all", "final_all"),
    ("amazon_or_other", "amazon_price_match"), ("avg_price", "avg_price"),
    ("abt_electronics_us_price", "abt_electronics_us_price"),
    ("amazon_marketplace_us_price", "amazon_marketplace_us_price"), ("amazon_us_price", "amazon_us_price"),
    ("bestbuy_us_price", "bestbuy_us_price"), ("costco_us_price", "costco_us_price"),
    ("home_depot_us_price", "home_depot_us_price"), ("jc_penney_us_price", "jc_penney_us_price"),
    ("lowes_us_price", "lowes_us_price"), ("menards_us_price", "menards_us_price"),
    ("sears_us_price", "sears_us_price"), ("price_match_url", "price_match_url"),
    ("price_match_avail", "price_match_avail"), ("item_condition", "item_condition"),
    ("price_match_incart", "price_match_incart"),
]


def project_rename(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 23 market columns the pricing dataflow keeps, renamed and ordered."""
    return cols.project_rename(Tables(spark, tables_dir).market_prices, MARKET_LOOKUP_RENAMES)


def constant_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate units with the constant columns of the decision table (``ha_non_ha``, ``comments``)."""
    candidates = enr.repricing_candidates(Tables(spark, tables_dir).unit_inventory)
    return cols.constant_columns(candidates, {"ha_non_ha": "HA", "comments": ""})


def stock_status_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock rows of every day with a sellable status and a positive quantity."""
    return elig.stock_status_filter(Tables(spark, tables_dir).inventory_history)


def store_allow_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock rows of every day at stores of the store list (here: every store of the store table)."""
    t = Tables(spark, tables_dir)
    return elig.store_allow_list(t.inventory_history, t.outlet_stores.select("store_nbr"))


def snapshot_filter(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Stock rows of one snapshot day."""
    return elig.snapshot_filter(Tables(spark, tables_dir).inventory_history, day)


def category_rule_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock rows of every day that meet at least one category rule (variant A)."""
    return elig.category_rule_filter(Tables(spark, tables_dir).inventory_history, RULES_VARIANT_A)


def description_exclusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units whose description passes the exclusion test (NULL descriptions are dropped)."""
    units = Tables(spark, tables_dir).unit_inventory
    return units.where(enr.description_ok(DEFAULT_PRICING.description_exclusion))


def actionable_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decision rows that qualify for the report."""
    from shelfscope.plans.pricing_jobs import actionable_decisions

    return actionable_decisions(spark, tables_dir)


# -- Joins --------------------------------------------------------------------------------------


def join_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stock row joined to the store table."""
    t = Tables(spark, tables_dir)
    return elig.join_stores(t.inventory_history, t.outlet_stores)


def join_hierarchy_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stock row joined to the item hierarchy on its five keys, with the unit cost."""
    t = Tables(spark, tables_dir)
    return elig.join_hierarchy_cost(t.inventory_history, t.item_hierarchy)


def _kept_candidates(t: Tables) -> DataFrame:
    return enr.exclude_specials(enr.repricing_candidates(t.unit_inventory), enr.approved_specials(t.manager_specials))


def exclude_specials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate units without an approved special."""
    return _kept_candidates(Tables(spark, tables_dir)).select(*enr.CANDIDATE_COLUMNS)


def join_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate units joined to their model numbers."""
    t = Tables(spark, tables_dir)
    return enr.join_models(_kept_candidates(t), t.item_models, distinct_lookup=False)


def join_brands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate units with their brand, where the hierarchy knows one."""
    t = Tables(spark, tables_dir)
    return enr.join_brands(_kept_candidates(t), t.item_hierarchy, distinct_lookup=False)


def join_store_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate units with their store's region, district, city, format and group."""
    t = Tables(spark, tables_dir)
    return enr.join_store_attributes(_kept_candidates(t), t.store_profiles, distinct_lookup=False)


def join_core_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate units with their core costs."""
    t = Tables(spark, tables_dir)
    return enr.join_core_costs(_kept_candidates(t), t.core_costs, distinct_lookup=False)


def join_market_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate units joined to the market snapshot."""
    t = Tables(spark, tables_dir)
    return enr.join_market_prices(_kept_candidates(t), t.market_prices, distinct_lookup=False)


# -- Aggregations -------------------------------------------------------------------------------


def inventory_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost, price and quantity totals of the whole joined history by the ten report keys."""
    t = Tables(spark, tables_dir)
    joined = elig.join_hierarchy_cost(elig.join_stores(t.inventory_history, t.outlet_stores), t.item_hierarchy)
    return elig.inventory_totals(joined)


def max_cost_collapse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actionable decision rows collapsed to one per report key set, with the largest cost."""
    from shelfscope.plans.pricing_jobs import price_decisions

    return rep.max_cost_collapse(rep.unformatted_report_rows(price_decisions(spark, tables_dir)))


def distinct_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decision rows with identical rows kept once, de-duplicated on all 50 columns at the end.

    Unit copies are kept through the joins here, so the final de-duplication does all the work;
    the decision job itself removes them earlier, on narrower rows.
    """
    t = Tables(spark, tables_dir)
    enriched = enr.priced_units(
        t.unit_inventory, t.manager_specials, t.item_models, t.item_hierarchy, t.store_profiles, t.core_costs,
        t.market_prices, dedupe_units=False,
    )
    return pr.distinct_rows(pr.decision_columns(enriched))


# -- Column rules ------------------------------------------------------------------------------


def normalize_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every manager special with division, item and plus-4 number zero-padded (longer unchanged)."""
    specials = Tables(spark, tables_dir).manager_specials
    return cols.normalize_keys(specials, {"division_number": 3, "item_number": 5, "plus_4_number": 4})


def cents_to_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every unit with its current and regular price converted from cents."""
    units = Tables(spark, tables_dir).unit_inventory
    return cols.cents_to_currency(
        units, {"current_price_amt": "current_price_amt", "regular_price_amt": "regular_price_amt"}
    )


def _decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    from shelfscope.plans.pricing_jobs import price_decisions

    return price_decisions(spark, tables_dir)


def nullable_conditional(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per decision row: the flag sum, the new price and the Y / N / undecided recommendation."""
    d = _decisions(spark, tables_dir)
    flags = F.col("outlier1") + F.col("outlier2") + F.col("outlier3") + F.col("outlier4") + F.col("outlier5")
    return d.select(
        "snc_uid_cd", flags.alias("flag_sum"), "price_after_rules", pr.recommendation_flag().alias("recommendation")
    ).distinct()


def _report_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    from shelfscope.plans.pricing_jobs import recommendation_report

    return recommendation_report(spark, tables_dir)


def quote_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City and both descriptions of actionable decisions wrapped in double quotes (NULL stays NULL)."""
    d = rep.unformatted_report_rows(_decisions(spark, tables_dir))
    return d.select(
        "snc_uid_cd",
        cols.quote_text("location_city_desc").alias("location_city_desc"),
        cols.quote_text("ecom_item_desc").alias("ecom_item_desc"),
        cols.quote_text("market_item_desc").alias("market_item_desc"),
    ).distinct()


def null_placeholders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Competitor prices, loss and cadence of actionable decisions as text, '-' where missing."""
    d = rep.unformatted_report_rows(_decisions(spark, tables_dir))
    shown = [*DECISION_COMPETITORS, "loss_value", "cadence_level_flg"]
    return cols.null_placeholders(d.select("snc_uid_cd", *shown), {c: "-" for c in shown}).distinct()


def replace_delimiters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report rows with pipes, tabs and line breaks inside text values replaced by a space."""
    return cols.replace_delimiters_all(_report_rows(spark, tables_dir))


def run_dates(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Report rows stamped with the run day and the day before."""
    return cols.run_dates(_report_rows(spark, tables_dir), day)


# -- Pricing rules ------------------------------------------------------------------------------


def _unit_market_rows(spark: SparkSession, tables_dir: str, *extra: str) -> DataFrame:
    return _decisions(spark, tables_dir).select(
        "snc_uid_cd", "Current_Price_amt", "min_market_price", "avg_market_price", *extra
    ).distinct()


def market_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Our price minus the market price per unit and market row (0 without a market price)."""
    return _unit_market_rows(spark, tables_dir).withColumn("price_diff_SHO_vs_market", pr.market_gap())


def market_gap_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gap as a fraction of our price (0 without a market price, NULL for a zero price)."""
    return _unit_market_rows(spark, tables_dir).withColumn("percent_off_from_market_price", pr.market_gap_ratio())


def outlier_missing_or_tiny(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag 1: the market price is missing, tiny, or low for an item we price above 100."""
    return _unit_market_rows(spark, tables_dir).withColumn("outlier1", pr.outlier_missing_or_tiny())


def outlier_scale_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag 2: market and average under 100 while we price above 1000."""
    return _unit_market_rows(spark, tables_dir).withColumn("outlier2", pr.outlier_scale_mismatch())


def outlier_relative_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag 3: market price under 400 and our price more than half above it."""
    rows = _unit_market_rows(spark, tables_dir, "percent_off_from_market_price")
    return rows.withColumn("outlier3", pr.outlier_relative_gap())


def outlier_already_cheaper(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag 4: we are already 10% or more under the market price."""
    return _unit_market_rows(spark, tables_dir).withColumn("outlier4", pr.outlier_already_cheaper())


def outlier_absolute_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag 5: we are more than 900 above the market price."""
    return _unit_market_rows(spark, tables_dir).withColumn("outlier5", pr.outlier_absolute_gap())


def tiered_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The new price from the first matching tier, per unit and market row."""
    from shelfscope.plans.pricing_jobs import tiered_price_by_unit

    return tiered_price_by_unit(spark, tables_dir)


def markdown_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Our price minus the new price, per unit and decision."""
    d = _decisions(spark, tables_dir).select("snc_uid_cd", "Current_Price_amt", "price_after_rules").distinct()
    return d.withColumn("loss_value", F.col("Current_Price_amt") - F.col("price_after_rules"))


def margin_over_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The new price minus the core cost, per unit and decision (NULL without a cost)."""
    d = _decisions(spark, tables_dir).select("snc_uid_cd", "price_after_rules", "sho_cost").distinct()
    return d.withColumn("adjusted_price_vs_cost", F.col("price_after_rules") - F.col("sho_cost"))


def recommendation_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Y when no flag is set and the new price is positive, N when not, NULL when unknown."""
    d = _decisions(spark, tables_dir).select(
        "snc_uid_cd", "outlier1", "outlier2", "outlier3", "outlier4", "outlier5", "price_after_rules"
    ).distinct()
    return d.withColumn("price_change_recommendation", pr.recommendation_flag())


def report_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report rows' new price minus the largest cost, as shown in the report ('-' without a cost)."""
    return _report_rows(spark, tables_dir).select(
        "snc_uid_cd", "price_after_rules", "sho_cost", "price_diff_SHO_vs_market", "adj_price_vs_cost"
    )
