"""Data-quality and audit jobs for the pricing inputs: lookups, store profiles, specials and units.

These explain why units are priced or not, and which reference rows multiply or block decisions.
Distinct full rows are counted with ``count_distinct(struct(...))``: a struct is never NULL, so rows
holding NULLs are compared NULL-equal, as a copy check needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscope.config import DEFAULT_PRICING, PricingConfig
from shelfscope.functions.columns import is_code
from shelfscope.functions.joins import bounded_broadcast
from shelfscope.operators import enrichment as enr
from shelfscope.schemas import UNIT_NAMES
from shelfscope.sources.tables import Tables

ITEM_KEY = ["division_nbr", "item_nbr"]


def _distinct_rows(df: DataFrame) -> Column:
    return F.count_distinct(F.struct(*[F.col(c) for c in df.columns]))


def store_profile_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores listed without a profile, profiles of unlisted stores, and stores whose profile rows disagree."""
    t = Tables(spark, tables_dir)
    profiles = t.store_profiles
    per_store = profiles.groupBy("store_nbr").agg(
        F.count(F.lit(1)).alias("profile_rows"),
        _distinct_rows(profiles).alias("distinct_rows"),
        F.count_distinct("store_group").alias("group_values"),
    )
    listed = t.outlet_stores.select("store_nbr").distinct().withColumn("_listed", F.lit(True))
    joined = listed.join(per_store, "store_nbr", "full_outer")
    issue = (
        F.when(F.col("profile_rows").isNull(), "missing_profile")
        .when(F.col("_listed").isNull(), "unlisted")
        .when(F.col("distinct_rows") > 1, "conflict")
    )
    out = joined.select(
        "store_nbr", issue.alias("issue"),
        F.coalesce("profile_rows", F.lit(0)).alias("profile_rows"),
        F.coalesce("group_values", F.lit(0)).alias("group_values"),
    )
    return out.where(F.col("issue").isNotNull())


def lookup_fanout_audit(spark: SparkSession, tables_dir: str, cfg: PricingConfig = DEFAULT_PRICING) -> DataFrame:
    """Pricing lookup keys with more than one row, and how many candidate units each multiplies."""
    t = Tables(spark, tables_dir)
    candidates = enr.repricing_candidates(t.unit_inventory, cfg)
    by_item = candidates.groupBy(*ITEM_KEY).agg(F.count(F.lit(1)).alias("candidate_units"))
    by_store = candidates.groupBy("store_nbr").agg(F.count(F.lit(1)).alias("candidate_units"))

    def fanout(name: str, table: DataFrame, keys: list[str], counts: DataFrame) -> DataFrame:
        grouped = table.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("lookup_rows"), _distinct_rows(table).alias("distinct_rows")
        ).where(F.col("lookup_rows") >= 2)
        out = grouped.join(counts, keys, "left")
        return out.select(
            F.lit(name).alias("lookup"),
            *[(F.col(c) if c in keys else F.lit(None).cast("string")).alias(c)
              for c in ("division_nbr", "item_nbr", "store_nbr")],
            "lookup_rows", "distinct_rows",
            F.coalesce("candidate_units", F.lit(0)).cast("long").alias("candidate_units"),
        )

    parts = [
        fanout("item_models", t.item_models, ITEM_KEY, by_item),
        fanout("item_hierarchy", t.item_hierarchy, ITEM_KEY, by_item),
        fanout("core_costs", t.core_costs, ITEM_KEY, by_item),
        fanout("market_prices", t.market_prices, ITEM_KEY, by_item),
        fanout("store_profiles", t.store_profiles, ["store_nbr"], by_store),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def units_without_store_group(spark: SparkSession, tables_dir: str, cfg: PricingConfig = DEFAULT_PRICING) -> DataFrame:
    """Stores of candidate units that have no profile, or only profiles without a store group."""
    t = Tables(spark, tables_dir)
    candidates = enr.repricing_candidates(t.unit_inventory, cfg)
    per_store = candidates.groupBy("store_nbr").agg(F.count(F.lit(1)).alias("units"))
    profiles = t.store_profiles.groupBy("store_nbr").agg(F.count("store_group").alias("groups"))
    joined = per_store.join(profiles, "store_nbr", "left")
    reason = F.when(F.col("groups").isNull(), "no_profile").when(F.col("groups") == 0, "no_group")
    return joined.select("store_nbr", reason.alias("reason"), "units").where(F.col("reason").isNotNull())


def _candidates_with_removal(t: Tables, cfg: PricingConfig) -> DataFrame:
    """Candidate rows with ``removed``: whether an approved special removes the unit."""
    candidates = enr.repricing_candidates(t.unit_inventory, cfg)
    keys = enr.special_keys(enr.approved_specials(t.manager_specials, cfg)).withColumn("removed", F.lit(True))
    marked = candidates.join(bounded_broadcast(keys), enr.SPECIAL_KEYS, "left")
    return marked.withColumn("removed", F.coalesce("removed", F.lit(False)))


def specials_share_by_store(spark: SparkSession, tables_dir: str, cfg: PricingConfig = DEFAULT_PRICING) -> DataFrame:
    """Per store: candidate units, those an approved special removes, and the removed share."""
    marked = _candidates_with_removal(Tables(spark, tables_dir), cfg)
    out = marked.groupBy("store_nbr").agg(
        F.count(F.lit(1)).alias("candidate_units"), F.sum(F.col("removed").cast("long")).alias("removed_units")
    )
    return out.withColumn("removed_share", F.col("removed_units") / F.col("candidate_units"))


def unpriced_unit_reasons(spark: SparkSession, tables_dir: str, cfg: PricingConfig = DEFAULT_PRICING) -> DataFrame:
    """For each candidate unit: priced, or the first step that drops it (special, no model, no market)."""
    t = Tables(spark, tables_dir)
    marked = _candidates_with_removal(t, cfg).select("snc_uid_cd", "division_nbr", "item_nbr", "store_nbr", "removed")
    models = t.item_models.select(*ITEM_KEY).distinct().withColumn("has_model", F.lit(True))
    market = t.market_prices.select(*ITEM_KEY).distinct().withColumn("has_market", F.lit(True))
    joined = marked.join(bounded_broadcast(models), ITEM_KEY, "left").join(bounded_broadcast(market), ITEM_KEY, "left")
    status = (
        F.when(F.col("removed"), "special")
        .when(F.col("has_model").isNull(), "no_model")
        .when(F.col("has_market").isNull(), "no_market")
        .otherwise("priced")
    )
    out = joined.select("snc_uid_cd", "division_nbr", "store_nbr", status.alias("status"))
    return out.dropDuplicates(["snc_uid_cd"])


def orphan_specials(spark: SparkSession, tables_dir: str, cfg: PricingConfig = DEFAULT_PRICING) -> DataFrame:
    """Approved specials that match no unit of the current snapshot, with why."""
    t = Tables(spark, tables_dir)
    approved = enr.approved_specials(t.manager_specials, cfg)
    units = t.unit_inventory.select(
        "division_nbr", "item_nbr", F.col("transaction_nbr").alias("plus_4_nbr"), F.col("snc_uid_cd").alias("uid_cd")
    ).distinct()
    orphans = approved.join(units, ["division_nbr", "item_nbr", "plus_4_nbr", "uid_cd"], "left_anti")
    uids = t.unit_inventory.select(F.col("snc_uid_cd").alias("uid_cd")).distinct().withColumn("known", F.lit(True))
    out = orphans.join(uids, "uid_cd", "left")
    reason = F.when(F.col("known").isNull(), "uid_unknown").otherwise("keys_differ")
    return out.select("special_id", "division_nbr", "item_nbr", "plus_4_nbr", "uid_cd", reason.alias("reason"))


def description_exclusions(spark: SparkSession, tables_dir: str, cfg: PricingConfig = DEFAULT_PRICING) -> DataFrame:
    """Units failing only the description test, grouped by description, to review the exclusion."""
    units = Tables(spark, tables_dir).unit_inventory
    failing = units.where(
        enr.candidate_predicate(cfg, with_description=False)
        & ~F.coalesce(enr.description_ok(cfg.description_exclusion), F.lit(False))
    )
    return failing.groupBy("item_desc").agg(
        F.count(F.lit(1)).alias("units"), F.count_distinct("division_nbr").alias("divisions")
    )


def discount_depth_by_division(spark: SparkSession, tables_dir: str, cfg: PricingConfig = DEFAULT_PRICING) -> DataFrame:
    """How deeply candidate units are discounted from regular price, per division and cadence level."""
    candidates = enr.repricing_candidates(Tables(spark, tables_dir).unit_inventory, cfg)
    discount = F.lit(1.0) - F.try_divide(F.col("Current_Price_amt"), F.col("regular_price_amt"))
    return candidates.withColumn("_d", discount).groupBy("division_nbr", "cadence_level_flg").agg(
        F.count(F.lit(1)).alias("units"),
        F.avg("_d").alias("avg_discount"),
        F.min("_d").alias("min_discount"),
        F.max("_d").alias("max_discount"),
        F.sum("regular_price_amt").alias("regular_total"),
    )


def unit_checks(units: DataFrame) -> DataFrame:
    """Distinct unit rows with their copy count and the first failed check (NULL when valid).

    Checks in order: division, item, store, transaction and SKU code formats, prices present and
    not negative, and no other row with the same unit id that differs in any column.
    """
    distinct = units.select(*UNIT_NAMES).groupBy(*UNIT_NAMES).agg(F.count(F.lit(1)).alias("copies"))
    # Copies are already merged, so each unit id's window holds only its differing versions.
    with_versions = distinct.withColumn("_versions", F.count(F.lit(1)).over(Window.partitionBy("snc_uid_cd")))
    bad_price = (
        F.col("current_price_amt").isNull() | F.col("regular_price_amt").isNull()
        | (F.col("current_price_amt") < 0) | (F.col("regular_price_amt") < 0)
    )
    reason = (
        F.when(~is_code("division_nbr", 3), "bad_division")
        .when(~is_code("item_nbr", 5), "bad_item")
        .when(~is_code("store_nbr", 7), "bad_store")
        .when(~is_code("transaction_nbr", 4), "bad_transaction")
        .when(~is_code("sku_nbr", 3), "bad_sku")
        .when(bad_price, "bad_price")
        .when(F.col("_versions") > 1, "conflicting_uid")
    )
    return with_versions.withColumn("reason", reason).drop("_versions")
