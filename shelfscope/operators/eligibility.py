"""Inventory eligibility: which in-stock items at allowed stores meet a category and price rule.

The report filters one snapshot day of the stock history, joins the store list and the item
hierarchy (for the unit cost) and totals cost, price and quantity per item, store, status, age and
description. The filters are plain predicates, so Spark pushes the day, status, stock and store tests
into the Parquet scan; the rule test is one OR of ANDs evaluated before any join.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.config import RULES_VARIANT_A, SELLABLE_STATUSES, CategoryRule
from shelfscope.functions.joins import bounded_broadcast

HIERARCHY_KEYS = ["division_nbr", "item_nbr", "sku_nbr", "line_nbr", "subline_nbr"]
GROUP_COLUMNS = [
    ("DIV_NO", "division_nbr"),
    ("LN_NO", "line_nbr"),
    ("SBL_NO", "subline_nbr"),
    ("CLS_NO", "class_nbr"),
    ("ITM_NO", "item_nbr"),
    ("SKU_NO", "sku_nbr"),
    ("LOC_NO", "store_nbr"),
    ("PRD_STS", "status_cd"),
    ("AGE_IND", "age_cd"),
    ("prd_ds", "item_desc"),
]


def snapshot_filter(history: DataFrame, day: str) -> DataFrame:
    """Keep the rows of one snapshot day (exact match on ``create_dt``)."""
    return history.where(F.col("create_dt") == F.to_date(F.lit(day)))


def sellable_predicate(statuses: Sequence[str] = SELLABLE_STATUSES) -> Column:
    return F.col("status_cd").isin(list(statuses)) & (F.col("on_hand_qty") > 0)


def stock_status_filter(inventory: DataFrame, statuses: Sequence[str] = SELLABLE_STATUSES) -> DataFrame:
    """Keep rows with a sellable status (exact case) and a positive quantity on hand."""
    return inventory.where(sellable_predicate(statuses))


def store_allow_list(df: DataFrame, stores: Iterable[str] | DataFrame | None, column: str = "store_nbr") -> DataFrame:
    """Keep rows whose store is listed.

    ``stores`` is a list of store numbers (pushed into the scan as an IN set), a one-column
    DataFrame of store numbers (a semi join, for lists too long to inline), or ``None`` for no list.
    """
    if stores is None:
        return df
    if isinstance(stores, DataFrame):
        ids = stores.select(F.col(stores.columns[0]).alias(column)).distinct()
        return df.join(bounded_broadcast(ids), column, "left_semi").select(*df.columns)
    return df.where(F.col(column).isin(sorted(set(stores))))


def _sql_list(values: Sequence[str]) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def rule_sql(rule: CategoryRule) -> str:
    """One rule's tests as a SQL condition (AND of the given tests)."""
    tests = [f"division_nbr IN ({_sql_list([rule.division])})"]
    if rule.lines is not None:
        tests.append(f"line_nbr IN ({_sql_list(rule.lines)})")
    if rule.sublines is not None:
        tests.append(f"subline_nbr IN ({_sql_list(rule.sublines)})")
    if rule.classes is not None:
        tests.append(f"class_nbr IN ({_sql_list(rule.classes)})")
    if rule.min_price is not None:
        tests.append(f"current_sell_price_amt {'>' if rule.strict else '>='} {float(rule.min_price)!r}D")
    return "(" + " AND ".join(tests) + ")"


def rule_predicate(rule: CategoryRule) -> Column:
    """The AND of one rule's tests.

    Rules are written as one SQL condition and parsed by Spark in a single call, which is far
    cheaper to build than composing dozens of column objects one operator at a time.
    """
    return F.expr(rule_sql(rule))


def rules_predicate(rules: Sequence[CategoryRule]) -> Column:
    """True when at least one rule holds; a row counts once however many rules match."""
    return F.expr(" OR ".join(rule_sql(r) for r in rules))


def category_rule_filter(inventory: DataFrame, rules: Sequence[CategoryRule] = RULES_VARIANT_A) -> DataFrame:
    return inventory.where(rules_predicate(rules))


def rule_hit_sql(rule: CategoryRule) -> str:
    """The rule's condition with an unknown result read as false."""
    return f"coalesce({rule_sql(rule)}, false)"


def rule_flags(inventory: DataFrame, rules: Sequence[CategoryRule]) -> DataFrame:
    """Add ``first_rule`` (smallest matching rule number) and ``rule_count`` (how many match)."""
    ordered = sorted(rules, key=lambda r: r.number)
    first = "CASE " + " ".join(f"WHEN {rule_hit_sql(r)} THEN {r.number}" for r in ordered) + " END"
    count = " + ".join(f"CAST({rule_hit_sql(r)} AS INT)" for r in ordered)
    return inventory.withColumns(
        {"first_rule": F.expr(f"CAST({first} AS INT)"), "rule_count": F.expr(f"CAST({count} AS INT)")}
    )


def eligible_rows(
    history: DataFrame,
    day: str | None,
    rules: Sequence[CategoryRule] = RULES_VARIANT_A,
    store_ids: Iterable[str] | DataFrame | None = None,
    statuses: Sequence[str] = SELLABLE_STATUSES,
) -> DataFrame:
    """Inventory rows of ``day`` (every day when ``None``) that pass status, stock, store and rule tests."""
    rows = history if day is None else snapshot_filter(history, day)
    rows = rows.where(sellable_predicate(statuses) & rules_predicate(rules))
    return store_allow_list(rows, store_ids)


def variant_rows(
    inventory: DataFrame, variants: Mapping[str, tuple[Sequence[CategoryRule], Iterable[str] | DataFrame | None]]
) -> DataFrame:
    """Rows that at least one variant (its rules and store list) admits, with ``in_<variant>`` for each."""
    flags = {}
    for name, (rules, stores) in variants.items():
        admitted = F.coalesce(rules_predicate(rules), F.lit(False))
        if isinstance(stores, DataFrame):
            ids = stores.select(F.col(stores.columns[0]).alias("store_nbr")).distinct().withColumn(f"listed_{name}", F.lit(True))
            inventory = inventory.join(bounded_broadcast(ids), "store_nbr", "left")
            admitted = admitted & F.col(f"listed_{name}").isNotNull()
        elif stores is not None:
            admitted = admitted & F.col("store_nbr").isin(sorted(set(stores)))
        flags[f"in_{name}"] = admitted
    flagged = inventory.withColumns(flags)
    return flagged.where(" OR ".join(flags))


def join_stores(inventory: DataFrame, stores: DataFrame) -> DataFrame:
    """Inner join to the store table; a store listed twice doubles its rows."""
    return inventory.join(bounded_broadcast(stores.select("store_nbr")), "store_nbr", "inner")


def rule_key_sql(rule: CategoryRule) -> str:
    """The part of a rule that tests join keys of the hierarchy (division, line, subline)."""
    tests = [f"division_nbr IN ({_sql_list([rule.division])})"]
    if rule.lines is not None:
        tests.append(f"line_nbr IN ({_sql_list(rule.lines)})")
    if rule.sublines is not None:
        tests.append(f"subline_nbr IN ({_sql_list(rule.sublines)})")
    return "(" + " AND ".join(tests) + ")"


def join_hierarchy_cost(
    inventory: DataFrame, hierarchy: DataFrame, rules: Sequence[CategoryRule] | None = None
) -> DataFrame:
    """Inner join to the item hierarchy on division, item, SKU, line and subline; adds ``cost_amt``.

    Every matching hierarchy row, repeated ones too, multiplies the inventory row. When the stock
    rows already passed ``rules``, hierarchy rows whose division, line and subline no rule accepts
    cannot match and are dropped before the join; this keeps the broadcast side small.
    """
    lookup = hierarchy.select(*HIERARCHY_KEYS, "cost_amt")
    if rules:
        lookup = lookup.where(F.expr(" OR ".join(rule_key_sql(r) for r in rules)))
    return inventory.join(bounded_broadcast(lookup), HIERARCHY_KEYS, "inner")


def inventory_totals(joined: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Sum cost, price and quantity per item, store, status, age and description (NULL is a group).

    Partial aggregation runs before the shuffle, so a store holding a large share of the rows is
    pre-summed inside each task rather than sent whole to one reducer.
    """
    keys = [F.col(c) for c in extra_keys] + [F.col(src).alias(name) for name, src in GROUP_COLUMNS]
    totals = joined.groupBy(*keys).agg(
        F.sum("cost_amt").alias("COST_AMT"),
        F.sum("current_sell_price_amt").alias("CUR_SLL_PRC"),
        F.sum(F.col("on_hand_qty").cast("long")).alias("ON_HAND"),
    )
    return totals.select(
        *extra_keys, "DIV_NO", "LN_NO", "SBL_NO", "CLS_NO", "ITM_NO", "SKU_NO", "LOC_NO", "PRD_STS", "AGE_IND",
        "COST_AMT", "CUR_SLL_PRC", "ON_HAND", "prd_ds",
    )


def eligible_inventory(
    history: DataFrame,
    stores: DataFrame,
    hierarchy: DataFrame,
    day: str | None,
    rules: Sequence[CategoryRule] = RULES_VARIANT_A,
    store_ids: Iterable[str] | DataFrame | None = None,
    by_day: bool = False,
) -> DataFrame:
    """The 13-column eligibility report for ``day``; with ``by_day`` every day, keyed by ``create_dt``."""
    rows = eligible_rows(history, day, rules, store_ids)
    joined = join_hierarchy_cost(join_stores(rows, stores), hierarchy, rules)
    return inventory_totals(joined, ["create_dt"] if by_day else [])


def rules_table(spark, rules: Sequence[CategoryRule] = RULES_VARIANT_A) -> DataFrame:
    """The rules as data, one row per rule, for keeping rules in a table instead of code."""
    rows = [
        (r.number, r.division, list(r.lines) if r.lines is not None else None,
         list(r.sublines) if r.sublines is not None else None,
         list(r.classes) if r.classes is not None else None,
         float(r.min_price) if r.min_price is not None else None, r.strict)
        for r in rules
    ]
    schema = (
        "rule_nbr int, rule_division string, rule_lines array<string>, rule_sublines array<string>, "
        "rule_classes array<string>, min_price double, strict_price boolean"
    )
    return spark.createDataFrame(rows, schema)


def category_rule_filter_by_table(inventory: DataFrame, rules: DataFrame) -> DataFrame:
    """Keep a row, once, when any rule of a rules table matches it.

    A semi join on the division with the remaining tests as its condition: the rules table is
    broadcast (it is checked to be small), so the stock rows are not shuffled, and a row matched by
    several rules is still kept once.
    """
    r = bounded_broadcast(rules)

    def listed(values: str, column: str) -> Column:
        return F.col(values).isNull() | F.coalesce(F.array_contains(F.col(values), F.col(column)), F.lit(False))

    price = F.col("current_sell_price_amt")
    price_ok = F.col("min_price").isNull() | F.when(F.col("strict_price"), price > F.col("min_price")).otherwise(
        price >= F.col("min_price")
    )
    cond = (
        (F.col("division_nbr") == F.col("rule_division"))
        & listed("rule_lines", "line_nbr")
        & listed("rule_sublines", "subline_nbr")
        & listed("rule_classes", "class_nbr")
        & F.coalesce(price_ok, F.lit(False))
    )
    return inventory.join(r, cond, "left_semi")
