"""Eligibility edge cases on small rows built here, and properties of the rule filters."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfscope.config import RULES_VARIANT_A, RULES_VARIANT_B
from shelfscope.operators import eligibility as elig
from shelfscope.sources.tables import Tables
from tests.helpers import normalise, spark_rows

INVENTORY = (
    "create_dt date, store_nbr string, division_nbr string, line_nbr string, subline_nbr string, "
    "class_nbr string, item_nbr string, sku_nbr string, status_cd string, age_cd string, item_desc string, "
    "current_sell_price_amt double, on_hand_qty int, load_ts timestamp"
)
DAY = dt.date(2018, 12, 10)


def stock(spark, rows):
    full = [
        (DAY, r.get("store", "0000001"), r["div"], r["line"], r.get("sub", "99"), r.get("cls", "999"),
         r.get("item", "00001"), "991", r.get("status", "D"), "1", r.get("desc", "ITEM"), r.get("price"),
         r.get("qty", 1), dt.datetime(2018, 12, 11))
        for r in rows
    ]
    return spark.createDataFrame(full, INVENTORY)


def kept(df, rules):
    return [r["item_nbr"] for r in elig.category_rule_filter(df, rules).orderBy("item_nbr").collect()]


def test_strict_price_rule(spark):
    df = stock(spark, [
        {"div": "042", "line": "03", "price": 50.0, "item": "00001"},
        {"div": "042", "line": "03", "price": 50.01, "item": "00002"},
    ])
    assert kept(df, RULES_VARIANT_A) == ["00002"]


def test_rules_without_price_accept_null_price_once(spark):
    df = stock(spark, [{"div": "025", "line": "14", "price": None}])
    assert elig.category_rule_filter(df, RULES_VARIANT_A).count() == 1


def test_variant_a_only_lines(spark):
    df = stock(spark, [{"div": "009", "line": "45", "sub": "02", "price": 90.0}])
    assert kept(df, RULES_VARIANT_A) == ["00001"]
    assert kept(df, RULES_VARIANT_B) == []


def test_status_is_exact_and_quantity_positive(spark):
    df = stock(spark, [
        {"div": "025", "line": "14", "status": "d", "item": "00001"},
        {"div": "025", "line": "14", "status": None, "item": "00002"},
        {"div": "025", "line": "14", "qty": 0, "item": "00003"},
        {"div": "025", "line": "14", "qty": None, "item": "00004"},
        {"div": "025", "line": "14", "qty": -1, "item": "00005"},
        {"div": "025", "line": "14", "item": "00006"},
    ])
    assert [r["item_nbr"] for r in elig.stock_status_filter(df).collect()] == ["00006"]


def test_repeated_hierarchy_row_doubles_totals(spark):
    df = stock(spark, [{"div": "025", "line": "14", "price": 100.0, "qty": 3}])
    stores = spark.createDataFrame([("0000001",)], "store_nbr string")
    one = spark.createDataFrame([("025", "14", "99", "999", "00001", "991", "B", 10.0)],
                                "division_nbr string, line_nbr string, subline_nbr string, class_nbr string, "
                                "item_nbr string, sku_nbr string, brand_nm string, cost_amt double")
    single = elig.eligible_inventory(df, stores, one, "2018-12-10").first()
    double = elig.eligible_inventory(df, stores, one.union(one), "2018-12-10").first()
    assert (single["COST_AMT"], single["CUR_SLL_PRC"], single["ON_HAND"]) == (10.0, 100.0, 3)
    assert (double["COST_AMT"], double["CUR_SLL_PRC"], double["ON_HAND"]) == (20.0, 200.0, 6)


def test_null_description_is_its_own_group(spark):
    df = stock(spark, [
        {"div": "025", "line": "14", "price": 1.0, "desc": None},
        {"div": "025", "line": "14", "price": 2.0, "desc": None},
        {"div": "025", "line": "14", "price": 4.0, "desc": "ITEM "},
    ])
    stores = spark.createDataFrame([("0000001",)], "store_nbr string")
    h = spark.createDataFrame([("025", "14", "99", "999", "00001", "991", "B", 1.0)],
                              "division_nbr string, line_nbr string, subline_nbr string, class_nbr string, "
                              "item_nbr string, sku_nbr string, brand_nm string, cost_amt double")
    rows = {r["prd_ds"]: r["CUR_SLL_PRC"] for r in elig.eligible_inventory(df, stores, h, "2018-12-10").collect()}
    assert rows == {None: 3.0, "ITEM ": 4.0}


@pytest.mark.parametrize("rules", [RULES_VARIANT_A, RULES_VARIANT_B], ids=["A", "B"])
def test_rule_table_form_agrees_with_predicate_form(spark, sf001, rules):
    history = Tables(spark, sf001).inventory_history
    by_predicate = elig.category_rule_filter(history, rules)
    by_table = elig.category_rule_filter_by_table(history, elig.rules_table(spark, rules))
    assert normalise(spark_rows(by_predicate)) == normalise(spark_rows(by_table))


def test_repeating_a_rule_changes_nothing(spark, sf001):
    history = Tables(spark, sf001).inventory_history
    once = elig.category_rule_filter(history, RULES_VARIANT_A)
    twice = elig.category_rule_filter(history, RULES_VARIANT_A + RULES_VARIANT_A[:5])
    assert once.count() == twice.count()


def test_repartitioning_changes_nothing(spark, sf001):
    t = Tables(spark, sf001)
    plain = elig.eligible_inventory(t.inventory_history, t.outlet_stores, t.item_hierarchy, "2018-12-10")
    shuffled = elig.eligible_inventory(
        t.inventory_history.repartition(7, F.col("item_nbr")), t.outlet_stores, t.item_hierarchy, "2018-12-10"
    )
    assert normalise(spark_rows(plain)) == normalise(spark_rows(shuffled))
