"""Written outputs: the report is the same from stored and text decisions, a repeated pricing run
leaves the same outputs, and a day upsert replaces only its own day."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from shelfscope.operators import report as rep
from shelfscope.plans import output_jobs
from shelfscope.plans.pricing_jobs import price_decisions
from shelfscope.session import checkpoint_root
from shelfscope.sources import sinks
from tests.helpers import normalise, spark_rows


def folder(spark, name):
    return f"{checkpoint_root(spark)}/output-test-{name}-{uuid.uuid4().hex[:8]}"


def test_report_same_from_stored_and_text_decisions(spark, sf001):
    from_rows = rep.recommendation_report(price_decisions(spark, sf001))
    from_text = rep.recommendation_report(output_jobs.decisions_text_readback(spark, sf001, folder(spark, "text")))
    assert normalise(spark_rows(from_rows)) == normalise(spark_rows(from_text))


def test_pricing_run_twice_gives_the_same_outputs(spark, sf001):
    out = folder(spark, "twice")
    first = normalise(spark_rows(output_jobs.run_pricing(spark, sf001, out, "2018-12-10")))
    first_decisions = normalise(spark_rows(spark.read.parquet(f"{out}/price_decisions")))
    second = normalise(spark_rows(output_jobs.run_pricing(spark, sf001, out, "2018-12-10")))
    assert first == second
    assert first_decisions == normalise(spark_rows(spark.read.parquet(f"{out}/price_decisions")))
    runs = spark.read.json(f"{out}/_runs").collect()
    assert [str(r["run_dt"]) for r in runs] == ["2018-12-10"]


def test_pricing_run_fails_on_missing_input(spark, tmp_path):
    empty = str(tmp_path / "no-tables")
    with pytest.raises(FileNotFoundError):
        output_jobs.run_pricing(spark, empty, folder(spark, "missing"), "2018-12-10")


INVENTORY = (
    "create_dt date, store_nbr string, division_nbr string, line_nbr string, subline_nbr string, "
    "class_nbr string, item_nbr string, sku_nbr string, status_cd string, age_cd string, item_desc string, "
    "current_sell_price_amt double, on_hand_qty int, load_ts timestamp"
)


def stock(day, qty):
    return (dt.date(2018, 12, day), "0000001", "025", "14", "99", "999", "00001", "991", "D", "1", "W", 10.0, qty,
            dt.datetime(2018, 12, day + 1))


def test_day_upsert_replaces_only_its_day(spark):
    tables = folder(spark, "tables")
    spark.createDataFrame([("0000001", "S", "NC", dt.date(2010, 1, 1), "OPEN")],
                          "store_nbr string, store_nm string, state_cd string, open_dt date, status_cd string"
                          ).write.parquet(f"{tables}/outlet_stores.parquet")
    spark.createDataFrame([("025", "14", "99", "999", "00001", "991", "B", 2.0)],
                          "division_nbr string, line_nbr string, subline_nbr string, class_nbr string, "
                          "item_nbr string, sku_nbr string, brand_nm string, cost_amt double"
                          ).write.parquet(f"{tables}/item_hierarchy.parquet")
    history = f"{tables}/inventory_history.parquet"
    spark.createDataFrame([stock(1, 3), stock(2, 4)], INVENTORY).write.parquet(history)
    store = f"{folder(spark, 'history')}/eligible_inventory"
    output_jobs.eligibility_upsert(spark, tables, store, ["2018-12-01", "2018-12-02"])
    # a late row for the first day lands, and only that day is computed again
    spark.createDataFrame([stock(1, 5)], INVENTORY).write.mode("append").parquet(history)
    output_jobs.eligibility_upsert(spark, tables, store, ["2018-12-01"])
    got = {r["create_dt"].day: r["ON_HAND"] for r in output_jobs.stored_eligibility(spark, store).collect()}
    assert got == {1: 8, 2: 4}
    assert output_jobs.stored_eligibility(spark, store).where(F.col("create_dt") == dt.date(2018, 12, 1)).count() == 1
    # no store is allowed any more: the day computed again is empty, the other one stays
    output_jobs.eligibility_upsert(spark, tables, store, ["2018-12-01"], store_ids=["0000009"])
    assert [r["create_dt"].day for r in output_jobs.stored_eligibility(spark, store).collect()] == [2]


def test_a_managed_table_is_never_replaced_by_an_external_one(spark, tmp_path):
    spark.range(3).write.saveAsTable("kept_numbers")
    try:
        with pytest.raises(ValueError, match="managed"):
            sinks.external_table(spark, "kept_numbers", spark.table("kept_numbers").schema, str(tmp_path))
        assert spark.table("kept_numbers").count() == 3
    finally:
        spark.sql("DROP TABLE kept_numbers")


def test_an_external_table_is_declared_again_and_keeps_its_files(spark, tmp_path):
    spark.range(3).selectExpr("cast(id as string) AS value").write.text(str(tmp_path / "numbers"))
    for _ in range(2):
        found = sinks.external_table(spark, "text_numbers", spark.range(1).schema, str(tmp_path / "numbers"))
        assert sorted(row.id for row in found.collect()) == [0, 1, 2]
    spark.sql("DROP TABLE text_numbers")


def test_clean_and_quarantined_units_keep_all_columns(spark, sf0001):
    out = folder(spark, "validation")
    found = output_jobs.unit_inventory_validation(spark, sf0001, out)
    stored = spark.read.parquet(f"{out}/units/table=clean")
    units = spark.read.parquet(f"{sf0001}/unit_inventory.parquet")
    assert set(units.columns) <= set(stored.columns)
    assert stored.count() == found.where("reason IS NULL").count() > 0
    assert spark.read.parquet(f"{out}/units/table=quarantine").where("reason IS NULL").count() == 0
    assert found.agg(F.sum("copies")).first()[0] == units.count()
