"""Store allow-lists: a list and a one-column table give the same report, and both restrict it."""

from pyspark.sql import functions as F

from shelfscope.plans import eligibility_jobs, inventory_jobs
from shelfscope.sources.tables import Tables
from tests.helpers import normalise, spark_rows


def some_stores(spark, sf001):
    stores = sorted(r[0] for r in Tables(spark, sf001).outlet_stores.select("store_nbr").distinct().collect())
    return stores[: len(stores) // 2]


def test_list_and_table_forms_agree(spark, sf001):
    listed = some_stores(spark, sf001)
    as_list = eligibility_jobs.eligible_inventory(spark, sf001, store_ids=listed)
    as_table = eligibility_jobs.eligible_inventory(
        spark, sf001, store_ids=spark.createDataFrame([(s,) for s in listed], "store string")
    )
    assert normalise(spark_rows(as_list)) == normalise(spark_rows(as_table))
    assert {r["LOC_NO"] for r in as_list.select("LOC_NO").distinct().collect()} <= set(listed)
    full = eligibility_jobs.eligible_inventory(spark, sf001)
    assert as_list.count() < full.count()


def test_late_arrivals_with_a_store_table(spark, sf001):
    listed = some_stores(spark, sf001)
    by_list = inventory_jobs.late_arrivals(spark, sf001, store_ids=listed)
    by_table = inventory_jobs.late_arrivals(
        spark, sf001, store_ids=spark.createDataFrame([(s,) for s in listed], "store string")
    )
    assert normalise(spark_rows(by_list)) == normalise(spark_rows(by_table))
    everything = inventory_jobs.late_arrivals(spark, sf001)
    assert by_list.agg(F.sum("late_eligible")).first()[0] <= everything.agg(F.sum("late_eligible")).first()[0]


def test_each_store_list_is_checked_on_its_own(spark, tmp_path):
    stores = [("0000001", "OPEN"), ("0000002", "CLOSED"), ("0000002", "CLOSED"), ("0000003", "OPEN")]
    lists = [("A", "0000001"), ("A", "0000002"), ("A", "1"), ("B", "0000001"), ("B", "0000001"), ("B", "0000002"), ("B", "0000002"), ("C", "0000003")]
    spark.createDataFrame(stores, "store_nbr string, status_cd string").write.parquet(f"{tmp_path}/outlet_stores.parquet")
    spark.createDataFrame(lists, "list_nm string, store_nbr string").write.parquet(f"{tmp_path}/store_lists.parquet")
    found = {tuple(row) for row in inventory_jobs.store_allow_list_check(spark, str(tmp_path)).collect()}
    assert found == {
        ("A", "0000002", "closed", 1, 2), ("A", "1", "unknown", 1, 0),
        ("B", "0000001", "repeated", 2, 1), ("B", "0000002", "repeated", 2, 2),
    }


def test_variants_with_their_own_lists(spark, sf0001):
    lists = {name: [row.store_nbr for row in Tables(spark, sf0001).store_lists.where(F.col("list_nm") == name).collect()] for name in "AB"}
    both = normalise(spark_rows(eligibility_jobs.store_list_table(spark, sf0001)))
    reports = {
        "A": eligibility_jobs.eligible_inventory(spark, sf0001, store_ids=lists["A"]),
        "B": eligibility_jobs.eligible_inventory_variant_b(spark, sf0001, store_ids=lists["B"]),
    }
    expected = [(name, *row) for name, report in reports.items() for row in spark_rows(report)]
    assert expected and both == normalise(expected)


def test_variant_difference_equals_both_reports_compared(spark, sf0001):
    stores = some_stores(spark, sf0001)
    reports = []
    for report in (
        eligibility_jobs.eligible_inventory(spark, sf0001, store_ids=stores), eligibility_jobs.eligible_inventory_variant_b(spark, sf0001)
    ):
        reports.append({(*row[:9], row[12]): tuple(round(value, 4) if value is not None else None for value in row[9:12]) for row in report.collect()})
    a, b = reports
    expected = set()
    for key in {*a, *b}:
        if a.get(key) != b.get(key):
            pairs = zip(a.get(key, (None,) * 3), b.get(key, (None,) * 3), strict=True)
            expected.add((*key, key in a, key in b, *(value for pair in pairs for value in pair)))
    listed = spark.createDataFrame([(store,) for store in stores], "store_nbr string")
    for store_ids in (stores, listed):
        found = eligibility_jobs.variant_difference(spark, sf0001, store_ids_a=store_ids).collect()
        assert {tuple(round(value, 4) if isinstance(value, float) else value for value in row) for row in found} == expected
