"""A day-partitioned stock history gives the same report and lets the day filter prune folders."""

from shelfscope.operators import eligibility as elig
from shelfscope.session import run_folder
from shelfscope.sources.sinks import write_by_day
from shelfscope.sources.tables import Tables
from tests.helpers import normalise, spark_rows


def test_partitioned_history_prunes_and_agrees(spark, sf001, capsys):
    t = Tables(spark, sf001)
    path = f"{run_folder(spark, 'history_by_day')}/inventory_history"
    write_by_day(t.inventory_history, path)
    by_day = spark.read.parquet(path)
    plain = elig.eligible_inventory(t.inventory_history, t.outlet_stores, t.item_hierarchy, "2018-12-10")
    pruned = elig.eligible_inventory(by_day, t.outlet_stores, t.item_hierarchy, "2018-12-10")
    assert normalise(spark_rows(plain)) == normalise(spark_rows(pruned))
    pruned.explain(mode="formatted")
    plan = capsys.readouterr().out
    assert "PartitionFilters: [isnotnull(create_dt" in plan and "2018-12-10" in plan
