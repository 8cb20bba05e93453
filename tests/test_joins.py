"""The broadcast of a lookup depends on its size, with a shuffled join beyond the bound."""

from shelfscope.functions.joins import BROADCAST_BYTES_SETTING, bounded_broadcast, fits_broadcast
from shelfscope.operators import eligibility as elig
from shelfscope.sources.tables import Tables


def join_kinds(df, capsys):
    df.explain(mode="formatted")
    plan = capsys.readouterr().out
    return {name for name in ("BroadcastHashJoin", "SortMergeJoin", "ShuffledHashJoin") if name in plan}


def test_small_lookup_is_broadcast_and_large_one_is_not(spark):
    small = spark.range(10)
    assert fits_broadcast(small, 80) and not fits_broadcast(small, 79)
    assert bounded_broadcast(small, 79) is small


def test_session_bound_switches_to_a_shuffled_join(spark, sf0001, capsys):
    t = Tables(spark, sf0001)
    assert join_kinds(elig.join_hierarchy_cost(t.inventory_history, t.item_hierarchy), capsys) == {"BroadcastHashJoin"}
    spark.conf.set(BROADCAST_BYTES_SETTING, "5")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = elig.join_hierarchy_cost(t.inventory_history, t.item_hierarchy)
        assert "BroadcastHashJoin" not in join_kinds(joined, capsys)
        assert joined.count() == elig.join_hierarchy_cost(t.inventory_history, t.item_hierarchy).count()
    finally:
        spark.conf.unset(BROADCAST_BYTES_SETTING)
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
