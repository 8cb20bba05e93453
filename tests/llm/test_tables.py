"""Marked rows include all that a table lists, and few others."""

from pyspark.sql import functions as F

from shelfscope.llm.tables import marked


def test_only_listed_rows_are_marked_for_a_join(spark):
    rows = spark.range(20_000).withColumn("key", F.struct(F.when(F.col("id") != 7, F.col("id")).alias("part")))
    listed = rows.filter("id % 1000 = 7").select("key")
    found = {row.id for row in marked(rows, listed.union(listed), "key").filter("listed").collect()}
    assert found >= set(range(7, 20_000, 1000))
    assert len(found) < 40
    assert marked(rows, listed.limit(0), "key").filter("NOT listed").count() == 20_000
