"""How near fingerprints are compared."""

from shelfscope.llm import simhash
from shelfscope.llm.tables import stored


def test_listed_fingerprints_are_never_broadcast(spark):
    prints = [0, 1, 3, 0b11111, 1 << 40]
    table = stored(spark.createDataFrame([(value,) for value in prints], "fingerprint long"), "few-fingerprints")
    near = simhash.near_fingerprints(table)
    assert "Broadcast" not in near._jdf.queryExecution().executedPlan().toString()
    expected = {(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= simhash.MOST_BITS}
    assert sorted(map(tuple, near.collect())) == sorted(expected)


def test_whole_copies_and_near_copies_leave_one_row(spark):
    text = " ".join(f"word{number}" for number in range(300))
    rows = [(2, text, "b"), (2, text, "b"), (3, text, "c"), (None, text, "d"), (5, "one of its kind", "e"), (None, "no id here", "f"), (None, "no id here", "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    left = simhash.keep_one_of_each_group(spark, docs, "")
    assert left.columns == docs.columns
    assert sorted(row.source for row in left.collect()) == ["b", "e", "f"]
