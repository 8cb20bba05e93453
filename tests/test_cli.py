"""The command-line runner writes a job's result where asked."""

from shelfscope.__main__ import main
from shelfscope.session import run_folder


def test_cli_writes_the_job_result(spark, sf0001):
    out = run_folder(spark, "cli")
    main(["top_stocked_items", sf0001, "--out", out])
    rows = spark.read.parquet(out).orderBy("rank_nbr").collect()
    assert 0 < len(rows) <= 100
    assert [r["rank_nbr"] for r in rows] == list(range(1, len(rows) + 1))
