"""Plan checks: filters reach the scan, lookups are broadcast, specials are an anti join, and no
plan runs Python per row or pairs every row with every other."""

import pytest

from shelfscope.plans import eligibility_jobs, inventory_jobs, pricing_jobs


def formatted_plan(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


def operators(plan: str, name: str) -> int:
    """How many operators called ``name`` the plan's numbered details list."""
    return sum(1 for line in plan.splitlines() if line.startswith("(") and line.split(") ", 1)[-1].startswith(name))


@pytest.mark.parametrize(
    "job",
    [
        eligibility_jobs.eligible_inventory,
        eligibility_jobs.eligible_inventory_all_days,
        pricing_jobs.price_decisions,
        pricing_jobs.recommendation_report,
        inventory_jobs.stock_change_between_days,
        inventory_jobs.rule_coverage,
    ],
)
def test_no_python_rows_or_cartesian_products(spark, sf0001, capsys, job):
    plan = formatted_plan(job(spark, sf0001), capsys)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_eligibility_pushes_filters_and_broadcasts_lookups(spark, sf0001, capsys):
    plan = formatted_plan(eligibility_jobs.eligible_inventory(spark, sf0001), capsys)
    scan = plan[plan.index("Scan parquet"):]
    assert "EqualTo(create_dt,2018-12-10)" in scan
    assert "In(status_cd, [D,F,L,P,Q])" in scan
    assert "GreaterThan(on_hand_qty,0)" in scan
    assert operators(plan, "BroadcastHashJoin") == 2
    assert operators(plan, "Exchange") == 1


def test_specials_are_an_anti_join(spark, sf0001, capsys):
    plan = formatted_plan(pricing_jobs.units_without_specials(spark, sf0001), capsys)
    assert "LeftAnti" in plan


def test_candidate_scan_reads_only_needed_columns(spark, sf0001, capsys):
    plan = formatted_plan(pricing_jobs.repricing_candidates(spark, sf0001), capsys)
    schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "last_update_ts" not in schema
