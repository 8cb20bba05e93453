"""Approximate jobs stay within their stated error of the exact answers computed by DuckDB."""

from shelfscope.plans import sketch_jobs
from tests.helpers import duck


def test_distinct_units_by_store(spark, sf001):
    got = {r[0]: r[1] for r in sketch_jobs.approx_distinct_units_by_store(spark, sf001).collect()}
    exact = dict(duck(sf001).execute(
        "SELECT store_nbr, COUNT(DISTINCT snc_uid_cd) FROM unit_inventory GROUP BY store_nbr").fetchall())
    assert set(got) == set(exact)
    for store, n in exact.items():
        assert abs(got[store] - n) <= max(5, 0.05 * n), (store, got[store], n)


def test_price_quantiles_by_division(spark, sf001):
    rows = sketch_jobs.approx_price_quantiles_by_division(spark, sf001).collect()
    con = duck(sf001)
    for division, n, p50, p90 in rows:
        prices = [r[0] for r in con.execute(
            "SELECT current_sell_price_amt FROM inventory_history WHERE division_nbr = ? "
            "AND current_sell_price_amt IS NOT NULL ORDER BY 1", [division]).fetchall()]
        assert n == len(prices)
        for value, q in ((p50, 0.5), (p90, 0.9)):
            below = sum(1 for p in prices if p < value)
            at_or_below = sum(1 for p in prices if p <= value)
            target = q * n
            assert below - 0.01 * n <= target <= at_or_below + 0.01 * n, (division, q, value)


def test_distinct_items_by_day(spark, sf001):
    got = {r[0]: (r[1], r[2]) for r in sketch_jobs.approx_distinct_items_by_day(spark, sf001).collect()}
    exact = {r[0]: (r[1], r[2]) for r in duck(sf001).execute(
        "SELECT create_dt, COUNT(DISTINCT (division_nbr, item_nbr)), COUNT(DISTINCT store_nbr) "
        "FROM inventory_history WHERE status_cd IN ('D','F','P','Q','L') AND on_hand_qty > 0 "
        "GROUP BY create_dt").fetchall()}
    assert set(got) == set(exact)
    for day, (items, stores) in exact.items():
        assert abs(got[day][0] - items) <= 0.05 * items
        assert abs(got[day][1] - stores) <= 0.05 * stores
