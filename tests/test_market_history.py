"""Market history, estimates and stock response on small made-up rows with results worked out by hand."""

import datetime as dt
import random
from statistics import median

import pytest

from shelfscope.operators import price_estimates, price_history, report, stock_response
from shelfscope.plans import market_history_jobs as jobs
from shelfscope.plans.pricing_jobs import price_decisions
from shelfscope.schemas import MARKET_COLUMNS
from shelfscope.sources.feed import parse_feed

DELIVERY = "run_dt date, landed_ts timestamp, feed_line string"
FINAL_ALL = [name for name, _ in MARKET_COLUMNS].index("final_all")


def day(number):
    return dt.date(2018, 12, number)


def line(item, price, division="022"):
    fields = [division, item] + [""] * (len(MARKET_COLUMNS) - 2)
    fields[FINAL_ALL] = str(price)
    return "\x01".join(fields)


def delivery(run, hour, *items):
    return [(day(run), dt.datetime(2018, 12, run, hour), line(*item) if item else "") for item in items]


def test_snapshots_are_replaced_by_later_deliveries_only(spark, tmp_path):
    store = f"{tmp_path}/snapshots"
    first, again = delivery(1, 1, ("00001", 10), ("00002", 20)), delivery(1, 4, ("1", 11), ("1", 11), ())
    other = delivery(4, 1, ("00001", "N/A"))
    expected = [(day(1), "1", 11.0), (day(1), "1", 11.0), (day(4), "00001", None)]
    for landed in (other + again, first, again, other):  # the older delivery comes after the newer one
        jobs.land_snapshots(spark.createDataFrame(landed, DELIVERY), store)
        rows = jobs.stored_snapshots(spark, store).select("run_dt", "item_nbr", "final_all")
        assert sorted(map(tuple, rows.collect()), key=str) == expected
    jobs.land_snapshots(spark.createDataFrame(delivery(1, 9, ()), DELIVERY), store)  # an empty feed replaces its day
    assert [row.run_dt for row in jobs.stored_snapshots(spark, store).collect()] == [day(4)]


def test_a_run_without_a_price_ends_a_span(spark):
    runs = delivery(1, 1, ("1", 10), ("00002", 5)) + delivery(4, 1, ("00001", 10), ("00001", 12)) + delivery(7, 1, ("00002", 5))
    runs += delivery(10, 1, ("00001", 10)) + delivery(13, 1, ("00001", 9), ("00002", 6))
    deliveries = spark.createDataFrame(runs, DELIVERY)
    spans = price_history.price_spans(price_history.item_prices_by_run(deliveries), deliveries.select("run_dt"))
    assert sorted(map(tuple, spans.collect()), key=lambda span: (span[1], span[2])) == [
        ("022", "00001", day(1), day(4), 2, 10.0, None), ("022", "00001", day(10), day(10), 1, 10.0, 10.0),
        ("022", "00001", day(13), day(13), 1, 9.0, 10.0), ("022", "00002", day(1), day(1), 1, 5.0, None),
        ("022", "00002", day(7), day(7), 1, 5.0, 5.0), ("022", "00002", day(13), day(13), 1, 6.0, 5.0),
    ]


def test_each_day_meets_the_latest_run_before_it(spark):
    deliveries = spark.createDataFrame(delivery(2, 1, ("00001", 8), ("00002", 4)) + delivery(5, 1, ("00001", 9)), DELIVERY)
    stock = [(day(1), 1, 2, 10.0), (day(2), 1, 3, 10.0), (day(4), 2, 1, 5.0), (day(4), 2, 1, None), (day(6), 1, 1, 10.0), (day(6), 2, 4, 5.0)]
    stock = spark.createDataFrame(
        [(when, "022", f"0000{item}", qty, price) for when, item, qty, price in stock],
        "create_dt date, division_nbr string, item_nbr string, on_hand_qty int, current_sell_price_amt double",
    )
    found = price_history.market_position(stock, price_history.item_prices_by_run(deliveries), deliveries.select("run_dt").distinct())
    assert sorted(map(tuple, found.collect())) == [
        (day(1), "022", None, 2, 0, None, None), (day(2), "022", day(2), 3, 3, 30.0, 24.0),
        (day(4), "022", day(2), 2, 1, 5.0, 4.0), (day(6), "022", day(5), 5, 1, 10.0, 9.0),
    ]


def test_units_sold_around_price_cuts(spark):
    # Stock and price by day; days 4, 5 and 12 have no rows, and the table ends on day 14.
    rows = {1: (9, 50.0), 2: (7, 50.0), 3: (6, None), 6: (5, 40.0), 7: (3, 40.0), 11: (2, 45.0), 13: (4, 30.0), 14: (1, 30.0)}
    history = [("s", "022", "00001", "991", day(at), qty, price) for at, (qty, price) in rows.items()]
    history += [("s", "022", "00002", "991", day(14), 1, 5.0), ("s", "022", "00001", "991", day(14), None, 0.0)]
    shape = "store_nbr string, division_nbr string, item_nbr string, sku_nbr string, create_dt date, on_hand_qty int, current_sell_price_amt double"
    found = stock_response.sell_through(spark.createDataFrame(history, shape)).collect()
    # Sold: 2 on day 2, 1 on day 3, 6 on day 4, 2 on day 7, 3 on day 8, 2 on day 12, 3 on day 14.
    assert sorted(map(tuple, found)) == [
        (day(6), "s", "022", "00001", "991", 50.0, 40.0, 9, 7), (day(13), "s", "022", "00001", "991", 45.0, 30.0, 7, 3),
    ]


def test_places_known_to_one_side_only(spark):
    place = "store_nbr string, division_nbr string, item_nbr string"
    stock = [("s", "022", "1", 3, "a"), ("s", "022", "1", 3, "a"), ("s", "022", "1", 3, "b"), ("s", "022", "2", 1, "a")]
    units = [("s", "022", "2", "u1"), ("s", "022", "2", "u1"), ("s", "022", "3", "u2"), ("s", "022", "3", "u3")]
    found = stock_response.stock_and_listings(
        spark.createDataFrame(stock, f"{place}, on_hand_qty int, status_cd string"), spark.createDataFrame(units, f"{place}, snc_uid_cd string")
    )
    assert sorted(map(tuple, found.collect())) == [("s", "022", "1", "not_listed", 6, 0, 6), ("s", "022", "3", "no_stock", 0, 2, -2)]


def test_changes_equal_two_separate_pricing_runs(spark, sf0001):
    def reported(market=None):
        rows = report.actionable_filter(price_decisions(spark, sf0001, market=market)).collect()
        prices = {}
        for row in rows:
            unit = row.snc_uid_cd, row.division_nbr, row.current_store_nbr
            prices[unit] = min(row.price_after_rules, prices.get(unit, row.price_after_rules))
        return prices

    old, new = reported(), reported(parse_feed(jobs.Tables(spark, sf0001).market_feed))
    expected = set()
    for unit in {*old, *new}:
        before, after = old.get(unit), new.get(unit)
        if before != after:
            kind = "starts" if before is None else "stops" if after is None else "lower" if after < before else "higher"
            expected.add((*unit, kind, before, after))
    found = list(map(tuple, jobs.report_changes_with_new_feed(spark, sf0001).collect()))
    assert found and len(found) == len(expected) and set(found) == expected


FACTS = "division_nbr string, item_nbr string, brand_nm string, cost double, price double"


def test_estimates_fall_back_to_wider_groups(spark):
    facts = [("a", f"{at}", "x", 10.0, 20.0) for at in range(3)] + [("a", f"y{at}", "y", 10.0, 30.0) for at in range(4)]
    facts += [("a", "zero", "x", 10.0, 0.0), ("b", "one", None, 5.0, 50.0)]
    wanted = [("a", "x?", "x", 5.0, None), ("a", "z?", "z", 5.0, None), ("a", "no cost", "x", None, None), ("b", "b?", None, 2.0, None), ("c", "c?", None, None, None)]
    found = {row.item_nbr: row.estimated_price for row in price_estimates.estimate_prices(spark.createDataFrame(facts + wanted, FACTS), 3).collect()}
    assert found == {"x?": 10.0, "z?": 15.0, "no cost": 20.0, "b?": 6.0, "c?": 30.0}
    assert price_estimates.estimate_prices(spark.createDataFrame(wanted, FACTS), 3).collect() == []


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_estimates_beat_the_division_median(spark, data_root, size):
    tables = jobs.Tables(spark, f"{data_root}/{size}")
    facts = [tuple(row) for row in price_estimates.item_facts(tables.item_hierarchy, tables.core_costs, tables.market_prices).collect()]
    priced = sorted(row for row in facts if row[4] and row[4] > 0)
    held_out = {row[:2]: row[4] for row in random.Random(1).sample(priced, len(priced) // 5)}
    rest = [(*row[:4], None) if row[:2] in held_out else row for row in facts]
    found = {(row[0], row[1]): row[2] for row in price_estimates.estimate_prices(spark.createDataFrame(rest, FACTS)).collect()}
    known = [row for row in rest if row[4] and row[4] > 0]
    overall = median(row[4] for row in known)
    plain = {name: median([row[4] for row in known if row[0] == name] or [overall]) for name in {key[0] for key in held_out}}
    ours = median(abs(found[key] - price) / price for key, price in held_out.items())
    assert ours < 0.6 * median(abs(plain[key[0]] - price) / price for key, price in held_out.items())
    assert all(0 < price < float("inf") for price in found.values())
