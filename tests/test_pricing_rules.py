"""Worked pricing cases: flags, tiered price, loss, recommendation and whether the report keeps them.

Each case is one unit with its store group, division, our price ``c``, market price ``m`` and market
average ``a``; the expected values follow from the pricing rules by hand. ``None`` is NULL.
"""

import pytest

from shelfscope.config import DECISION_COMPETITORS
from shelfscope.operators import pricing as pr
from shelfscope.operators import report as rep
from shelfscope.schemas import DECISION_SCHEMA

# (case, group, division, c, m, a, flags "o1..o5" with ? for NULL, new price, loss, recommendation, reported)
CASES = [
    ("tier 1", "1", "022", 500, 480, 520, "00000", 432, 68, "Y", True),
    ("tier 2", "test", "046", 900, 800, 850, "00000", 720, 180, "Y", True),
    ("tier 3 lower edge", "test", "046", 1100, 1000, 1050, "00000", 900, 200, "Y", True),
    ("tier 3 upper edge", "test", "046", 2100, 2000, 2050, "00000", 1900, 200, "Y", True),
    ("tier 4", "test", "046", 2600, 2500, 2550, "00000", 2300, 300, "Y", True),
    ("division 025 falls to tier 4", "1", "025", 500, 480, 520, "00000", 280, 220, "Y", True),
    ("negative price", "1", "025", 160, 150, 155, "00000", -50, 210, "N", False),
    ("unlisted group", "3", "022", 500, 480, 520, "00000", 280, 220, "Y", False),
    ("exactly 10% under market", "1", "022", 450, 500, 520, "00010", 300, 150, "N", False),
    ("loss under 5", "1", "022", 454, 500, 520, "00000", 450, 4, "Y", False),
    ("loss exactly 5", "1", "022", 455, 500, 520, "00000", 450, 5, "Y", True),
    ("tiny market price", "1", "022", 9, 8, 9, "10000", 7.2, 1.8, "N", False),
    ("market and average under 30", "1", "022", 120, 25, 28, "10100", 22.5, 97.5, "N", False),
    ("scale mismatch", "1", "022", 1200, 80, 90, "01101", 72, 1128, "N", False),
    ("gap over half", "1", "022", 700, 300, 320, "00100", 270, 430, "N", False),
    ("gap exactly half", "1", "022", 600, 300, 320, "00000", 270, 330, "Y", True),
    ("gap over 900", "1", "022", 1401, 500, 520, "00001", 450, 951, "N", False),
    ("gap exactly 900", "1", "022", 1400, 500, 520, "00000", 450, 950, "Y", True),
    ("no market price", "1", "022", 500, None, None, "100??", None, None, None, False),
    ("no group", None, "022", 500, 480, 520, "00000", None, None, None, False),
    ("no group, every tier test false", None, "025", 2600, 2500, 2550, "00000", 2300, 300, "Y", False),
    ("no average", "1", "022", 120, 25, None, "?0100", 22.5, 97.5, None, False),
    ("zero current price", "1", "022", 0, 300, 320, "00?10", 100, -100, None, False),
]


def enriched_row(i, group, division, c, m, a):
    row = {
        "store_group": group, "division_nbr": division, "item_nbr": f"{i:05d}", "model_nbr": "M1",
        "store_nbr": "0000001", "region": "R", "district": "D", "location_city_desc": "City",
        "store_format": "outlet", "sku_nbr": "991", "core_cost": None, "snc_uid_cd": f"U{i}",
        "brand_nm": "B", "item_desc": "WASHER", "manufacturer": "B", "product_name": "Washer",
        "Current_Price_amt": float(c), "regular_price_amt": float(c) * 2, "final_all": None if m is None else float(m),
        "avg_price": None if a is None else float(a), "amazon_price_match": None, "price_match_incart": None,
        "price_match_avail": None, "price_match_url": None, "price_match_all_items": None, "item_condition": None,
        "cadence_level_flg": "1",
    }
    row.update({name: None for name in DECISION_COMPETITORS})
    return row


SCHEMA = (
    "store_group string, division_nbr string, item_nbr string, model_nbr string, store_nbr string, region string, "
    "district string, location_city_desc string, store_format string, sku_nbr string, core_cost double, "
    "snc_uid_cd string, brand_nm string, item_desc string, manufacturer string, product_name string, "
    "Current_Price_amt double, regular_price_amt double, final_all double, avg_price double, "
    "amazon_price_match double, price_match_incart string, price_match_avail string, price_match_url string, "
    "price_match_all_items string, item_condition string, cadence_level_flg string, "
    + ", ".join(f"{n} double" for n in DECISION_COMPETITORS)
)


@pytest.fixture(scope="module")
def decisions(spark):
    rows = [enriched_row(i, *case[1:6]) for i, case in enumerate(CASES)]
    names = [f.split()[0] for f in SCHEMA.split(", ")]
    df = spark.createDataFrame([tuple(r[n] for n in names) for r in rows], SCHEMA)
    out = pr.decision_columns(df).collect()
    return {r["snc_uid_cd"]: r.asDict() for r in out}


def frame(spark, rows):
    return spark.createDataFrame(rows, DECISION_SCHEMA)


@pytest.mark.parametrize("i", range(len(CASES)), ids=[c[0] for c in CASES])
def test_worked_case(decisions, i):
    name, group, division, c, m, a, flags, price, loss, rec, reported = CASES[i]
    row = decisions[f"U{i}"]
    got_flags = "".join("?" if row[f"outlier{k}"] is None else str(row[f"outlier{k}"]) for k in range(1, 6))
    assert got_flags == flags
    if price is None:
        assert row["price_after_rules"] is None
    else:
        assert row["price_after_rules"] == pytest.approx(price)
    if loss is None:
        assert row["loss_value"] is None
    else:
        assert row["loss_value"] == pytest.approx(loss)
    assert row["price_change_recommendation"] == rec


def test_report_keeps_exactly_the_actionable_cases(spark, decisions):
    df = frame(spark, list(decisions.values()))
    kept = {r["snc_uid_cd"] for r in rep.actionable_filter(df).collect()}
    expected = {f"U{i}" for i, case in enumerate(CASES) if case[-1]}
    assert kept == expected


def test_report_collapses_costs_to_the_largest(spark, decisions):
    base = decisions["U0"]
    rows = [dict(base, sho_cost=400.0, adjusted_price_vs_cost=32.0), dict(base, sho_cost=450.0, adjusted_price_vs_cost=-18.0)]
    report = rep.recommendation_report(frame(spark, rows)).collect()
    assert len(report) == 1
    assert report[0]["sho_cost"] == "450.0"
    assert report[0]["price_diff_SHO_vs_market"] == "-18.0"
    assert report[0]["adj_price_vs_cost"] == "-18.0"


def test_report_without_cost_shows_dashes(spark, decisions):
    report = rep.recommendation_report(frame(spark, [decisions["U0"]])).collect()
    assert (report[0]["sho_cost"], report[0]["price_diff_SHO_vs_market"], report[0]["adj_price_vs_cost"]) == ("-", "-", "-")
    assert report[0]["comments"] == ""
    assert report[0]["location_city_desc"] == '"City"'


def test_tier_numbers(spark, decisions):
    df = frame(spark, list(decisions.values()))
    tiers = {r["snc_uid_cd"]: r["tier"] for r in df.select("snc_uid_cd", pr.tier_number().alias("tier")).collect()}
    assert tiers["U0"] == 1 and tiers["U1"] == 2 and tiers["U2"] == 3 and tiers["U3"] == 3 and tiers["U4"] == 4
    assert tiers["U19"] is None and tiers["U20"] == 4

