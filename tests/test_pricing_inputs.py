"""Candidate filters, special matching, feed parsing and report text on small rows built here."""

import datetime as dt
import os


from shelfscope.operators import enrichment as enr
from shelfscope.plans.output_jobs import export_report, read_report_text
from shelfscope.schemas import MARKET_COLUMNS, REPORT_NAMES
from shelfscope.session import run_folder
from shelfscope.sources.feed import feed_line_reason, parse_feed

UNITS = (
    "snc_uid_cd string, division_nbr string, item_nbr string, line_nbr string, subline_nbr string, "
    "store_nbr string, sku_nbr string, transaction_nbr string, item_desc string, current_price_amt double, "
    "regular_price_amt double, cadence_level_flg string, active_flg string, store_unit_type_cd string, "
    "last_update_ts timestamp"
)


def unit(uid, desc="WASHER", cur=1000.0, reg=2000.0, cadence="1", division="022", item="00007", trans="0045"):
    return (uid, division, item, "01", "01", "0000001", "991", trans, desc, cur, reg, cadence, "1", "4",
            dt.datetime(2018, 12, 1))


def test_description_exclusion(spark):
    units = spark.createDataFrame(
        [unit("U1", "PEDestal"), unit("U2", "equipped"), unit("U3", None), unit("U4", "washer"),
         unit("U5", "CHIPPED\nEDGE"), unit("U6", "Sloped top")],
        UNITS,
    )
    kept = sorted(r["snc_uid_cd"] for r in enr.repricing_candidates(units).collect())
    # a description holding a line break passes: the whole-text pattern cannot cross it
    assert kept == ["U4", "U5"]


def test_candidates_need_a_discount_and_a_cadence(spark):
    units = spark.createDataFrame(
        [unit("U1", cur=2000.0), unit("U2", cadence=None), unit("U3", cadence="0"), unit("U4", cur=None),
         unit("U5", division="025"), unit("U6", division="020")],
        UNITS,
    )
    kept = sorted(r["snc_uid_cd"] for r in enr.repricing_candidates(units).collect())
    assert kept == ["U5"]


def test_prices_are_converted_by_true_division(spark):
    units = spark.createDataFrame([unit("U1", cur=45599.0, reg=63199.0)], UNITS)
    row = enr.repricing_candidates(units).first()
    assert (row["Current_Price_amt"], row["regular_price_amt"]) == (455.99, 631.99)


SPECIALS = (
    "special_id bigint, division_number string, item_number string, plus_4_number string, item_uid string, "
    "approval_flag string, year_nbr string, markdown_amt double, created_ts timestamp"
)


def special(sid, flag="Y", year="2018", uid="U1", plus4="45", division="22", item="7"):
    return (sid, division, item, plus4, uid, flag, year, 10.0, dt.datetime(2018, 11, 1))


def test_unpadded_special_removes_its_unit(spark):
    units = enr.repricing_candidates(spark.createDataFrame([unit("U1"), unit("U2")], UNITS))
    for specials, expected in [
        ([special(1)], ["U2"]),
        ([special(1), special(2)], ["U2"]),
        ([special(1, flag="N")], ["U1", "U2"]),
        ([special(1, flag="y")], ["U1", "U2"]),
        ([special(1, year="2017")], ["U1", "U2"]),
        ([special(1, uid=None)], ["U1", "U2"]),
        ([special(1, plus4="00045")], ["U1", "U2"]),
    ]:
        approved = enr.approved_specials(spark.createDataFrame(specials, SPECIALS))
        left = sorted(r["snc_uid_cd"] for r in enr.exclude_specials(units, approved).collect())
        assert left == expected, specials


def test_padding_keeps_longer_codes_and_nulls(spark):
    specials = spark.createDataFrame([special(1, plus4="12345"), special(2, plus4=None)], SPECIALS)
    rows = {r["special_id"]: r["plus_4_nbr"] for r in enr.approved_specials(specials).collect()}
    assert rows == {1: "12345", 2: None}


def feed_line(fields):
    return "\x01".join(fields)


def test_feed_parsing(spark):
    good = ["022", "00001", "02200001", "Brand", "Name|with pipe"] + [""] * 5 + [" 349.5 ", "N/A", "1,299.00"]
    good += ["New"] + ["--"] * 7 + [""] + ["1"] * 15
    assert len(good) == len(MARKET_COLUMNS)
    short = good[:20]
    long = good + ["extra"]
    lines = spark.createDataFrame([(feed_line(good),), (feed_line(short),), (feed_line(long),), ("",)], "feed_line string")
    parsed = parse_feed(lines).collect()
    assert len(parsed) == 3
    first = parsed[0]
    assert first["min_max_diff_pct"] == 349.5
    assert first["amazon_price_match"] is None and first["final_all"] is None
    assert first["product_name"] == "Name|with pipe"
    assert first["price_match_all_items"] is None
    assert parsed[1]["max_price"] is None
    reasons = [r[0] for r in lines.select(feed_line_reason("feed_line")).collect()]
    assert reasons == ["bad_number", "short", "long", "empty"]


def test_report_file_keeps_45_fields(spark):
    # the description holds a pipe, a tab and a line break; the city is missing
    row = {name: None for name in REPORT_NAMES}
    row.update({"store_group": "1", "ecom_item_desc": '"A|B\tC\nD"', "Current_Price_amt": 1.5, "comments": ""})
    schema = ", ".join(
        f"{n} double" if n in ("Current_Price_amt", "regular_price_amt", "min_market_price", "avg_market_price",
                               "percent_off_from_market_price", "price_after_rules") else f"{n} string"
        for n in REPORT_NAMES
    )
    report = spark.createDataFrame([tuple(row[n] for n in REPORT_NAMES)], schema)
    path = f"{run_folder(spark, 'report_test')}/report"
    export_report(report, path)
    lines = [r[0] for r in spark.read.text(path).collect()]
    assert lines.count("\t".join(REPORT_NAMES)) == 1
    parts = sorted(p for p in os.listdir(path.removeprefix("file:")) if p.startswith("part-"))
    with open(os.path.join(path.removeprefix("file:"), parts[0])) as first:
        assert first.readline().rstrip("\n") == "\t".join(REPORT_NAMES)
    assert all(len(line.split("\t")) == 45 for line in lines)
    back = read_report_text(spark, path).first()
    assert back["ecom_item_desc"] == '"A B C D"'
    assert back["location_city_desc"] == ""
    assert back["Current_Price_amt"] == "1.5"
