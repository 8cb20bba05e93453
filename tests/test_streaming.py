"""Streaming jobs on small batches written here: late rows update their own day, exact unit copies
add nothing, and a restarted query lands every batch once."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from shelfscope.schemas import ELIGIBILITY_KEYS
from shelfscope.session import checkpoint_root
from shelfscope.streaming import jobs as sj

INVENTORY = (
    "create_dt date, store_nbr string, division_nbr string, line_nbr string, subline_nbr string, "
    "class_nbr string, item_nbr string, sku_nbr string, status_cd string, age_cd string, item_desc string, "
    "current_sell_price_amt double, on_hand_qty int, load_ts timestamp"
)


def folder(spark, name):
    return f"{checkpoint_root(spark)}/stream-test-{name}-{uuid.uuid4().hex[:8]}"


def stock_row(day, qty, load_day, status="D", price=10.0):
    return (dt.date(2018, 12, day), "0000001", "025", "14", "99", "999", "00001", "991", status, "1", "WASHER",
            price, qty, dt.datetime(2018, 12, load_day, 1))


@pytest.fixture()
def lookups(spark):
    stores = spark.createDataFrame([("0000001",)], "store_nbr string")
    hierarchy = spark.createDataFrame(
        [("025", "14", "99", "999", "00001", "991", "B", 2.0)],
        "division_nbr string, line_nbr string, subline_nbr string, class_nbr string, item_nbr string, "
        "sku_nbr string, brand_nm string, cost_amt double",
    )
    return stores, hierarchy


def run_batches(spark, batches, start):
    landing = folder(spark, "landing")
    query = None
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, INVENTORY).write.mode("append").parquet(f"{landing}/batch={i:03d}")
        stream = spark.readStream.schema(INVENTORY + ", batch int").parquet(landing).drop("batch")
        query = start(stream)
        query.awaitTermination()
    return query


def test_late_rows_update_their_day(spark, lookups):
    stores, hierarchy = lookups
    out = folder(spark, "eligibility")
    batches = [
        [stock_row(1, 3, 2), stock_row(2, 4, 3)],
        [stock_row(3, 5, 4), stock_row(1, 2, 6)],  # the second row lands five days after its day
    ]
    run_batches(spark, batches, lambda s: sj.stream_eligibility(s, stores, hierarchy, out, f"{out}/_checkpoint"))
    current = sj.summed_batches(spark, f"{out}/sums", ["create_dt", *ELIGIBILITY_KEYS])
    got = {r["create_dt"].day: (r["ON_HAND"], r["CUR_SLL_PRC"], r["COST_AMT"]) for r in current.collect()}
    assert got == {1: (5, 20.0, 4.0), 2: (4, 10.0, 2.0), 3: (5, 10.0, 2.0)}
    compacted = sj.compact_sums(spark, f"{out}/sums", ["create_dt", *ELIGIBILITY_KEYS], f"{out}/current")
    assert sorted(r["ON_HAND"] for r in compacted.collect()) == [4, 5, 5]


def test_daily_totals_count_every_row(spark):
    out = folder(spark, "totals")
    batches = [
        [stock_row(1, 3, 2), stock_row(1, None, 2), stock_row(1, 7, 2, status="X")],
        [stock_row(1, 1, 5), stock_row(2, -1, 3)],
    ]
    run_batches(spark, batches, lambda s: sj.stream_daily_stock_totals(s, out, f"{out}/_checkpoint"))
    current = sj.summed_batches(spark, f"{out}/sums", ["create_dt", "store_nbr"])
    got = {r["create_dt"].day: (r["row_count"], r["on_hand"], r["sellable"]) for r in current.collect()}
    assert got == {1: (4, 11, 4), 2: (1, -1, 0)}


def test_a_row_a_month_late_counts_and_a_repeated_batch_counts_once(spark):
    out = folder(spark, "late")
    batches = [[stock_row(1, 3, 2), stock_row(31, 1, 31)], [stock_row(1, 4, 31), stock_row(31, 2, 31)]]
    run_batches(spark, batches, lambda s: sj.stream_daily_stock_totals(s, out, f"{out}/_checkpoint"))
    expected = {1: (2, 7, 7), 31: (2, 3, 3)}

    def totals():
        rows = sj.summed_batches(spark, f"{out}/sums", ["create_dt", "store_nbr"]).collect()
        return {r["create_dt"].day: (r["row_count"], r["on_hand"], r["sellable"]) for r in rows}

    assert totals() == expected
    # A restart after a crash runs an unfinished batch again under its own id.
    again = spark.read.parquet(f"{out}/sums/batch_id=1").collect()
    writer = sj._batch_writer(f"{out}/sums")
    writer(spark.createDataFrame(again, "create_dt date, store_nbr string, row_count long, on_hand long, sellable long"), 1)
    assert totals() == expected


def test_feed_stream_splits_good_and_bad_lines(spark):
    from shelfscope.schemas import MARKET_COLUMNS

    good = "\x01".join(["022", "00001"] + ["1"] * (len(MARKET_COLUMNS) - 2))
    bad = "\x01".join(["022", "00002"] + ["N/A"] * (len(MARKET_COLUMNS) - 2))
    landing, out = folder(spark, "feed-landing"), folder(spark, "feed")
    spark.createDataFrame([(good,), (bad,), (good,), ("",)], "value string").write.text(landing)
    lines = spark.readStream.schema("value string").text(landing).withColumnRenamed("value", "feed_line")
    sj.stream_feed_ingest(lines, out, f"{out}/_checkpoint").awaitTermination()
    loaded = spark.read.parquet(f"{out}/loaded").collect()
    quarantined = {r["reason"] for r in spark.read.parquet(f"{out}/quarantine").collect()}
    assert [r["item_nbr"] for r in loaded] == ["00001", "00001"]
    assert quarantined == {"bad_number", "empty"}


def test_unit_copies_in_later_batches_add_nothing(spark, sf0001):
    from pyspark.sql import types as T

    from shelfscope.plans.pricing_jobs import price_decisions
    from shelfscope.sources.tables import Tables
    from tests.helpers import normalise, spark_rows

    t = Tables(spark, sf0001)
    units = t.unit_inventory
    landing, out = folder(spark, "units-landing"), folder(spark, "units")
    units.write.parquet(f"{landing}/batch=000")
    units.limit(50).write.parquet(f"{landing}/batch=001")  # exact copies of units already seen
    # the same units again, with an update time weeks behind the newest one
    late = F.col("last_update_ts") - F.expr("INTERVAL 60 DAYS")
    units.withColumn("last_update_ts", late).write.parquet(f"{landing}/batch=002")
    schema = T.StructType(units.schema.fields + [T.StructField("batch", T.IntegerType())])
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(
        landing
    ).drop("batch")
    sj.stream_unit_decisions(
        stream, t.manager_specials, t.item_models, t.item_hierarchy, t.store_profiles, t.core_costs,
        t.market_prices, out, f"{out}/_checkpoint",
    ).awaitTermination()
    streamed = spark.read.parquet(f"{out}/decisions").drop("batch_id")
    assert normalise(spark_rows(streamed)) == normalise(spark_rows(price_decisions(spark, sf0001)))


def test_a_batch_of_units_is_shuffled_once(spark, capsys):
    from shelfscope.operators import enrichment as enr

    unit = {
        "snc_uid_cd": "U1", "division_nbr": "022", "item_nbr": "00001", "line_nbr": "01", "subline_nbr": "01",
        "store_nbr": "0000001", "sku_nbr": "991", "transaction_nbr": "0001", "item_desc": "WASHER",
        "current_price_amt": 50000.0, "regular_price_amt": 90000.0, "cadence_level_flg": "1", "active_flg": "1",
        "store_unit_type_cd": "4", "last_update_ts": dt.datetime(2018, 12, 1),
    }
    schema = ", ".join(f"{name} {'double' if name.endswith('_amt') else 'timestamp' if name.endswith('_ts') else 'string'}" for name in unit)
    landing, out = folder(spark, "one-unit"), folder(spark, "one-unit-out")
    rows = [tuple(unit.values()), tuple((unit | {"snc_uid_cd": "U2"}).values())]
    spark.createDataFrame(rows + rows, schema).write.parquet(landing)

    def lookup(fields, copies=2):
        """Equal rows of a lookup: every value is text that also reads as a number."""
        values = {"division_nbr": "022", "item_nbr": "00001", "store_nbr": "0000001"}
        row = tuple(values.get(name, "400") for name in fields)
        typed = [F.col(name).cast("string" if name in values or name == "store_group" else "double") for name in fields]
        path = folder(spark, "lookup")  # a stored table has a known size
        spark.createDataFrame([row] * copies, ", ".join(f"{name} string" for name in fields)).select(*typed).write.parquet(path)
        return spark.read.parquet(path)

    specials = folder(spark, "specials")
    spark.createDataFrame(
        [("S1", "22", "1", "1", "U2", "Y", "2018")],
        "special_id string, division_number string, item_number string, plus_4_number string, item_uid string, approval_flag string, year_nbr string",
    ).write.parquet(specials)
    fields = (
        [*enr.ITEM_KEY, "model_nbr"], [*enr.ITEM_KEY, "brand_nm"],
        ["store_nbr", "region", "district", "location_city_desc", "store_format", "store_group"],
        [*enr.ITEM_KEY, "core_cost"], enr.MARKET_FIELDS,
    )
    units = spark.readStream.schema(schema).parquet(landing)
    query = sj.stream_unit_decisions(units, spark.read.parquet(specials), *map(lookup, fields), out, f"{out}/_checkpoint")
    query.awaitTermination()
    assert [row.snc_uid_cd for row in spark.read.parquet(f"{out}/decisions").collect()] == ["U1"]
    capsys.readouterr()
    query.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
