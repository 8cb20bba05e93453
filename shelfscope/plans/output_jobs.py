"""Jobs that write outputs: the market snapshot, the decision table, the report file and histories.

Outputs go to ``out_dir`` when given, else to a new folder below the shared checkpoint root
(``spark.checkpoint.dir``). Every output is replaced whole, and downstream steps read only committed
outputs, so an interrupted run can simply be started again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.config import DEFAULT_DAY, DEFAULT_PRICING, RULES_VARIANT_A, CategoryRule, PricingConfig
from shelfscope.operators import eligibility as elig
from shelfscope.operators import pricing as pr
from shelfscope.operators import report as rep
from shelfscope.plans import quality_jobs
from shelfscope.schemas import DECISION_SCHEMA, REPORT_NAMES
from shelfscope.session import run_folder
from shelfscope.sources import sinks
from shelfscope.sources.feed import parse_feed
from shelfscope.sources.tables import Tables, table_path


def _folder(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir.rstrip("/") if out_dir else run_folder(spark, name)


def land_feed(spark: SparkSession, feed_lines: DataFrame, dest: str) -> DataFrame:
    """Parse the delivered feed and make it the market snapshot at ``dest``, replacing the previous one."""
    sinks.overwrite_sink(parse_feed(feed_lines), dest)
    return sinks.read_parquet_complete(spark, dest)


def feed_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse the delivered feed into the typed 37-column snapshot, store it, and return the stored rows."""
    dest = f"{_folder(spark, out_dir, 'feed_ingest')}/market_snapshot"
    return land_feed(spark, Tables(spark, tables_dir).market_feed, dest)


def quarantine_feed_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the feed lines that fail the format checks, with their reason, to a quarantine table kept
    apart from the market snapshot; returns the stored quarantine rows."""
    from shelfscope.plans.market_jobs import feed_bad_rows

    path = f"{_folder(spark, out_dir, 'feed_quarantine')}/feed_quarantine"
    feed_bad_rows(spark, tables_dir).write.mode("overwrite").parquet(path)
    return sinks.read_parquet_complete(spark, path)


def export_report(report: DataFrame, path: str, single_file: bool = False) -> None:
    """Write the report as tab-separated text with one header line; pipes, tabs and line breaks in
    values become a space, NULL an empty field, so every line has exactly 45 fields."""
    sinks.write_with_header(report.select(*REPORT_NAMES), path, REPORT_NAMES, "\t", "|\t\r\n", single_file)


def read_report_text(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported report back as text: one row per data line, 45 string columns, header skipped."""
    lines = spark.read.text(sinks.require_complete(spark, path))
    data = lines.where(F.col("value") != F.lit("\t".join(REPORT_NAMES)))
    fields = F.split(F.col("value"), "\t", -1)
    return data.select(*[F.get(fields, i).alias(name) for i, name in enumerate(REPORT_NAMES)])


def report_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the recommendation report file and return its data lines read back as text."""
    from shelfscope.plans.pricing_jobs import recommendation_report

    path = f"{_folder(spark, out_dir, 'report_export')}/price_recommendations"
    export_report(recommendation_report(spark, tables_dir), path)
    return read_report_text(spark, path)


def decisions_text_readback(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, table: str = "price_decisions_text"
) -> DataFrame:
    """Store the decision table as 0x01-delimited text, declare a catalog table with the fixed
    50-column schema over it, and read the table back, as a downstream report step receives it."""
    from shelfscope.plans.pricing_jobs import price_decisions

    path = f"{_folder(spark, out_dir, 'decisions_text')}/decisions_text"
    sinks.overwrite_sink(price_decisions(spark, tables_dir), path, fmt="text")
    sinks.require_complete(spark, path)
    return sinks.external_table(spark, table, DECISION_SCHEMA, path, "Price decisions, 0x01-delimited text")


def store_price_decisions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compute the decision table, replace the stored table with it, and return the stored rows."""
    from shelfscope.plans.pricing_jobs import price_decisions

    path = f"{_folder(spark, out_dir, 'price_decisions')}/price_decisions"
    sinks.overwrite_sink(price_decisions(spark, tables_dir), path)
    return sinks.read_parquet_complete(spark, path)


def _require_inputs(spark: SparkSession, tables_dir: str, names: Iterable[str]) -> None:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for name in names:
        p = jvm.org.apache.hadoop.fs.Path(table_path(tables_dir, name))
        if not p.getFileSystem(conf).exists(p):
            raise FileNotFoundError(f"missing input table {name} at {table_path(tables_dir, name)}")


PRICING_INPUTS = (
    "market_feed", "unit_inventory", "manager_specials", "item_models", "item_hierarchy", "store_profiles", "core_costs",
)


def run_pricing(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str,
    run_day: str,
    cfg: PricingConfig = DEFAULT_PRICING,
    single_file: bool = False,
) -> DataFrame:
    """One pricing run: land the feed, rebuild the decision table, export the report.

    Each step replaces its output whole and the next step reads only committed output, so a run
    stopped anywhere is repaired by running it again. A missing input or a failed write raises; the
    run is recorded as processed (``_runs/run_dt=<day>``) only after every step succeeded.
    """
    run = dt.date.fromisoformat(run_day)
    prior = run - dt.timedelta(days=1)
    _require_inputs(spark, tables_dir, PRICING_INPUTS)
    t = Tables(spark, tables_dir)
    market = land_feed(spark, t.market_feed, f"{out_dir}/market_snapshot")
    decisions = pr.price_decisions(
        t.unit_inventory, t.manager_specials, t.item_models, t.item_hierarchy, t.store_profiles, t.core_costs,
        market, cfg,
    )
    sinks.overwrite_sink(decisions, f"{out_dir}/price_decisions")
    stored = sinks.read_parquet_complete(spark, f"{out_dir}/price_decisions")
    report = rep.recommendation_report(stored, cfg)
    export_report(report, f"{out_dir}/price_recommendations", single_file)
    sinks.require_complete(spark, f"{out_dir}/price_recommendations")
    stamp = spark.createDataFrame([(run, prior)], "run_dt date, prior_dt date")
    stamp.withColumn("finished_ts", F.current_timestamp()).write.mode("overwrite").json(
        f"{out_dir}/_runs/run_dt={run.isoformat()}"
    )
    return report


def pricing_run(spark: SparkSession, tables_dir: str, run_day: str = DEFAULT_DAY, out_dir: str | None = None) -> DataFrame:
    """Whole pricing run for ``run_day``; returns the report rows computed from the written decisions."""
    return run_pricing(spark, tables_dir, _folder(spark, out_dir, "pricing_run"), run_day)


def eligibility_upsert(
    spark: SparkSession,
    tables_dir: str,
    store_path: str,
    days: Sequence[str] | None = None,
    newest_days: int | None = None,
    rules: Sequence[CategoryRule] = RULES_VARIANT_A,
    store_ids: Iterable[str] | DataFrame | None = None,
) -> None:
    """Compute the eligibility report of some days and replace only those days' partitions.

    The days are ``days`` (ISO dates), or the ``newest_days`` latest days of the history, or every
    day when both are ``None``. All of them are computed in one pass (the day is a grouping key) and
    written with dynamic partition overwrite, so partitions of other days are left untouched. Each
    processed day also gets one row without report keys, so its partition is replaced even if no
    row is eligible any more; ``stored_eligibility`` reads the history without those rows.
    """
    t = Tables(spark, tables_dir)
    history = t.inventory_history
    if days is not None:
        history = history.where(F.col("create_dt").isin(sorted({dt.date.fromisoformat(d) for d in days})))
    elif newest_days is not None:
        last = t.inventory_history.select(F.max("create_dt")).scalar()
        history = history.where(F.col("create_dt") > F.date_sub(last, newest_days))
    report = elig.eligible_inventory(history, t.outlet_stores, t.item_hierarchy, None, rules, store_ids, by_day=True)
    done = history.select("create_dt").distinct()
    if days is not None:
        asked = [(dt.date.fromisoformat(d),) for d in days]
        done = done.union(spark.createDataFrame(asked, "create_dt date")).distinct()
    rows = report.unionByName(done, allowMissingColumns=True)
    (
        rows.hint("rebalance", "create_dt")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("create_dt")
        .parquet(store_path)
    )


def stored_eligibility(spark: SparkSession, store_path: str) -> DataFrame:
    """The report rows of a day-partitioned eligibility history."""
    return spark.read.parquet(store_path).where(F.col("DIV_NO").isNotNull())


def eligibility_day_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep a day-partitioned eligibility history, replacing the processed days on each run.

    A first run backfills every snapshot day of the history; a second run recomputes the three
    newest days, as a re-run after late rows landed would. Returns the stored history.
    """
    store_path = f"{_folder(spark, out_dir, 'eligibility_history')}/eligible_inventory"
    eligibility_upsert(spark, tables_dir, store_path)
    eligibility_upsert(spark, tables_dir, store_path, newest_days=3)
    stored = stored_eligibility(spark, store_path)
    return stored.select("create_dt", *[c for c in stored.columns if c != "create_dt"])


def unit_inventory_validation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate the unit snapshot: valid rows go to a clean table, failing rows with their reason to a
    quarantine table, both with all columns; returns the codes and reasons of both, read back.

    Both tables are folders of one write, ``table=clean`` and ``table=quarantine``, so the checks run once.
    """
    base = f"{_folder(spark, out_dir, 'unit_validation')}/units"
    checked = quality_jobs.unit_checks(Tables(spark, tables_dir).unit_inventory)
    table = F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    checked.withColumn("table", table).write.mode("overwrite").partitionBy("table").parquet(base)
    return sinks.read_parquet_complete(spark, base).select(
        "snc_uid_cd", "division_nbr", "item_nbr", "store_nbr", "transaction_nbr", "sku_nbr", "reason", "copies"
    )


def legacy_report_lines(report: DataFrame) -> DataFrame:
    """The report in its older text layout: a space-separated header, tab-separated
    rows with NULL printed as 'NULL', and every pipe inside a value turned into a tab."""
    spark = report.sparkSession
    header = spark.createDataFrame([(" ".join(REPORT_NAMES),)], "value string").coalesce(1)
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in REPORT_NAMES]
    rows = report.select(F.translate(F.concat_ws("\t", *fields), "|", "\t").alias("value"))
    return header.union(rows)


def legacy_report_text(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the report in its older text layout and return its lines."""
    from shelfscope.plans.pricing_jobs import recommendation_report

    path = f"{_folder(spark, out_dir, 'legacy_report')}/price_recommendations"
    legacy_report_lines(recommendation_report(spark, tables_dir)).write.mode("overwrite").text(path)
    return spark.read.text(sinks.require_complete(spark, path)).withColumnRenamed("value", "line")

