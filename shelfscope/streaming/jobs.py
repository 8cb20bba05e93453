"""Structured Streaming versions of the eligibility, stock-total, decision and feed jobs.

Each job takes a streaming DataFrame (for instance ``spark.readStream.schema(s).parquet(landing)``),
static lookups, an output folder and a checkpoint folder, and returns the started query. Outputs are
written by ``foreachBatch`` into one folder per batch id with ``mode("overwrite")``: when a query
restarts from its checkpoint it re-runs an unfinished batch under the same id and replaces that
batch's folder, so every batch lands exactly once.

Jobs that keep totals store each batch's own sums, and readers add them up. There is no state and no
watermark, so a row counts however late it lands; a batch that runs again replaces its own sums.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfscope.config import DEFAULT_PRICING, RULES_VARIANT_A, CategoryRule, PricingConfig
from shelfscope.functions.joins import bounded_broadcast
from shelfscope.operators import eligibility as elig
from shelfscope.operators import enrichment as enr
from shelfscope.operators import pricing as pr
from shelfscope.session import cut_lineage
from shelfscope.sources.feed import feed_fields, feed_line_reason, parse_feed

def _batch_writer(out_dir: str, prepare=None):
    """A ``foreachBatch`` function writing each batch to ``out_dir/batch_id=<id>``, replacing it."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = prepare(batch) if prepare else batch
        rows.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    return write


def _start(df: DataFrame, name: str, mode: str, writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    stream = df.writeStream.queryName(name).outputMode(mode).option("checkpointLocation", checkpoint)
    stream = stream.foreachBatch(writer)
    stream = stream.trigger(**(trigger or {"availableNow": True}))
    return stream.start()


def summed_batches(spark, sums_dir: str, keys: Sequence[str]) -> DataFrame:
    """The current totals: the sums that the batches stored, added up per group."""
    sums = spark.read.parquet(sums_dir)
    return sums.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in sums.columns if c not in (*keys, "batch_id")))


def compact_sums(spark, sums_dir: str, keys: Sequence[str], current_path: str) -> DataFrame:
    """Write the current totals of every group as a table, replacing it.

    Readers then scan one table instead of the sums of every batch; run it on a schedule.
    """
    summed_batches(spark, sums_dir, keys).write.mode("overwrite").parquet(current_path)
    return spark.read.parquet(current_path)


def stream_eligibility(
    inventory: DataFrame,
    stores: DataFrame,
    hierarchy: DataFrame,
    out_dir: str,
    checkpoint: str,
    rules: Sequence[CategoryRule] = RULES_VARIANT_A,
    store_ids: Iterable[str] | DataFrame | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep eligibility totals per day current as stock rows stream in; late rows update their day.

    Each batch is filtered, joined to the static store and hierarchy tables and summed per day and report
    key into ``out_dir/sums``; read the current report with
    ``summed_batches(spark, f"{out_dir}/sums", ["create_dt", *ELIGIBILITY_KEYS])``.
    """

    def totals(batch: DataFrame) -> DataFrame:
        return elig.eligible_inventory(batch, stores, hierarchy, None, rules, store_ids, by_day=True)

    return _start(inventory, "eligibility_totals", "append", _batch_writer(f"{out_dir}/sums", totals), checkpoint, trigger)


def stream_daily_stock_totals(
    inventory: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Running per-day, per-store row count, quantity and sellable quantity of the stock stream.

    Each batch stores its own sums in ``out_dir/sums``; ``summed_batches`` adds them up.
    """
    qty = F.col("on_hand_qty").cast("long")

    def totals(batch: DataFrame) -> DataFrame:
        return batch.groupBy("create_dt", "store_nbr").agg(
            F.count(F.lit(1)).alias("row_count"),
            F.sum(qty).alias("on_hand"),
            F.sum(F.when(elig.sellable_predicate(), qty).otherwise(F.lit(0))).alias("sellable"),
        )

    return _start(inventory, "daily_stock_totals", "append", _batch_writer(f"{out_dir}/sums", totals), checkpoint, trigger)


def stream_unit_decisions(
    units: DataFrame,
    specials: DataFrame,
    models: DataFrame,
    hierarchy: DataFrame,
    profiles: DataFrame,
    costs: DataFrame,
    market: DataFrame,
    out_dir: str,
    checkpoint: str,
    cfg: PricingConfig = DEFAULT_PRICING,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Decide each arriving unit against static lookups and append its decision rows.

    Units are narrowed to the columns a decision needs before they are compared, so a unit that is only
    touched again gives no second decision, and one that arrives late is decided like any other. The
    state holds one narrow row for each candidate unit.

    The lookups are pruned and de-duplicated once, when the query starts, and not in every batch. Distinct
    units joined to distinct lookup rows give distinct decisions, so a batch shuffles its units only once.
    """
    special_keys = cut_lineage(enr.special_keys(enr.approved_specials(specials, cfg)))
    candidates = enr.repricing_candidates(units, cfg).join(bounded_broadcast(special_keys), enr.SPECIAL_KEYS, "left_anti")
    lookups = [
        cut_lineage(lookup.select(*fields).distinct())
        for lookup, fields in (
            (models, enr.MODEL_FIELDS),
            (hierarchy, enr.BRAND_FIELDS),
            (profiles, enr.STORE_FIELDS),
            (costs, enr.COST_FIELDS),
            (market, enr.MARKET_FIELDS),
        )
    ]
    enriched = enr.join_lookups(candidates.select(*enr.DECIDED_UNIT_COLUMNS).distinct(), *lookups, distinct_lookups=False)
    writer = _batch_writer(f"{out_dir}/decisions")
    return _start(pr.decision_columns(enriched, cfg), "unit_decisions", "append", writer, checkpoint, trigger)


def stream_feed_ingest(
    lines: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Load good feed lines into ``out_dir/loaded`` and quarantine bad ones with their reason.

    Each batch is split once into good and bad lines; both outputs are replaced per batch id.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        marked = batch.select("feed_line", feed_line_reason("feed_line").alias("reason")).persist()
        try:
            parse_feed(marked.where(F.col("reason").isNull()).select("feed_line")).write.mode("overwrite").parquet(
                f"{out_dir}/loaded/batch_id={batch_id}"
            )
            marked.where(F.col("reason").isNotNull()).select(
                "feed_line", "reason", F.size(feed_fields("feed_line")).cast("int").alias("fields")
            ).write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch_id={batch_id}")
        finally:
            marked.unpersist()

    return _start(lines, "feed_ingest", "append", write, checkpoint, trigger)
