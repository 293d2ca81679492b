"""Feed-quality, catalog and projection-log reports, and the multi-currency views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.quotes import parse_quote_time
from ..operators import rollups as R
from ..operators import ticks as T
from ..operators import windows as W
from ..sources import tables
from . import common

HOUR_MICROS = 3_600 * 1_000_000


def usd_quote_extract(spark: SparkSession, root: str) -> DataFrame:
    """Raw time text, asset text and USD rate of every record that is a JSON object."""
    decoded = T.decode_records(common.records(spark, root), keep=["record_seq"])
    return decoded.where("is_object").select("record_seq", "time_text", "asset_text", "usd_rate")


def quote_time_parse(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct quote time text with its parsed UTC instant (null when malformed)."""
    decoded = T.decode_records(common.records(spark, root), keep=[])
    texts = decoded.where(F.col("is_object") & F.col("time_text").isNotNull()).select("time_text").distinct()
    return texts.select("time_text", parse_quote_time(F.col("time_text")).alias("ts"))


def currency_ticks(spark: SparkSession, root: str) -> DataFrame:
    """One distinct tick per asset, quote currency, time and rate."""
    rows = T.currency_tick_records(common.records(spark, root))
    return T.distinct_ticks(rows, keys=["asset", "currency"]).select("asset", "currency", "ts", "rate", "seq")


def multi_currency_daily_stats(spark: SparkSession, root: str) -> DataFrame:
    """Daily mean, high and low per asset and quote currency over distinct ticks."""
    rows = T.currency_tick_records(common.records(spark, root))
    ticks = T.distinct_ticks(rows, keys=["asset", "currency"])
    return R.daily_stats(ticks, keys=["asset", "currency"])


def latest_rate_per_currency(spark: SparkSession, root: str) -> DataFrame:
    """The newest rate of each asset in each quote currency."""
    rows = T.currency_tick_records(common.records(spark, root))
    return (
        rows.groupBy("asset", "currency")
        .agg(F.max(F.struct("ts", "rate")).alias("_t"))
        .select("asset", "currency", "_t.ts", "_t.rate")
    )


def tick_repeat_report(spark: SparkSession, root: str) -> DataFrame:
    """Per asset: tick-giving records, distinct ticks, repeats and times with several rates."""
    rows = common.tick_records(spark, root)
    per_tick = rows.groupBy("asset", "ts", "rate").agg(F.count(F.lit(1)).alias("_c"))
    per_time = per_tick.groupBy("asset", "ts").agg(F.sum("_c").alias("_c"), F.count(F.lit(1)).alias("_rates"))
    return (
        per_time.groupBy("asset")
        .agg(
            F.sum("_c").alias("tick_records"),
            F.sum("_rates").alias("distinct_ticks"),
            F.count_if(F.col("_rates") >= 2).alias("multi_rate_times"),
        )
        .select(
            "asset", "tick_records", "distinct_ticks",
            (F.col("tick_records") - F.col("distinct_ticks")).alias("repeats"), "multi_rate_times",
        )
    )


def _distinct_records(decoded: DataFrame) -> DataFrame:
    """One row per record sequence number (copies of a record are identical)."""
    return decoded.dropDuplicates(["record_seq"])


def late_arrival_report(spark: SparkSession, root: str, late_seconds: int = 3_600) -> DataFrame:
    """Per arrival day: tick-giving records, those over an hour late, and the worst delay."""
    rows = common.tick_records(spark, root, keep=["record_seq", "arrived_at"]).select("record_seq", "arrived_at", "ts")
    delay = F.unix_micros("arrived_at") - F.unix_micros("ts")
    return (
        _distinct_records(rows)
        .groupBy(F.to_date("arrived_at").alias("arrival_date"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(delay > late_seconds * 1_000_000).alias("late_records"),
            F.floor(F.max(delay) / 1_000_000).cast("bigint").alias("max_delay_seconds"),
        )
    )


def quote_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily counts of raw records by validation outcome ('ok' or the reject reason)."""
    decoded = T.decode_records(common.records(spark, root)).select(
        "record_seq", "arrived_at", F.coalesce("reason", F.lit("ok")).alias("outcome")
    )
    return (
        _distinct_records(decoded)
        .groupBy(F.to_date("arrived_at").alias("arrival_date"), "outcome")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def poll_error_summary(spark: SparkSession, root: str) -> DataFrame:
    """Poll attempts per poller, day and HTTP status (null status its own group)."""
    return (
        tables.poll_responses(spark, root)
        .groupBy("poller", F.to_date("requested_at").alias("date"), "status")
        .agg(F.count(F.lit(1)).alias("polls"), F.avg("elapsed_ms").alias("mean_elapsed_ms"))
    )


def outages(polls: DataFrame, block_rows: int = W.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Each poller's runs of failed attempts, with how many of their endpoints other pollers covered.

    Failures with the same number of successes before them form a run, which ends with the
    success that shares the number.
    """
    ok = F.coalesce(F.col("status") == 200, F.lit(False))
    attempts = polls.select("poll_id", "poller", "endpoint", "requested_at", ok.alias("ok"))
    numbered = common.staged(
        W.count_before(attempts, ["poller"], ["requested_at", "poll_id"], F.col("ok"), "run", block_rows), "numbered-polls"
    )
    first = F.min(F.when(~F.col("ok"), F.struct("requested_at", "poll_id"))).alias("_first")
    end = F.min(F.when(F.col("ok"), F.col("requested_at"))).alias("outage_end")
    runs = (
        numbered.groupBy("poller", "run")
        .agg(first, end, F.count_if(~F.col("ok")).alias("failed_polls"))
        .where("failed_polls > 0")
        .select("poller", "run", F.col("_first.poll_id").alias("first_poll_id"), F.col("_first.requested_at").alias("outage_start"),
                "outage_end", "failed_polls")
    )
    missed = numbered.where("NOT ok").select("poller", "run", "endpoint").distinct().join(runs, ["poller", "run"])

    # The poller itself has no success within its outage, except one at the very start that came just before it.
    successes = numbered.where("ok").groupBy("endpoint", "requested_at").agg(F.min("poller").alias("_a"), F.max("poller").alias("_b"))
    at_start = successes.withColumnRenamed("requested_at", "outage_start")
    others = F.coalesce((F.col("_a") != F.col("poller")) | (F.col("_b") != F.col("poller")), F.lit(False))
    missed = missed.join(at_start, ["endpoint", "outage_start"], "left").withColumn("_at_start", others).drop("_a", "_b")
    missed = missed.withColumn("_after", F.timestamp_micros(F.unix_micros("outage_start") + 1))
    later = successes.select("endpoint", "requested_at", F.lit(0.0).alias("_value"))
    found = W.next_at_or_after(missed, later, ["endpoint"], "_after", "requested_at", "_value", HOUR_MICROS, block_rows)
    open_at_start = F.col("outage_end").isNull() | (F.col("outage_start") < F.col("outage_end"))
    in_time = F.col("match_time").isNotNull() & (F.col("outage_end").isNull() | (F.col("match_time") < F.col("outage_end")))
    return found.groupBy("poller", "first_poll_id", "outage_start", "outage_end", "failed_polls").agg(
        F.count(F.lit(1)).alias("missed_endpoints"),
        F.count_if((F.col("_at_start") & open_at_start) | in_time).alias("covered_endpoints"),
    )


def poller_outage_report(spark: SparkSession, root: str) -> DataFrame:
    """Stretches in which a poller got no successful response, and how far other pollers covered for it."""
    return outages(tables.poll_responses(spark, root))


def projection_republish_report(spark: SparkSession, root: str, block_rows: int = W.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Per asset: batches, batches republishing the previous as_of, repeated rows, failed fits."""
    log = tables.projection_log(spark, root)
    distinct_rows = log.distinct()
    row_counts = log.groupBy("asset").agg(F.count(F.lit(1)).alias("_rows"))
    distinct_counts = distinct_rows.groupBy("asset").agg(
        F.count(F.lit(1)).alias("_distinct"),
        F.count_if(F.col("forecast").isNull() | F.isnan("forecast")).alias("failed"),
    )
    batches = log.groupBy("asset", "batch_id").agg(F.max("as_of").alias("as_of"))

    def columns(w: Window) -> dict:
        return {"_prev": F.lag("as_of", 1).over(w)}

    chunk = F.floor(F.col("batch_id") / 10_000)
    with_prev = W.rolling_rows(batches, ["asset"], ["batch_id"], 1, 0, columns, block_rows, chunk=chunk)
    idle = with_prev.groupBy("asset").agg(
        F.count(F.lit(1)).alias("batches"),
        F.count_if(F.col("as_of") == F.col("_prev")).alias("idle_batches"),
    )
    return (
        idle.join(row_counts, "asset")
        .join(distinct_counts, "asset")
        .select(
            "asset", "batches", "idle_batches",
            (F.col("_rows") - F.col("_distinct")).alias("repeated_rows"), "failed",
        )
    )


def projection_table(spark: SparkSession, root: str) -> DataFrame:
    """Newest published 1-, 5- and 10-minute projections per asset in one wide row."""
    log = tables.projection_log(spark, root).distinct()
    newest = log.groupBy("asset").agg(F.max("batch_id").alias("batch_id"))
    rows = log.join(newest, ["asset", "batch_id"], "left_semi")

    def horizon(h: int):
        return F.any_value(F.when(F.col("horizon") == h, F.col("forecast")), True).alias(f"p{h}")

    return rows.groupBy("asset", "batch_id").agg(
        F.max("published_at").alias("published_at"),
        F.max_by("as_of", "published_at").alias("as_of"),
        horizon(1), horizon(5), horizon(10),
    )


def projection_data_audit(spark: SparkSession, root: str, window: int = 60) -> DataFrame:
    """Compare each published projection with the ticks that had arrived when it was published.

    ``known_ts`` is the newest of these ticks and ``known_n`` how many of them a full window
    could hold.  ``lag_seconds`` is positive when the projection left newer data out, and
    negative when it claims data that had not arrived.
    """
    log = tables.projection_log(spark, root).dropDuplicates(["asset", "batch_id", "horizon"]).drop("forecast")
    arrivals = (
        common.tick_records(spark, root, keep=["arrived_at"])
        .groupBy("asset", "ts", "rate")
        .agg(F.min("arrived_at").alias("arrived_at"))
    )
    known = W.totals_until(log, arrivals.select("asset", "arrived_at", "ts"), ["asset"], "published_at", "arrived_at", "ts")
    lag = F.unix_micros("newest") - F.unix_micros("as_of")
    return known.select(
        "asset", "batch_id", "horizon", "published_at", "as_of", "window_n",
        F.col("newest").alias("known_ts"),
        F.least(F.col("total"), F.lit(window)).cast("int").alias("known_n"),
        F.floor(lag / 1_000_000).cast("bigint").alias("lag_seconds"),
    )


def latest_projections(log: DataFrame) -> DataFrame:
    """One projection per (asset, as_of, horizon) with a finite forecast.

    A republished projection keeps the row with the latest ``published_at``,
    then the largest ``batch_id``, then the largest forecast.
    """
    finite = log.where(F.col("forecast").isNotNull() & ~F.isnan("forecast") & (F.abs("forecast") != float("inf")))
    pick = F.max(F.struct("published_at", "batch_id", "forecast")).alias("_p")
    return finite.groupBy("asset", "as_of", "horizon").agg(pick).select("asset", "as_of", "horizon", "_p.forecast")


def forecast_actual_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Each published projection with the first rate observed at or after its target time."""
    projections = latest_projections(tables.projection_log(spark, root)).withColumn(
        "target_ts", F.timestamp_add("MINUTE", F.col("horizon"), F.col("as_of"))
    )
    ticks = common.ticks(spark, root).select("asset", "ts", "rate")
    paired = W.next_at_or_after(projections, ticks, ["asset"], "target_ts", "ts", "rate", HOUR_MICROS)
    return paired.select(
        "asset", "as_of", "horizon", "forecast", "target_ts",
        F.col("match_time").alias("actual_ts"), F.col("match_value").alias("actual"),
    )


def forecast_accuracy_report(spark: SparkSession, root: str) -> DataFrame:
    """RMSE and bias of published projections against later rates, per asset and horizon."""
    pairs = forecast_actual_pairs(spark, root).where(F.col("actual").isNotNull())
    err = F.col("forecast") - F.col("actual")
    return pairs.groupBy("asset", "horizon").agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(err).alias("bias"),
    )
