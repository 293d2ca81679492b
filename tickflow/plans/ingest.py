"""Other ingest paths: HTTP poll captures and tab-separated tick logs, and their merge."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.quotes import json_string
from ..operators import ticks as T
from ..session import run_dir
from ..sources import sinks, tables
from . import common

# A tick log line: 'yyyy-MM-dd HH:mm:ss<TAB>rate', two-digit clock fields.
LOG_TIME_PATTERN = r"\A([0-9]{4})-([0-9]{2})-([0-9]{2}) ([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])\z"
# A plain decimal: optional minus sign, digits, optional point and digits.
LOG_RATE_PATTERN = r"\A-?[0-9]+(?:\.[0-9]+)?\z"


def poll_response_ingest(spark: SparkSession, root: str, rejects_out: str | None = None) -> DataFrame:
    """Decode successful poll captures into USD ticks, counting repeated polls.

    Non-200 and failed responses are dropped; 200 responses whose body gives
    no tick are written to ``rejects_out`` with their reason.
    """
    rejects_out = rejects_out or os.path.join(run_dir(spark, "poll_ingest"), "rejects")
    ok = tables.spread(tables.poll_responses(spark, root), "poll_id").where(F.col("status") == 200)
    decoded = common.decoded_once(ok, "body", ["poll_id", "poller", "requested_at"])
    sinks.write_rejects(
        decoded.where(F.col("reason").isNotNull()).select("poll_id", "poller", "requested_at", "reason", "payload"),
        rejects_out,
    )
    return (
        decoded.where(F.col("reason").isNull())
        .groupBy("asset", "ts", "rate")
        .agg(
            F.count(F.lit(1)).alias("polls"),
            F.min("poll_id").alias("first_poll_id"),
            F.min("requested_at").alias("first_requested_at"),
        )
    )


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Split tick log lines into ``ts`` and ``rate``; both null when the line is not a tick.

    One trailing carriage return is removed first.  A tick line has exactly
    two tab-separated fields: a real UTC time and a plain decimal number.
    """
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    fields = F.split(text, "\t", -1)
    first, second = fields.getItem(0), fields.getItem(1)

    def part(i: int) -> Column:
        return F.regexp_extract(first, LOG_TIME_PATTERN, i).cast("int")

    ts = F.try_make_timestamp(part(1), part(2), part(3), part(4), part(5), part(6).cast("decimal(8,6)"), F.lit("UTC"))
    is_tick = (F.size(fields) == 2) & first.rlike(LOG_TIME_PATTERN) & second.rlike(LOG_RATE_PATTERN)
    parsed = lines.withColumn("ts", F.when(is_tick, ts)).withColumn(
        "rate", F.when(is_tick & ts.isNotNull(), second.cast("double"))
    )
    # A generator keeps later filters on ts / rate from re-running the regexes.
    return parsed.select(F.inline(F.array(F.struct(*parsed.columns))))


def tick_log_ingest(spark: SparkSession, root: str, rejects_out: str | None = None) -> DataFrame:
    """Tick log lines as timestamped rates, one row per tick line, repeats kept.

    Lines that are not ticks go to ``rejects_out`` with file and line number.
    """
    rejects_out = rejects_out or os.path.join(run_dir(spark, "tick_log_ingest"), "rejects")
    parsed = common.staged(parse_log_lines(tables.tick_log(spark, root)), "log_lines")
    sinks.write_rejects(parsed.where(F.col("rate").isNull()).select("log_file", "line_no", "line"), rejects_out)
    return parsed.where(F.col("rate").isNotNull()).select("log_file", "line_no", "ts", "rate")


def log_asset(log_file: Column) -> Column:
    """Asset code of a log file ``.../CODE-USD.tsv``: the text after the last '/' before '-USD.tsv'."""
    return F.upper(F.regexp_extract(log_file, r"([^/]*)-USD\.tsv\z", 1))


def merge_log_and_quote_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Set union of tick-log ticks and quote-record ticks, with where each came from."""
    logs = parse_log_lines(tables.tick_log(spark, root)).where(F.col("rate").isNotNull()).select(
        log_asset(F.col("log_file")).alias("asset"), "ts", "rate",
        F.lit(True).alias("from_log"), F.lit(False).alias("from_stream"),
    )
    stream = common.tick_records(spark, root).select(
        "asset", "ts", "rate", F.lit(False).alias("from_log"), F.lit(True).alias("from_stream")
    )
    return (
        logs.unionByName(stream)
        .groupBy("asset", "ts", "rate")
        .agg(F.bool_or("from_log").alias("from_log"), F.bool_or("from_stream").alias("from_stream"))
    )


def format_rate(rate: Column) -> Column:
    """Shortest decimal text of a double that reads back equal, never in exponent form.

    Spark prints doubles in their round-trip form but switches to exponent
    notation (``1.23456785E7``) outside [1e-3, 1e7); there the decimal point
    is moved by the exponent, which keeps every digit.  At least one digit
    follows the point.
    """
    text = rate.cast("string")
    sign = F.when(text.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    body = F.regexp_replace(text, "^-", "")
    digits = F.regexp_replace(F.substring_index(body, "E", 1), r"\.", "")
    exp = F.substring_index(body, "E", -1).cast("int")
    width = exp + 1
    int_part = F.when(exp < 0, F.lit("0")).otherwise(
        F.when(F.length(digits) <= width, F.rpad(digits, width, "0")).otherwise(F.substring(digits, 1, width))
    )
    frac = F.when(exp < 0, F.concat(F.repeat(F.lit("0"), -exp - 1), digits)).otherwise(
        F.when(F.length(digits) <= width, F.lit("")).otherwise(F.substr(digits, width + 1))
    )
    frac = F.regexp_replace(frac, "0+$", "")
    frac = F.when(frac == "", F.lit("0")).otherwise(frac)
    plain = F.concat(sign, int_part, F.lit("."), frac)
    return F.when(text.contains("E"), plain).otherwise(text)


def tick_lines(ticks: DataFrame) -> DataFrame:
    """Tick table rows with their log line: UTC 'yyyy-MM-dd HH:mm:ss', a tab, the rate."""
    line = F.concat(F.date_format("ts", "yyyy-MM-dd HH:mm:ss"), F.lit("\t"), format_rate(F.col("rate")))
    return ticks.select("asset", "ts", "rate", line.alias("line"))


def tick_log_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the tick table as tab-separated log lines, one folder per asset.

    Lines are appended as text files under ``<out>/asset=CODE`` with no
    header.  Returns the exported rows with their lines.
    """
    out = out or os.path.join(run_dir(spark, "tick_logs"), "logs")
    lines = common.staged(tick_lines(common.ticks(spark, root)), "tick_lines")
    sinks.write_tick_logs(lines, out)
    return lines


def archive_ticks(spark: SparkSession, archive: str) -> DataFrame:
    """Distinct USD ticks with calendar columns from a raw archive of JSON lines.

    The archive is a folder tree of text files, one payload per line (as
    ``stream_raw_archive`` writes them); it is read with a declared schema.
    Lines carry no record sequence number, so the ticks have none either.
    """
    lines = tables.spread(tables.archive_lines(spark, archive))
    rows = T.tick_records(lines, payload="value", keep=[])
    return T.with_calendar(rows.select("asset", "ts", "rate").distinct())


def raw_archive_rebuild(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Archive every record's payload as text, then rebuild the ticks from the text files alone.

    This is the recovery path when later layers are lost.  A line holds one payload as a
    JSON string, so line breaks inside payloads survive.  ``n_records`` counts the
    archived records that give a tick; a record read twice counts once.
    """
    path = os.path.join(out or run_dir(spark, "raw_archive"), "archive")
    t = F.col("arrived_at")
    folders = {"year": F.year(t), "month": F.month(t), "day": F.dayofmonth(t), "hour": F.hour(t)}
    records = tables.quote_records(spark, root)
    # Copies of a record arrive together, so one move brings copies to one task and each hour to few.
    dealt = tables.by_range(records.select("record_seq", "data", "arrived_at").withColumns(folders), records.count(), *folders, "record_seq")
    line = F.to_json(F.struct(F.col("data").cast("string").alias("payload"))).alias("line")
    lines = dealt.dropDuplicates([*folders, "record_seq"]).select(*folders, line)
    lines.write.mode("overwrite").options(**tables.GZIP_TEXT).partitionBy(*folders).text(path)
    payload = F.from_json("value", "payload string")["payload"].alias("payload")
    stored = spark.read.schema("value string").option("recursiveFileLookup", "true").text(path).select(payload)
    ticks = T.tick_records(stored, payload="payload", keep=[])
    return ticks.groupBy("asset", "ts", "rate").agg(F.count(F.lit(1)).alias("n_records"))


def poll_backfill(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Quotes that the stream missed but a poll captured, as records ready to be published.

    A payload is the poll's body on one line.  Line breaks in JSON can only stand between
    values, so blanks replace them and nothing else changes.  The payloads are written to
    ``<out>/stream`` for the live stream, and to ``<out>/archive`` in folders by the hour
    of the poll, as the raw archive has them.
    """
    out = out or run_dir(spark, "poll_backfill")
    polls = tables.poll_responses(spark, root)
    ok = tables.spread(polls, "poll_id").where(F.col("status") == 200)
    polled = T.distinct_ticks(T.tick_records(ok, "body", ["poll_id"]), seq="poll_id").withColumnRenamed("seq", "poll_id")
    missed = polled.join(common.tick_records(spark, root), ["asset", "ts"], "left_anti")
    line = F.trim(F.regexp_replace("body", "[\\r\\n]+", " "))
    lines = common.staged(
        missed.join(polls, "poll_id").select("asset", "ts", "rate", "poll_id", "requested_at", line.alias("line")), "missed_quotes"
    )
    lines.select("line").write.mode("overwrite").text(os.path.join(out, "stream"))
    t = F.col("requested_at")
    folders = {"year": F.year(t), "month": F.month(t), "day": F.dayofmonth(t), "hour": F.hour(t)}
    filed = lines.withColumns(folders).repartitionByRange(*folders, "poll_id").select(*folders, "line")
    filed.write.mode("overwrite").partitionBy(*folders).text(os.path.join(out, "archive"))
    payload = F.encode(F.concat("line", F.lit("\n")), "UTF-8").alias("payload")
    return lines.select("asset", "ts", "rate", "poll_id", payload)


QUOTE_TABLES = ("quotes", "rates", "currencies", "notices")


def relational_quote_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Restructure the raw quotes into normalised tables, and count their rows.

    * ``quotes``: ``quote_id, asset, ts, source, notice_id``
    * ``rates``: ``quote_id, currency, rate``
    * ``currencies``: ``currency, symbol, description``, as the newest record has them
    * ``notices``: ``notice_id, disclaimer``

    Ids are SHA-256 digests of what they name, so repeated records add nothing and a rerun
    gives the same ids.  They are made once per record, before its currencies become rows.
    """
    out = out or run_dir(spark, "relational_quotes")
    quotes = T.dated_quotes(common.records(spark, root)).withColumns({
        "source": json_string(F.col("_v"), "$.source"), "disclaimer": json_string(F.col("_v"), "$.disclaimer"),
    })
    quotes = quotes.withColumn("notice_id", F.sha2("disclaimer", 256))
    named = F.to_json(F.struct("asset", F.unix_micros("ts").alias("ts"), "source", "notice_id"))
    entries = T.by_currency(quotes.withColumn("quote_id", F.sha2(named, 256))).withColumns({
        "symbol": json_string(F.col("_c"), "$.symbol"), "description": json_string(F.col("_c"), "$.description"),
    })
    rows = common.staged(entries.drop("_v", "_c"), "quote_entries")
    # Texts are only grouped by, never aggregated: that would sort every row first.
    names = rows.groupBy("currency", "symbol", "description").agg(F.max("record_seq").alias("record_seq"))
    newest = F.max_by(F.struct("symbol", "description"), "record_seq").alias("_c")
    made = {
        "quotes": rows.select("quote_id", "asset", "ts", "source", "notice_id").distinct(),
        "rates": rows.select("quote_id", "currency", "rate").distinct(),
        "currencies": names.groupBy("currency").agg(newest).select("currency", "_c.symbol", "_c.description"),
        "notices": rows.where("notice_id IS NOT NULL").select("notice_id", "disclaimer").distinct(),
    }
    counts = []
    for name in QUOTE_TABLES:
        path = os.path.join(out, name)
        made[name].write.mode("overwrite").parquet(path)
        counts.append(spark.read.parquet(path).agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("n_rows")))
    return reduce(DataFrame.unionByName, counts)


def read_tick_logs(spark: SparkSession, path: str) -> DataFrame:
    """Read exported tick logs (``<path>/asset=CODE/*.txt``) back into ``asset, ts, rate``."""
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    parsed = parse_log_lines(lines)
    return parsed.where(F.col("rate").isNotNull()).select("asset", "ts", "rate")
