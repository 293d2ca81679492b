"""From raw quote records to ticks.

``decode_records`` adds the decoded fields to every record; the other
operators build on it.  A *tick* is a distinct ``(asset, ts, rate)``; its
``seq`` is the smallest record sequence number that gave it.  Within an asset
ticks are ordered by ``ts`` then ``rate``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import quotes as Q

def decode_records(records: DataFrame, payload: str = "data", keep: list[str] | None = None) -> DataFrame:
    """Decode the quote payload of each record.

    ``payload`` names a binary or string column of JSON text; ``keep`` lists
    the record columns to carry along (default ``record_seq, arrived_at``).
    Added columns: ``payload`` text without its trailing newline,
    ``is_object``, ``time_text``, ``asset_text``, ``usd_rate`` (raw fields,
    null when absent or of the wrong JSON type), ``asset`` (cleaned), ``ts``
    (parsed UTC time), ``reason`` (why no USD tick comes from it, null when
    one does) and ``_v``, the parsed payload.

    The result passes through a generator so later filters on the decoded
    columns are not pushed into the decoding expressions; otherwise Catalyst
    would inline the JSON parse and time regexes into each filter and
    evaluate them several times per record.
    """
    keep = keep if keep is not None else ["record_seq", "arrived_at"]
    base = records.select(*keep, Q.payload_text(F.col(payload)).alias("payload"))
    # In a column of its own the text is parsed once, however often the value is read.
    parsed = base.withColumn("_json", Q.marked_json(F.col("payload")))
    out = parsed.withColumn("_v", Q.marked_value(F.col("_json"), F.col("payload"))).select(
        *keep,
        "payload",
        "_v",
        Q.is_json_object(F.col("payload"), F.col("_v")).alias("is_object"),
        Q.json_string(F.col("_v"), "$.time.updated").alias("time_text"),
        Q.json_string(F.col("_v"), "$.asset").alias("asset_text"),
        Q.json_number(F.col("_v"), "$.bpi.USD.rate_float").alias("usd_rate"),
    )
    out = out.withColumn("asset", Q.clean_asset(F.col("asset_text"))).withColumn(
        "ts", Q.parse_quote_time(F.col("time_text"))
    )
    out = out.withColumn(
        "reason", Q.reject_reason(F.col("is_object"), F.col("asset"), F.col("ts"), F.col("usd_rate"))
    )
    return out.select(F.inline(F.array(F.struct(*out.columns))))


def tick_records(records: DataFrame, payload: str = "data", keep: list[str] | None = None) -> DataFrame:
    """Every record that gives a USD tick, repeats kept: ``asset, ts, rate`` plus ``keep``."""
    keep = keep if keep is not None else ["record_seq"]
    decoded = decode_records(records, payload, keep)
    return decoded.where(F.col("reason").isNull()).select(
        "asset", "ts", F.col("usd_rate").alias("rate"), *keep
    )


def rejected_records(records: DataFrame, payload: str = "data", keep: list[str] | None = None) -> DataFrame:
    """Every record that gives no USD tick, with its reason and payload text."""
    keep = keep if keep is not None else ["record_seq", "arrived_at"]
    decoded = decode_records(records, payload, keep)
    return decoded.where(F.col("reason").isNotNull()).select(*keep, "reason", "payload")


def distinct_ticks(rows: DataFrame, keys: list[str] | None = None, seq: str = "record_seq") -> DataFrame:
    """One row per distinct ``(*keys, ts, rate)`` with the smallest ``seq`` as ``seq``.

    The aggregation is partial on the map side, so repeated deliveries
    collapse before the shuffle.
    """
    keys = keys if keys is not None else ["asset"]
    return rows.groupBy(*keys, "ts", "rate").agg(F.min(seq).alias("seq"))


def with_calendar(ticks: DataFrame, ts: str = "ts") -> DataFrame:
    """Add UTC ``date``, ``month``, ``day`` (of month) and ``hour`` columns."""
    t = F.col(ts)
    return ticks.withColumns(
        {"date": F.to_date(t), "month": F.month(t), "day": F.dayofmonth(t), "hour": F.hour(t)}
    )


def usd_ticks(records: DataFrame) -> DataFrame:
    """The deduplicated USD tick table: ``asset, ts, rate, seq``."""
    return distinct_ticks(tick_records(records))


def dated_quotes(records: DataFrame, payload: str = "data") -> DataFrame:
    """The records that give a tick in any currency they have a rate for: ``record_seq, asset, ts, _v``.

    Object, asset and time are valid; USD may be missing.  Repeats are kept.  ``_v`` holds the whole payload.
    """
    decoded = decode_records(records, payload, ["record_seq"])
    valid = decoded.where(
        F.col("is_object") & F.col("asset").isNotNull() & F.col("ts").isNotNull()
    )
    return valid.select("record_seq", "asset", "ts", "_v")


def by_currency(quotes: DataFrame) -> DataFrame:
    """One row per quote and currency whose ``rate_float`` is a JSON number; ``_c`` holds the currency's part of ``_v``."""
    bpi = F.try_variant_get(F.col("_v"), "$.bpi", "map<string, variant>")
    exploded = quotes.select("*", F.explode(bpi).alias("currency", "_c"))
    rate = Q.json_number(F.col("_c"), "$.rate_float")
    return exploded.withColumn("rate", rate).where(F.col("rate").isNotNull())


def currency_entries(records: DataFrame, payload: str = "data") -> DataFrame:
    """One row per record and quote currency with a rate, repeats kept: ``dated_quotes`` taken ``by_currency``."""
    return by_currency(dated_quotes(records, payload))


def currency_tick_records(records: DataFrame, payload: str = "data") -> DataFrame:
    """Every record's tick in each quote currency: ``asset, currency, ts, rate, record_seq``."""
    return currency_entries(records, payload).select("asset", "currency", "ts", "rate", "record_seq")
