"""Decoding quote payloads, parsing feed times and tick log lines."""

import datetime as dt

from pyspark.sql import functions as F

from tickflow.functions.quotes import parse_quote_time, payload_text
from tickflow.operators import ticks as T
from tickflow.plans import common, ingest

UTC = dt.timezone.utc


def parse(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    return [r[0] for r in df.select(parse_quote_time(F.col("t"))).collect()]


def as_utc(v):
    return v.astimezone(UTC) if v is not None and v.tzinfo else (v.replace(tzinfo=UTC) if v else None)


def test_time_format_laws(spark):
    base = dt.datetime(2025, 2, 4, 0, 40, tzinfo=UTC)
    got = parse(spark, [
        "Feb 4, 2025 00:40:00 UTC", "Feb 04, 2025 00:40:00 UTC", "feb 4, 2025 00:40:00 UTC",
        "FEB 4, 2025 00:40:00 GMT",
    ])
    assert [as_utc(v) for v in got] == [base] * 4


def test_time_format_rejects(spark):
    got = parse(spark, [
        "Feb 30, 2025 00:40:00 UTC", "February 4, 2025 00:40:00 UTC", "Feb 4, 2025 0:40:00 UTC",
        "Feb 4, 2025 00:40:00 UTC (delayed)", "Feb 4, 2025 00:40:00 PST", "2025-02-04T00:40:00Z",
        "", "N/A", "Feb 4, 2025 24:00:00 UTC", "Feb 4, 2025 00:40:60 UTC", "Feb 4, 2025 00:40:00 utc",
        "Feb 4, 2025 00:40:00 UTC\n", None,
    ])
    assert got == [None] * len(got)


def test_decode_outcomes(spark):
    # Payloads made up for the test, covering each reject reason.
    payloads = [
        b'{"time":{"updated":"Jan 4, 2024 00:58:00 UTC"},"asset":" qzr\\t","bpi":{"USD":{"rate_float":10}}}\n',
        b"{bad\n",
        b'{"time":{"updated":"junk"},"asset":"A","bpi":{"USD":{"rate_float":1}}}\n',
        b'{"time":{"updated":"Jan 4, 2024 00:59:00 UTC"},"asset":"A","bpi":{"EUR":{"rate_float":9.5}}}\n',
        b'{"time":{"updated":"Jan 4, 2024 00:59:00 UTC"},"asset":"A","bpi":{"USD":{"rate_float":"9.5"}}}\n',
        b'{"time":{"updated":"Jan 4, 2024 00:59:00 UTC"},"asset":5,"bpi":{"USD":{"rate_float":9.5}}}\n',
        b'{"time":{"updated":"Jan 4, 2024 00:59:00 UTC"},"asset":"  ","bpi":{"USD":{"rate_float":9.5}}}\n',
        b"null\n", b"[]\n", b"{}\n",
    ]
    df = spark.createDataFrame([(i, dt.datetime(2024, 1, 5), p) for i, p in enumerate(payloads)],
                               "record_seq bigint, arrived_at timestamp, data binary")
    rows = {r.record_seq: r for r in T.decode_records(df).collect()}
    assert rows[0].reason is None and rows[0].asset == "QZR" and rows[0].usd_rate == 10.0
    assert [rows[i].reason for i in range(1, 10)] == [
        "not_json", "bad_time", "no_rate", "no_rate", "no_asset", "no_asset", "not_json", "not_json", "no_asset",
    ]
    assert rows[9].is_object and not rows[8].is_object
    currencies = {(r.record_seq, r.currency, r.rate) for r in T.currency_tick_records(df).collect()}
    assert currencies == {(0, "USD", 10.0), (3, "EUR", 9.5)}


def test_payload_text_drops_one_newline(spark):
    # Payloads made up for the test; the last ones are deliberately broken UTF-8.
    payloads = [b"{}\n", b"{}\n\n", b"\n", b"", "\u20ac\n".encode(), b"a\xff\n", b"a\xe2\n", None]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "i int, data binary")
    got = [r[0] for r in df.orderBy("i").select(payload_text(F.col("data"))).collect()]
    assert got == ["{}", "{}\n", "", "", "\u20ac", "a\ufffd", "a\ufffd", None]


def test_records_are_parsed_once(spark, data_root):
    plan = T.tick_records(common.records(spark, f"{data_root}/sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("parseJson") == 1


def test_tick_log_lines(spark):
    # Log lines made up for the test, including a header, blanks, notes and broken lines.
    lines = [
        "2025-03-10 00:01:00\t1017.185", "2025-03-10 00:02:00\t2.0000\r", "timestamp\trate", "",
        "error: timeout", "2025-03-10 00:03:00\t1.5\textra", "2025-03-10 00:0", "2025-02-30 00:00:00\t1.0",
        "2025-03-10 0:04:00\t1.0", "2025-03-10 00:05:00\t-3", "2025-03-10 00:06:00\t1e5", "2025-03-10 00:07:00\t1.",
    ]
    df = spark.createDataFrame([("ticklogs/p1/QZR-USD.tsv", i + 1, l) for i, l in enumerate(lines)],
                               "log_file string, line_no bigint, line string")
    got = {r.line_no: r.rate for r in ingest.parse_log_lines(df).where("rate is not null").collect()}
    assert got == {1: 1017.185, 2: 2.0, 10: -3.0}


def test_rate_text_round_trips(spark):
    values = [1017.185, 2.0, 0.833903, 12345678.5, 0.0001234, 1e22, 3.0e-7, 100.0]
    df = spark.createDataFrame([(v,) for v in values], "rate double")
    texts = [r[0] for r in df.select(ingest.format_rate(F.col("rate"))).collect()]
    assert texts[:3] == ["1017.185", "2.0", "0.833903"]
    for v, t in zip(values, texts):
        assert "E" not in t and "." in t and float(t) == v
    assert texts[3] == "12345678.5"
