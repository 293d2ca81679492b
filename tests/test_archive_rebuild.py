"""Ticks rebuilt from the text archive equal those of the batch normaliser."""

import datetime as dt
import os

import pytest

from tickflow.functions.quotes import parse_json
from tickflow.operators import ticks as T
from tickflow.plans import common, ingest
from tickflow.schemas import QUOTE_RECORDS

from .helpers import assert_rows_match, spark_rows


def test_rebuilt_ticks_match_the_batch(spark, data_root, scratch_dir):
    root = os.path.join(data_root, "sf0.001")
    for _ in range(2):
        got = ingest.raw_archive_rebuild(spark, root, out=scratch_dir)
        once = common.records(spark, root).dropDuplicates(["record_seq"])
        want = T.tick_records(once).groupBy("asset", "ts", "rate").count()
        assert_rows_match(spark_rows(got), spark_rows(want))


def test_line_breaks_and_trailing_text(spark, scratch_dir):
    """Payloads made up for the test: only whole single objects give ticks."""
    good = '{"time":{"updated":"Mar 4, 2025 00:58:00 UTC"},\n"asset":"AB","bpi":{"USD":{"rate_float":1.5}}}'
    texts = [good, good + "\n", good.replace('"AB"', '"A\nB"'), good + " xyz", good + good, good + "]", good + ",1", ""]
    at = dt.datetime(2025, 3, 4, 1, tzinfo=dt.timezone.utc)
    rows = [(i, "AB", at, "raw/x", t.encode()) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, QUOTE_RECORDS).write.parquet(os.path.join(scratch_dir, "quote_records.parquet"))
    got = ingest.raw_archive_rebuild(spark, scratch_dir).collect()
    assert [(r["asset"], r["rate"], r["n_records"]) for r in got] == [("AB", 1.5, 2)]


@pytest.mark.parametrize("text", ["{} {}", "{}]", "{},{}", "1 2", "", "{", "nul"])
def test_more_or_less_than_one_json_value_is_none(spark, text):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.where(parse_json(df["t"]).isNotNull()).isEmpty()
