"""Published views are complete and readable."""

import os

from pyspark.sql import functions as F

from tickflow.operators import ticks as T
from tickflow.plans import batch, common
from tickflow.sources import sinks

from .helpers import assert_rows_match, spark_rows


def test_published_views_match_their_queries(spark, data_root, scratch_dir):
    root = os.path.join(data_root, "sf0.001")
    out = os.path.join(scratch_dir, "views")
    manifest = {(r.view, r.asset): r.n_rows for r in batch.publish_batch_views(spark, root, out).collect()}
    daily = sinks.read_view(spark, out, "daily")
    assert_rows_match(spark_rows(daily), spark_rows(batch.daily_stats(spark, root)))
    last_day = sinks.read_view(spark, out, "last_day")
    assert_rows_match(spark_rows(last_day), spark_rows(batch.last_day_view(spark, root)))
    assets = {r.asset for r in daily.select("asset").distinct().collect()}
    for view in ["daily", "hourly", "last_week", "last_day"]:
        assert {a for v, a in manifest if v == view} == assets
    assert batch.read_published_view(spark, root, "hourly", views_root=out).count() == sum(
        n for (v, _), n in manifest.items() if v == "hourly"
    )


def test_normalizer_rejects_hold_every_record_without_a_tick(spark, data_root, scratch_dir):
    root = os.path.join(data_root, "odd")
    out = os.path.join(scratch_dir, "norm")
    ticks = spark_rows(batch.normalize_quote_lake(spark, root, out))
    rejects = spark.read.parquet(os.path.join(out, "rejects"))
    decoded = T.decode_records(common.records(spark, root))
    assert rejects.count() == decoded.where("reason is not null").count()
    assert rejects.where("payload is null or reason is null").count() == 0
    assert len(ticks) == common.ticks(spark, root).count()
    again = batch.normalize_quote_lake(spark, root, out)
    assert_rows_match(spark_rows(again), ticks)


def test_failed_publish_leaves_previous_run_visible(spark, data_root, scratch_dir):
    root = os.path.join(data_root, "sf0.001")
    out = os.path.join(scratch_dir, "views-fail")
    batch.publish_batch_views(spark, root, out)
    first = sinks.latest_run(spark, out)

    @F.udf("double")
    def explode(x):
        raise RuntimeError("made-up failure for the test")

    good = batch.daily_stats(spark, root)
    broken = good.withColumn("mean_rate", explode(F.col("mean_rate")))
    try:
        sinks.publish_views(spark, {"daily": good, "hourly": broken}, out)
    except Exception:
        pass
    assert sinks.latest_run(spark, out) == first
    assert_rows_match(spark_rows(sinks.read_view(spark, out, "daily")), spark_rows(good))
