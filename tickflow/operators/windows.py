"""Ordered per-asset computations that stay parallel when one asset is huge.

A plain ``Window.partitionBy("asset")`` puts every tick of an asset in one
task.  When one asset holds a large share of all rows that task becomes the
whole job, so the operators here split each asset's sequence into blocks:

* ``with_position`` numbers the rows of each key 0, 1, 2, ... in order.  It
  counts rows per key and coarse chunk (a day of ticks by default), turns the
  counts into chunk offsets on that small table, and numbers rows within each
  chunk.  No task ever sorts a whole asset.
* ``row_blocks`` copies each row into the fixed-size row blocks whose frames
  need it (``preceding`` rows back, ``following`` rows ahead).  A window or a
  grouped pandas function then runs per ``(key, block)`` and keeps the rows
  that live in that block.  Only ``(preceding + following) / block_rows`` of
  the rows are copied.
* ``rolling_time`` does the same for frames measured in elapsed time, and the as-of
  joins scan such time blocks one by one.  ``cut_by_rows`` makes the time blocks: a block with
  too many rows is cut at times that share them out, so a very busy hour spreads over tasks.

With one block per key the results equal the plain window; tests check that
small blocks agree with it too.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir

POS = "_pos"
BLOCK = "_blk"
COUNT = "_n_rows"

DEFAULT_BLOCK_ROWS = 250_000
DAY_MICROS = 86_400 * 1_000_000


def _micros(ts: str) -> Column:
    return F.unix_micros(F.col(ts))


def cut_by_rows(rows: DataFrame, keys: list[str], time: Column, length: int, block_rows: int, name: str = "_b") -> DataFrame:
    """Add a number that rises with ``time`` and is shared by at most about ``block_rows`` rows of a key.

    Blocks cover ``length`` units of time.  Those with more rows are cut where the time reaches
    each sixty-fourth of their rows, again and again until they fit.  Rows of one time stay
    together.  ``rows`` is read several times, so it should be stored.
    """
    shares = [i / 64 for i in range(1, 64)]
    rows = rows.withColumn(name, F.floor(time / length))
    while True:
        sizes = rows.groupBy(*keys, name).agg(F.count(F.lit(1)).alias("_n"), F.min(time).alias("_lo"), F.max(time).alias("_hi"))
        full = sizes.where((F.col("_n") > block_rows) & (F.col("_lo") < F.col("_hi"))).select(*keys, name).checkpoint()
        if full.isEmpty():
            return rows
        times = F.array_union(F.array(F.min(time)), F.percentile_approx(time, shares, 10_000))
        cuts = rows.join(full, [*keys, name]).groupBy(*keys, name).agg(times.alias("_cuts"))
        cut = F.when(F.col("_cuts").isNotNull(), F.size(F.filter("_cuts", lambda cut: cut < time))).otherwise(0)
        rows = rows.join(cuts, [*keys, name], "left").withColumn(name, F.col(name) * 128 + cut).drop("_cuts")


def with_position(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    chunk: Column | None = None,
    with_count: bool = False,
    materialize: bool = True,
    chunk_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Add ``_pos``: the 0-based position of each row within its key, in ``order``.

    ``chunk`` must not decrease along ``order`` (default: the UTC day of the
    first order column, cut further where it has more than ``chunk_rows`` rows).  With ``with_count`` the key's row count is added as
    ``_n_rows``.  The input is read twice (counts and rows), so by default it
    is first checkpointed to the shared checkpoint folder: upstream work such
    as decoding runs once, and the lineage is cut for recovery.
    """
    ensure_checkpoint_dir(df.sparkSession)
    if materialize:
        df = df.checkpoint()
    if chunk is None:
        d = cut_by_rows(df, keys, _micros(order[0]), DAY_MICROS, chunk_rows, "_chunk")
    else:
        d = df.withColumn("_chunk", chunk)
    counts = d.groupBy(*keys, "_chunk").agg(F.count(F.lit(1)).alias("_cn"))
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_cn").over(before), F.lit(0)))
    if with_count:
        offsets = offsets.withColumn(COUNT, F.sum("_cn").over(Window.partitionBy(*keys)))
    offsets = offsets.drop("_cn")
    within = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    out = d.join(offsets, [*keys, "_chunk"]).withColumn(
        POS, F.col("_off") + F.row_number().over(within) - 1
    )
    return out.drop("_off", "_chunk")


def count_before(df: DataFrame, keys: list[str], order: list[str], hit: Column, name: str, chunk_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Add ``name``: how many earlier rows of the key, in ``order``, satisfy ``hit``.

    Rows between two hits share the number, and so does the hit that ends them.  As in
    ``with_position``, hits are counted per chunk of time first, so no task sorts a whole key.
    """
    ensure_checkpoint_dir(df.sparkSession)
    rows = cut_by_rows(df.checkpoint(), keys, _micros(order[0]), DAY_MICROS, chunk_rows, "_chunk")
    chunks = rows.groupBy(*keys, "_chunk").agg(F.count_if(hit).alias("_hits"))
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = chunks.select(*keys, "_chunk", F.coalesce(F.sum("_hits").over(earlier), F.lit(0)).alias("_off"))
    within = Window.partitionBy(*keys, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = F.col("_off") + F.count_if(hit).over(within) - hit.cast("int")
    return rows.join(offsets, [*keys, "_chunk"]).withColumn(name, before).drop("_off", "_chunk")


def row_blocks(positioned: DataFrame, preceding: int, following: int, block_rows: int) -> DataFrame:
    """Copy each positioned row into every block whose frames reach it.

    Block ``b`` holds its own rows ``[b*B, (b+1)*B)`` plus ``preceding`` rows
    before and ``following`` rows after.  ``_home`` marks a row's own block.
    """
    p = F.col(POS)
    lo = F.floor((p - following) / block_rows)
    hi = F.floor((p + preceding) / block_rows)
    return positioned.withColumn(BLOCK, F.explode(F.sequence(lo, hi))).withColumn(
        "_home", F.floor(p / block_rows) == F.col(BLOCK)
    )


def rolling_rows(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    preceding: int,
    following: int,
    columns: Callable[[Window], dict[str, Column]],
    block_rows: int = DEFAULT_BLOCK_ROWS,
    chunk: Column | None = None,
    keep_position: bool = False,
) -> DataFrame:
    """Row-frame window columns computed block by block.

    ``columns(w)`` returns the new columns given the ordered window ``w``
    (partitioned by key and block, ordered by position); frames must stay
    within ``preceding`` rows back and ``following`` rows ahead.
    """
    positioned = with_position(df, keys, order, chunk)
    blocked = row_blocks(positioned, preceding, following, block_rows)
    w = Window.partitionBy(*keys, BLOCK).orderBy(POS)
    out = blocked.withColumns(columns(w)).where(F.col("_home")).drop(BLOCK, "_home")
    return out if keep_position else out.drop(POS)


def rolling_time(
    df: DataFrame,
    keys: list[str],
    ts: str,
    reach_micros: int,
    columns: Callable[[Window], dict[str, Column]],
    block_micros: int = DAY_MICROS,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Window columns over ``(ts - reach, ts]`` computed per time block.

    ``columns(w)`` gets ``w`` ordered by ``_t`` (the time in microseconds)
    with the range frame already set.  Each row is copied into the later blocks whose frames
    reach back to it, so a task holds a block and the frame before its first row.
    """
    ensure_checkpoint_dir(df.sparkSession)
    rows = cut_by_rows(df.withColumn("_t", _micros(ts)).checkpoint(), keys, F.col("_t"), block_micros, block_rows)
    starts = rows.groupBy(*keys, "_b").agg(F.min("_t").alias("_lo"))
    following = Window.partitionBy(*keys).orderBy("_lo").rangeBetween(1, block_micros + reach_micros)
    later = starts.withColumn("_later", F.collect_list(F.struct("_lo", "_b")).over(following)).drop("_lo")
    reached = F.filter("_later", lambda block: block["_lo"] < F.col("_t") + reach_micros)
    copies = F.concat(F.array("_b"), F.transform(reached, lambda block: block["_b"]))
    blocked = rows.join(later, [*keys, "_b"]).withColumn(BLOCK, F.explode(copies))
    w = Window.partitionBy(*keys, BLOCK).orderBy("_t").rangeBetween(-(reach_micros - 1), 0)
    return blocked.withColumns(columns(w)).where(F.col(BLOCK) == F.col("_b")).drop(BLOCK, "_b", "_later", "_t")


def newest_rows(df: DataFrame, k: int, keys: list[str], order: list[str], rank: str | None = None) -> DataFrame:
    """The ``k`` newest rows of each key (largest ``order`` first).

    Planned as a partial top-k in each map task before the shuffle, so a hot
    key sends at most ``k`` rows per task.  ``rank`` names an optional column
    holding 1 for the newest row.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    out = df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k)
    return out.withColumnRenamed("_rn", rank) if rank else out.drop("_rn")


def next_at_or_after(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    left_time: str,
    right_time: str,
    value: str,
    bucket_micros: int = 3_600 * 1_000_000,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """As-of join: for each left row, the earliest right row at or after ``left_time``.

    Among right rows at that time the smallest ``value`` wins.  Adds
    ``match_time`` and ``match_value`` (null when no right row follows).
    Left rows are matched inside their time block by a forward scan over the
    merged, time-ordered rows; rows with no match there take the first right
    row of the next block that has one, found on a table of one row per block.
    Work per task is bounded by a block, never by a whole key.  The merged and the scanned
    rows are read twice, so they are stored once in the shared checkpoint folder.
    """
    match = "struct<t: bigint, v: double>"
    lefts = left.select(*keys, _micros(left_time).alias("_t"), F.lit(1).alias("_kind"), F.struct(*left.columns).alias("_left"))
    found = F.struct(_micros(right_time).alias("t"), F.col(value).cast("double").alias("v"))
    rights = right.select(*keys, _micros(right_time).alias("_t"), F.lit(0).alias("_kind"), found.alias("_match"))
    ensure_checkpoint_dir(left.sparkSession)
    merged = lefts.unionByName(rights, allowMissingColumns=True).checkpoint()
    merged = cut_by_rows(merged, keys, F.col("_t"), bucket_micros, block_rows)
    # Newest first; at equal times right rows precede left ones, and the
    # smallest value is seen last, so a running last() picks it.
    w = (
        Window.partitionBy(*keys, "_b")
        .orderBy(F.col("_t").desc(), F.col("_kind"), F.col("_match.v").desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    scanned = merged.withColumn("_found", F.last("_match", ignorenulls=True).over(w))
    lefts = scanned.where(F.col("_kind") == 1).select(*keys, "_b", "_left", "_found").checkpoint()

    # First right row of each later block that has one, for left rows unmatched in theirs.
    first = merged.where(F.col("_kind") == 0).groupBy(*keys, "_b").agg(F.min("_match").alias("_match"))
    pending = lefts.where(F.col("_found").isNull()).select(*keys, "_b").distinct()
    blocks = pending.select(*keys, "_b", F.lit(0).alias("_kind"), F.lit(None).cast(match).alias("_match")).unionByName(
        first.select(*keys, "_b", F.lit(1).alias("_kind"), "_match")
    )
    wb = (
        Window.partitionBy(*keys)
        .orderBy(F.col("_b").desc(), F.col("_kind"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry = (
        blocks.withColumn("_next", F.last("_match", ignorenulls=True).over(wb))
        .where(F.col("_kind") == 0)
        .select(*keys, "_b", "_next")
    )
    joined = lefts.join(carry, [*keys, "_b"], "left")
    found = F.coalesce(F.col("_found"), F.col("_next"))
    return joined.select(
        "_left.*",
        F.timestamp_micros(found["t"]).alias("match_time"),
        found["v"].alias("match_value"),
    )


def totals_until(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    left_time: str,
    right_time: str,
    value: str,
    bucket_micros: int = 3_600 * 1_000_000,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """For each left row, how many right rows came at or before its time, and their largest ``value``.

    Adds ``total`` and ``newest``.  Rows are scanned within time blocks; what came in
    earlier blocks is added from a table of one row per block.  Work per task is
    bounded by a block, never by a whole key.
    """
    at = F.struct(*left.columns)
    lefts = left.select(*keys, F.unix_micros(left_time).alias("_t"), F.lit(1).alias("_kind"), at.alias("_left"))
    rights = right.select(*keys, F.unix_micros(right_time).alias("_t"), F.lit(0).alias("_kind"), F.col(value).alias("_value"))
    ensure_checkpoint_dir(left.sparkSession)
    merged = lefts.unionByName(rights, allowMissingColumns=True).checkpoint()
    merged = cut_by_rows(merged, keys, F.col("_t"), bucket_micros, block_rows)

    earlier = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    buckets = merged.groupBy(*keys, "_b").agg(F.count_if(F.col("_kind") == 0).alias("_rows"), F.max("_value").alias("_top"))
    before = buckets.select(
        *keys, "_b", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"), F.max("_top").over(earlier).alias("_top")
    )
    # At equal times right rows come first, so they count.
    within = Window.partitionBy(*keys, "_b").orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    scanned = merged.withColumns({"_n": F.count_if(F.col("_kind") == 0).over(within), "_newest": F.max("_value").over(within)})
    return scanned.where(F.col("_kind") == 1).join(before, [*keys, "_b"]).select(
        "_left.*", (F.col("_n") + F.col("_before")).alias("total"), F.greatest("_newest", "_top").alias("newest")
    )
