"""Rejects texts whose statistics are far from those of their language and source.

Each language and source has a robust centre and spread: the minimum covariance
determinant estimate, which only the most central half of its texts shape.  Texts that
fail the base rules have no part in it.  It starts from medians and is refined by
concentration steps until it stops changing.  Each step is an aggregation over all rows,
so a source with a third of the corpus needs no task of its own.  A text is rejected if
its Mahalanobis distance exceeds the cutoff.

Defined results: a null text has no words and fails the base rules.  Null languages and
sources are groups of their own.  Sources with few texts that pass the base rules share one
group per language.  Where no text of a group passes them, the distance is null.  Repeated rows count each time.  Extra columns are ignored.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tickflow.llm.common import broadcast_if_small, read_documents, saved, whole_text

WINDOW = 5
SYMBOLS = b"#*$%&|<>"
# White space, and the second and later bytes of a code point.
_NOT_COUNTED = b" \t\n\r\x0b\x0c" + bytes(range(0x80, 0xC0))
FEATURES = 4
# The least standard deviation of each feature, so that uniform groups tolerate small differences.
LEAST_SPREAD = (0.05, 0.04, 0.06, 0.1)
# Chi-squared with four degrees of freedom: its median, and the point that one text in 100,000 exceeds.
MEDIAN, CUTOFF = 3.357, 28.47


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a five-word window that occurs more than once."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    mixed = np.zeros(n, np.uint64)
    for i in range(WINDOW):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + n]
    order = np.argsort(mixed)
    same = np.flatnonzero(mixed[order][1:] == mixed[order][:-1])
    if not len(same):
        return 0
    likely = np.union1d(order[same], order[same + 1]).tolist()
    windows = [tuple(words[i : i + WINDOW]) for i in likely]
    times = Counter(windows)
    covered = np.zeros(len(words), bool)
    for at, window in zip(likely, windows):
        if times[window] > 1:
            covered[at : at + WINDOW] = True
    return int(covered.sum())


def statistics(text: bytes) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a whole text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, _NOT_COUNTED)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def measure(docs: DataFrame, id_column: str, text_column: str, lang_column: str, source_column: str) -> DataFrame:
    """One small row per document with its statistics."""
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    @pandas_udf(", ".join(f"{n} long" for n in names))
    def compute(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([statistics(t) for t in texts], columns=names, dtype="int64")

    rows = docs.select(
        F.col(id_column).alias("doc_id"),
        F.col(lang_column).alias("lang"),
        F.col(source_column).alias("source"),
        compute(whole_text(text_column).cast("binary")).alias("stats"),
    )
    return saved(rows.select("doc_id", "lang", "source", "stats.*"))


def features(prior_words: int = 50) -> Column:
    """Transformed statistics; the prior keeps short texts from looking extreme."""
    words, chars = F.col("n_words") + prior_words, F.col("word_chars") + 5.0 * prior_words
    return F.array(
        F.log(chars / words),
        F.sqrt(F.col("n_symbols") / chars),
        F.sqrt(F.col("n_dup_lines") / words),
        F.sqrt(F.col("n_repeat_words") / words),
    )


def distance(x: str = "x", centre: str = "centre", inverse: str = "inverse") -> Column:
    """The squared Mahalanobis distance."""
    gaps = [F.col(x)[i] - F.col(centre)[i] for i in range(FEATURES)]
    terms = [gaps[i] * gaps[j] * F.col(inverse)[i * FEATURES + j] for i in range(FEATURES) for j in range(FEATURES)]
    return sum(terms[1:], terms[0])


def shape_of(moments: Column) -> Column:
    """``inverse`` and ``log_size`` (log determinant) of covariance matrices with the least spread added."""

    @pandas_udf("inverse array<double>, log_size double")
    def invert(flat: pd.Series) -> pd.DataFrame:
        matrices = np.array(flat.tolist(), float).reshape(-1, FEATURES, FEATURES) + np.diag(np.square(LEAST_SPREAD))
        inverses = np.linalg.inv(matrices).reshape(-1, FEATURES**2)
        return pd.DataFrame({"inverse": list(inverses), "log_size": np.linalg.slogdet(matrices)[1]})

    return invert(moments)


def fit(rows: DataFrame, central: float = 0.5, least_change: float = 0.01) -> DataFrame:
    """Centre, inverse covariance and scale of each ``model`` group of feature vectors ``x``.

    A group is refined for as long as a step shrinks its log determinant by ``least_change``.
    """
    x = [F.col("x")[i] for i in range(FEATURES)]
    medians = saved(rows.groupBy("model").agg(F.array(*[F.percentile_approx(v, 0.5, 1000) for v in x]).alias("centre")))
    groups = medians.count()
    # Median deviations, unlike quartiles, hold with up to half of the texts far off.
    spread = [F.pow(1.4826 * F.percentile_approx(F.abs(v - F.col("centre")[i]), 0.5, 1000), 2) for i, v in enumerate(x)]
    start = F.array(*[spread[i] if i == j else F.lit(0.0) for i in range(FEATURES) for j in range(FEATURES)])
    started = rows.join(broadcast_if_small(medians, groups), "model").groupBy("model", "centre").agg(start.alias("moments"))
    models = started.select("model", "centre", shape_of(F.col("moments"))["inverse"].alias("inverse"))
    models = saved(models.withColumns({"log_size": F.lit(float("inf")), "moving": F.lit(True)}))
    means = F.array(*[F.avg(v) for v in x])
    moments = F.array(*[F.covar_pop(v, w) for v in x for w in x])
    smaller = F.coalesce(F.col("next.log_size") < F.col("log_size") - least_change, F.lit(False))
    while not models.where("moving").isEmpty():
        moving = broadcast_if_small(models.where("moving"), groups)
        measured = rows.join(moving, "model").select("model", "x", distance().alias("d"))
        limits = measured.groupBy("model").agg(F.percentile_approx("d", central, 1000).alias("limit"))
        inner = measured.join(broadcast_if_small(limits, groups), "model").where("d <= limit")
        found = inner.groupBy("model").agg(means.alias("centre"), moments.alias("moments"))
        found = found.select("model", "centre", shape_of(F.col("moments")).alias("shape"))
        found = found.select("model", F.struct("centre", "shape.*").alias("next"))
        newer = [F.when(smaller, F.col(f"next.{c}")).otherwise(F.col(c)).alias(c) for c in ("centre", "inverse", "log_size")]
        models = saved(models.join(found, "model", "left").select("model", *newer, smaller.alias("moving")))
    middle = rows.join(broadcast_if_small(models, groups), "model").groupBy("model").agg(F.percentile_approx(distance(), 0.5, 1000).alias("median"))
    scale = F.greatest(F.lit(1.0), F.col("median") / MEDIAN).alias("scale")
    scaled = saved(models.join(middle, "model").select("model", "centre", "inverse", scale))
    return broadcast_if_small(scaled, groups)


def judge(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    lang_column: str = "lang",
    source_column: str = "source",
    least_rows: int = 100,
    cutoff: float = CUTOFF,
) -> DataFrame:
    """Statistics, base rules, distance and verdict of every row."""
    stats = measure(docs, id_column, text_column, lang_column, source_column)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    sizes = stats.groupBy(F.col("lang").alias("l"), F.col("source").alias("s")).agg(F.count_if(~failed).alias("count"))
    own = F.when(F.col("count") >= least_rows, F.struct(F.lit(True).alias("own"), F.col("s").alias("name")))
    pooled = F.struct(F.lit(False).alias("own"), F.lit(None).cast(stats.schema["source"].dataType).alias("name"))
    groups = sizes.select("l", "s", F.struct(F.col("l"), F.coalesce(own, pooled).alias("source")).alias("model"))
    same = F.col("lang").eqNullSafe(F.col("l")) & F.col("source").eqNullSafe(F.col("s"))
    rows = stats.join(groups, same).drop("l", "s").withColumn("base_failed", failed).withColumn("x", features())
    # As text the group can be joined on even where the language or source is null.
    rows = saved(rows.withColumn("model", F.to_json("model")))
    models = fit(rows.where("NOT base_failed").select("model", "x"))
    far = distance() / F.col("scale")
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return rows.join(models, "model", "left").select(*names, (~F.col("base_failed") & (far <= cutoff)).alias("kept"), far.alias("distance"))


def judge_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality statistics and verdict of every document."""
    return judge(read_documents(spark, sf_dir).select("doc_id", "text", "lang", "source"))
