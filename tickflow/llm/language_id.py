"""Language identification with error-correcting output codes.

Every language gets a codeword of bits.  One binary n-gram classifier per bit
predicts it, and the language whose codeword costs the least logistic loss wins.
Codewords differ in several bits, so one wrong bit does not change the answer.

Defined results: a text that is null or has no letter is ``und`` with score 0.
Repeated rows get equal answers.  Extra columns are ignored.  Without labelled
rows every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tickflow.llm.common import free_name, read_documents

UNKNOWN = "und"
GRAM_BITS = 14
CHUNK = 1 << 20
# ASCII letters in lower case; other ASCII becomes a blank, other bytes stay.
_LETTERS = bytes(
    ord(chr(b).lower()) if chr(b).isalpha() or b > 127 else 32 for b in range(128)
) + bytes(range(128, 256))


@dataclass(frozen=True)
class LanguageModel:
    """Languages, their codewords (-1 or 1) and the n-gram weights of each bit."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray


def gram_counts(text: bytes) -> np.ndarray:
    """Hashed counts of the 1-, 2- and 3-byte sequences of a whole text."""
    data = np.frombuffer(b" " + text.translate(_LETTERS) + b" ", np.uint8)
    counts = np.zeros(1 << GRAM_BITS, np.int64)
    shift = np.uint32(32 - GRAM_BITS)
    for at in range(0, len(data) - 2, CHUNK):
        part = data[at : at + CHUNK + 2].astype(np.uint32)
        one, two, three = part[:-2], part[1:-1], part[2:]
        pair = one | two << np.uint32(8)
        grams = (one + np.uint32(1 << 25), pair + np.uint32(1 << 24), pair | three << np.uint32(16))
        for gram in grams:
            hashed = gram * np.uint32(2654435761) >> shift
            counts += np.bincount(hashed, minlength=len(counts))
    return counts


def codewords(n: int, seed: int = 7) -> np.ndarray:
    """One row of -1 and 1 per language: every split of few languages, a random code for many."""
    if n == 1:
        return np.ones((1, 1), np.int8)
    if n <= 6:
        splits = [(1, *rest) for rest in product((1, -1), repeat=n - 1) if -1 in rest]
        return np.array(splits, np.int8).T
    rng = np.random.default_rng(seed)
    length = int(10 * np.ceil(np.log2(n)))

    def closest_pair(code: np.ndarray) -> int:
        agree = code.astype(int) @ code.T
        return int((length - (agree - 2 * length * np.eye(n, dtype=int)).max()) // 2)

    drawn = [rng.choice(np.array([-1, 1], np.int8), (n, length)) for _ in range(50)]
    usable = [c for c in drawn if (np.abs(c.sum(0)) < n).all()] or drawn
    return max(usable, key=closest_pair)


def fit(
    labelled: DataFrame,
    text_column: str = "text",
    label_column: str = "lang",
    docs_per_language: int = 2000,
) -> LanguageModel:
    """Fit on about ``docs_per_language`` distinct whole texts of each label, drawn by text hash.

    A label with no more texts than that uses them all.  Copies of a text count once, so a
    text that fills much of the corpus adds no work.
    """
    rows = labelled.select(
        F.col(label_column).cast("string").alias("label"),
        F.col(text_column).cast("string").alias("text"),
    ).where(F.col("label").isNotNull() & F.col("text").isNotNull())
    steps = 1_000_000
    key = F.xxhash64("text", F.lit(1))
    texts = rows.select("label", key.alias("key")).distinct().groupBy("label")
    sizes = texts.agg(F.count("key").alias("n"), F.min(F.pmod("key", F.lit(steps))).alias("first")).collect()
    if not sizes:
        return LanguageModel([], np.zeros((0, 0), np.int8), np.zeros((1 << GRAM_BITS, 0), np.float32))
    # The first text in hash order is always drawn, so that no label is left without one.
    share = [(r["label"], max(r["first"], int(min(1.0, docs_per_language / r["n"]) * steps))) for r in sizes]
    drawn = (
        rows.join(F.broadcast(rows.sparkSession.createDataFrame(share, "label string, share int")), "label")
        .where(F.pmod(key, F.lit(steps)) <= F.col("share"))
        .select("label", F.col("text").cast("binary").alias("text"))
        .distinct()
    )

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for label, text in zip(batch["label"].to_pylist(), batch["text"]):
                totals[label] = totals.get(label, 0) + gram_counts(text.as_py())
        counts = pa.array([total.tobytes() for total in totals.values()], pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(totals, pa.string()), counts], ["label", "counts"])

    def add(group: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(counts, np.int64) for counts in group["counts"])
        return pd.DataFrame({"label": [group["label"].iloc[0]], "counts": [total.tobytes()]})

    schema = "label string, counts binary"
    found = drawn.mapInArrow(count, schema).groupBy("label").applyInPandas(add, schema).collect()
    found = sorted(found, key=lambda r: r["label"])
    counts = np.array([np.frombuffer(r["counts"], np.int64) for r in found]) + 0.5
    chance = counts / counts.sum(1, keepdims=True)
    codes = codewords(len(found))
    weights = np.zeros((counts.shape[1], codes.shape[1]), np.float32)
    for bit in range(codes.shape[1]):
        ones, zeros = chance[codes[:, bit] > 0], chance[codes[:, bit] < 0]
        if len(ones) and len(zeros):
            weights[:, bit] = np.log(ones.mean(0)) - np.log(zeros.mean(0))
    return LanguageModel([r["label"] for r in found], codes, weights)


def decode(model: LanguageModel, text: bytes) -> tuple[str, float]:
    """The language with the least total bit loss, and its share of the likelihood."""
    counts = gram_counts(text)
    margins = counts @ model.weights / np.sqrt(counts.sum())
    losses = np.logaddexp(0, -model.codes * margins).sum(1)
    odds = np.exp(losses.min() - losses)
    return model.languages[int(losses.argmin())], float(1 / odds.sum())


def has_letter(text: Column) -> Column:
    """Whether a text can be in some language."""
    return text.rlike(r"\p{L}")


def language_of(spark: SparkSession, model: LanguageModel, text_column: str = "text") -> Column:
    """A struct of ``lang_pred`` and ``score`` for each whole text."""
    text = F.col(text_column).cast("string")
    unknown = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    if not model.languages:
        return unknown
    shared = spark.sparkContext.broadcast(model)

    @pandas_udf("lang_pred string, score double")
    def classify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = [decode(shared.value, t) if t else (UNKNOWN, 0.0) for t in texts]
            yield pd.DataFrame(found, columns=["lang_pred", "score"])

    return F.when(has_letter(text), classify(text.cast("binary"))).otherwise(unknown)


def held_out(id_column: str = "doc_id") -> Column:
    """A fixed quarter of the documents, by checksum of the id, kept out of training."""
    id_text = F.coalesce(F.col(id_column).cast("string"), F.lit(""))
    return F.crc32(id_text.cast("binary")) % 4 == 2


def identify(docs: DataFrame, model: LanguageModel, text_column: str = "text", name: str = "language") -> DataFrame:
    """The rows with a struct column: ``lang_pred``, ``score`` and ``ambiguous`` added under ``name``."""
    return docs.withColumn(name, language_of(docs.sparkSession, model, text_column))


def predict_languages(spark: SparkSession, sf_dir: str, ambiguous_below: float = 0.6) -> DataFrame:
    """Predicted language of every document, learnt from the labelled three quarters."""
    docs = read_documents(spark, sf_dir).select("doc_id", "text", "lang")
    model = fit(docs.where(~held_out()))
    found = identify(docs.select("doc_id", "text"), model)
    return found.select(
        "doc_id",
        held_out().alias("held_out"),
        "language.lang_pred",
        "language.score",
        (F.col("language.score") < ambiguous_below).alias("ambiguous"),
    )


def keep_identified(docs: DataFrame, text_column: str = "text", label_column: str = "lang", id_column: str = "doc_id") -> DataFrame:
    """The rows whose text is in some language: those without a letter, or null, go.

    Ambiguous texts stay, since short clean texts are often ambiguous.  So do all texts with
    a letter where no labelled rows tell the languages apart.
    """
    model = fit(docs.where(~held_out(id_column)), text_column, label_column)
    if not model.languages:
        return docs.where(has_letter(F.col(text_column).cast("string")))
    name = free_name(docs.columns, "language")
    # Rows may be labelled ``und`` themselves, but only texts without a letter score 0.
    return identify(docs, model, text_column, name).where(F.col(f"{name}.score") > 0).drop(name)
