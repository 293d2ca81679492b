"""Small document tables with awkward rows, all made up for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names that the operators use for columns of their own.
CLASHING = "key int, text_key int, row int, fp int, size int, language string, bucket int, copy int, id int, count int"


def table(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Documents from (doc_id, text[, lang[, source]]) tuples, with extra columns that clash."""
    full = [(r + (None,) * 4)[:4] + (len(r[1] or ""),) + (1, 2, 3, 4, 5, "xx", 6, 7, 8, 9) for r in rows]
    return spark.createDataFrame(full, f"{SCHEMA}, {CLASHING}")


def awkward() -> list[tuple]:
    """Null, empty, blank and very long texts, ties, repeated rows and null keys."""
    words = "the river runs past old mills and quiet gardens towards open water every spring"
    return [
        (1, None, "en", "a"),
        (2, "", "en", None),
        (3, " \t\n ", None, "b"),
        (4, words, "en", "a"),
        (5, words, "en", "b"),
        (5, words, "en", "b"),
        (6, words.upper(), "en", None),
        (7, "12345 --- 67890", "en", "a"),
        (8, f"{words} " * 3000, "en", "a"),
        (9, "x" * 200_000, None, "b"),
        (10, "é ß ñ 漢字     😀 ok", "de", "ü"),
        (None, "a row without an id", "en", "a"),
        (None, words, None, None),
        (11, "über die brücke geht der weg nach hause und weiter zum alten markt", "de", "ü"),
    ]
