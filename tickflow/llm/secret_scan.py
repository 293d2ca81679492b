"""Finds credentials in texts with a trigram index and regular expressions.

Every rule's pattern is turned into a Boolean query: sets of three-letter sequences of
which one set must occur as a whole.  An inverted index holds, for each such trigram,
the texts that contain it.  Intersecting its postings gives each rule's candidate texts,
and only these are searched with the pattern.  A rule whose pattern has no mandatory
trigram searches all texts.

Everything runs as DataFrame functions.  The index is keyed by the text's hash, so copies
of a text are indexed once.

Defined results: null counts as the empty text, in which nothing is found.  Repeated rows
get equal answers.  Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from re import _constants as op
from re import _parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.common import broadcast_if_small, read_documents, saved, whole_text
from tickflow.llm.spans import find_all, labelled, listed, none_found


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern and the least length of a match.

    ``head`` is the part of the match that does not count.
    """

    kind: str
    pattern: str
    least: int = 0
    head: str = ""


KEY = r"(?i:password|passwd|secret|token|api_?key)[\x22']?\x20*[:=]\x20*[\x22']?"
BASE_RULES = (
    Rule("assign", KEY + "[A-Za-z0-9+/_.=-]+", 6, KEY),
    Rule("access", "AKIA[A-Z0-9]+", 20),
    Rule("hex", "[0-9a-f]{24,}"),
)
RULES = (
    Rule("github", "gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", "xox[abprs]-[A-Za-z0-9-]{20,}"),
    Rule("google", "AIza[A-Za-z0-9_-]{35}"),
    Rule("stripe", "[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("private_key", "-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----"),
)

# What a pattern must contain: alternatives of (trigrams so far, text read since the last gap).
Alternatives = set[tuple[frozenset[str], str]]


def extend(found: Alternatives, more: str) -> Alternatives:
    """Append literal text, or end the running text if ``more`` is empty."""
    out = set()
    for grams, run in found:
        text = run + more if more else ""
        out.add((grams | {text[-3:]} if len(text) > 2 else grams, text[-2:]))
    return out


def follow(parts: Sequence, found: Alternatives) -> Alternatives:
    """Follow a parsed pattern, splitting where it offers a few choices."""
    for kind, value in parts:
        if kind is op.LITERAL:
            found = extend(found, chr(value).lower())
        elif kind is op.IN and len(value) <= 6 and all(k is op.LITERAL for k, _ in value):
            found = set().union(*(extend(found, chr(c).lower()) for _, c in value))
        elif kind is op.SUBPATTERN:
            found = follow(value[-1], found)
        elif kind is op.BRANCH:
            found = set().union(*(follow(branch, found) for branch in value[1]))
        elif kind is op.MAX_REPEAT and value[:2] == (0, 1):
            found = found | follow(value[2], found)
        elif kind is op.MAX_REPEAT and value[0] > 0:
            found = extend(follow(value[2], found), "")
        else:
            found = extend(found, "")
    return found


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams, one of which every match contains; none if all texts qualify."""
    sets = {grams for grams, _ in follow(_parser.parse(pattern), {(frozenset(), "")})}
    if frozenset() in sets:
        return []
    return sorted((s for s in sets if not any(other < s for other in sets)), key=sorted)


def candidates(texts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """The rules (an array of kinds) that each ``text_key`` has to be searched for."""
    sets = [(r.kind, i, g, len(grams)) for r in rules for i, grams in enumerate(trigram_query(r.pattern)) for g in sorted(grams)]
    grams = sorted({g for _, _, g, _ in sets})
    lowered = texts.select("text_key", F.lower("text").alias("text"))
    held = F.array_compact(F.array(*[F.when(F.contains(F.col("text"), F.lit(g)), F.lit(g)) for g in grams]))
    postings = lowered.select(F.explode(held).alias("gram"), "text_key").distinct()
    query = texts.sparkSession.createDataFrame(sets, "kind string, choice int, gram string, needed long")
    # All the trigrams of one choice must meet in a text.
    met = postings.join(F.broadcast(query), "gram").groupBy("text_key", "kind", "choice", "needed").count().where("count = needed")
    return met.groupBy("text_key").agg(F.collect_set("kind").alias("kinds"))


def search(text: Column, rule: Rule, place: int) -> Column:
    """The rule's spans in one text; matches that are too short are dropped."""
    found = find_all(text, rule.pattern)
    if rule.least:

        def long_enough(span: Column) -> Column:
            value = F.regexp_replace(span["found"], f"^{rule.head}", "") if rule.head else span["found"]
            return F.char_length(value) >= rule.least

        found = F.filter(found, long_enough)
    return labelled(found, place, rule.kind)


def scan_secrets(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    base: Sequence[Rule] = BASE_RULES,
    more: Sequence[Rule] = RULES,
) -> DataFrame:
    """Per row: the spans of the base rules (``base``) and of all rules (``spans``), by start."""
    rules = [*base, *more]
    text = whole_text(text_column)
    texts = docs.select(F.col(id_column).alias("doc_id"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    indexed = [r for r in rules if trigram_query(r.pattern)]
    held = saved(candidates(texts, indexed))
    chosen = texts.join(broadcast_if_small(held, held.count()), "text_key", "left")
    found = []
    for place, rule in enumerate(rules):
        wanted = F.array_contains("kinds", rule.kind) if rule in indexed else F.col("text").rlike(rule.pattern)
        found.append(F.when(wanted, search(F.col("text"), rule, place)).otherwise(none_found()))
    spans = chosen.select("doc_id", F.array_sort(F.concat(*found)).alias("spans"))
    return spans.select("doc_id", F.filter("spans", lambda s: s["place"] < len(base)).alias("base"), "spans")


def find_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document, with counts and a digest of the base rules' spans."""
    found = scan_secrets(read_documents(spark, sf_dir).select("doc_id", "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    digest = F.sha2(listed(F.col("base")), 256).alias("base_sha256")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), digest, listed(F.col("spans")).alias("spans"))
