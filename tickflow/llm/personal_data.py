"""Finds personal data in texts: broad patterns propose spans, boosted trees judge them.

The patterns catch anything that looks like an e-mail or IP address, a card, phone,
account or social security number.  Those that pass the strict rules of their kind are
always reported.  The others are judged by gradient-boosted trees, which see how a span is
written and what stands around it, but neither its kind nor its value.  They learn from spans
whose value tells what they are: those that pass a strict rule or a checksum, and those that
fail it or can't exist.  What they learn about the surroundings of such spans also holds for
local phone and social security numbers, whose value tells little.

Scores become decisions by limits found on spans kept out of training, with right and wrong
ones weighted equally, and copies of a span counted once.  A score above the accepting limit
of its kind reports a span, and one below the rejecting limit drops it.  Kinds that lack
examples take the most careful limit of the others.  Between the limits, or where the
surroundings tell nothing, the stated rule of the kind decides.  Values that can't exist are
never reported for kinds without a strict rule.

Training sees each distinct feature vector once, so its size does not grow with the texts.
Everything runs as DataFrame functions.

Defined results: null counts as the empty text, in which nothing is found.  Texts without
spans get empty arrays.  Repeated rows get equal answers.  Extra columns are ignored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.common import read_documents, saved, whole_text
from tickflow.llm.spans import find_all, listed


@dataclass(frozen=True)
class Generator:
    """Proposes spans of one kind.  ``hint`` is a quick test that every text with a match passes.

    A strict generator's matches count as personal data if they pass its check.  ``words``
    often stand before personal data of this kind.
    """

    kind: str
    pattern: str
    hint: str
    words: str
    strict: bool = True


# A match starts where a run of its characters starts, or where the last match ended.
_RUN = r"(?:(?<![{0}])|\G)[{0}]++"
# Lengths of account numbers (IBAN) by country.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH CR HR LI LV",
    22: "BG BH DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
_IBANS = "|".join(rf"(?:{'|'.join(c.split())})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{n - 4}}}" for n, c in IBAN_LENGTHS.items())
_LOCAL = r"(?<![0-9+(.-])(?<!\+[0-9]{1,3}[\x20().-]{1,2})\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])"
_CALL = "phone|telephone|tel|call|fax|mobile|cell|contact|text"
GENERATORS = (
    Generator("email", _RUN.format("A-Za-z0-9._%+-") + r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", "mail|email|e-mail|write|contact"),
    Generator("ip", _RUN.format("0-9") + r"\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]", "ip|host|server|address|client"),
    Generator("card", r"[0-9](?:[\x20-]?[0-9]){12,}+", r"[0-9](?:[\x20-]?[0-9]){12}", "card|visa|mastercard|amex|credit|debit"),
    Generator("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", _CALL),
    Generator("local_phone", _LOCAL, r"[0-9]{3}[\x20.-][0-9]{4}", _CALL, False),
    Generator("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", r"[0-9]-[0-9]{2}-[0-9]", "ssn|social|security", False),
    Generator("iban", rf"\b(?:{_IBANS})(?![A-Za-z0-9])", "[A-Z]{2}[0-9]{2}", "iban|account|bank|pay|transfer", False),
)
# Words before numbers that name things, not people.
THINGS = "order|lot|version|item|part|invoice|ref|reference|serial|page|build|release|code|sku|batch|ticket|model|isbn|product|id"
PROPOSED = (
    "array<struct<place: int, start: long, end: long, kind: string, found: string, before: string, after: string, named: boolean, strict: boolean>>"
)
FEATURES = ["named", "thing", "spaced", "marked", "crowded", "separators", "brackets"]


def passes(kind: str, found: Column) -> Column:
    """Whether a match obeys the strict rules of its kind."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(found, r"\."), lambda part: F.coalesce(part.try_cast("decimal(38,0)"), F.lit(256)) <= 255)
    if kind == "card":
        return F.char_length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.char_length(digits).between(9, 15)
    return F.lit(kind == "email")


def can_exist(kind: str, found: Column) -> Column:
    """Whether a value of a kind without a strict rule is one that is given out."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "local_phone":
        # Neither the area code nor the exchange starts with 0 or 1.
        return digits.rlike("^[2-9][0-9]{2}[2-9]")
    if kind == "ssn":
        return digits.rlike("^(?!000|666|9)[0-9]{3}(?!00)[0-9]{2}(?!0000)")
    if kind == "iban":
        # The first four characters go last and letters count from 10; the remainder by 97 must be 1.
        turned = F.regexp_replace(F.regexp_replace(found, " ", ""), "^(.{4})(.*)$", "$2$1")
        values = F.transform(F.regexp_extract_all(turned, F.lit("."), F.lit(0)), lambda c: F.conv(c, 36, 10).cast("long"))
        return F.aggregate(values, F.lit(0).cast("long"), lambda rest, v: (rest * F.when(v > 9, 100).otherwise(10) + v) % 97) == 1
    return F.lit(True)


def stated_rule() -> Column:
    """Whether a possible value counts where the trees can't tell: it is named, or its form alone is telling."""
    form = (F.col("kind") == "local_phone") & F.col("found").startswith("(")
    return form | F.when(F.col("kind").isin("local_phone", "ssn"), F.col("named") == 1).otherwise(True)


def before_it(words: str) -> str:
    return rf"(?i)\b(?:{words})\b"


def propose(texts: DataFrame, generators: Sequence[Generator]) -> DataFrame:
    """One row per text (row, doc_id) with all proposed spans and the text around them."""
    text = F.col("text")

    def described(place: int, g: Generator) -> Column:
        def describe(span: Column) -> Column:
            before = F.substring(text, F.greatest(F.lit(1), span["start"] - 19).cast("int"), F.least(F.lit(20), span["start"]).cast("int"))
            after = F.substring(text, (span["end"] + 1).cast("int"), F.lit(1))
            ok = passes(g.kind, span["found"]) if g.strict else F.lit(False)
            named = before.rlike(before_it(g.words))
            return F.struct(F.lit(place), span["start"], span["end"], F.lit(g.kind), span["found"], before, after, named, ok)

        spans = F.transform(find_all(text, g.pattern), describe).cast(PROPOSED)
        return F.when(text.rlike(g.hint), spans).otherwise(F.array().cast(PROPOSED))

    spans = F.concat(*[described(place, g) for place, g in enumerate(generators)])
    return texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", spans.alias("spans"))


def with_features(spans: DataFrame) -> DataFrame:
    """How each proposed span is written and what stands around it, as small whole numbers."""
    before, found = F.col("before"), F.col("found")
    values = {
        "named": F.col("named"),
        "thing": before.rlike(before_it(THINGS)),
        "spaced": before.rlike(r"(?:^|[\s(])$") & F.col("after").rlike(r"^(?:$|[\s.,;)])"),
        "marked": before.rlike(r"[:=#]\s?$"),
        "crowded": before.rlike(r"[0-9]\W{0,3}$"),
        "separators": F.least(F.size(F.array_distinct(F.regexp_extract_all("found", F.lit("[^A-Za-z0-9+]"), F.lit(0)))), F.lit(4)),
        "brackets": F.contains(found, F.lit("(")),
    }
    return spans.withColumns({name: value.cast("int") for name, value in values.items()})


def thresholds(tested: Iterable[Row], precision: float) -> dict[str, float]:
    """The lowest score of each kind at which enough spans are right, with right and wrong ones weighted equally.

    ``tested`` has kind, score, and how many spans are right and wrong.  Kinds that lack
    either get no threshold.
    """
    rows = sorted(tested, key=lambda r: -r["score"])
    all_right, all_wrong, right, wrong = Counter(), Counter(), Counter(), Counter()
    for row in rows:
        all_right[row["kind"]] += row["right"]
        all_wrong[row["kind"]] += row["wrong"]
    found = {}
    for row in rows:
        kind = row["kind"]
        right[kind] += row["right"]
        wrong[kind] += row["wrong"]
        if all_right[kind] and all_wrong[kind]:
            hits, misses = right[kind] / all_right[kind], wrong[kind] / all_wrong[kind]
            if hits >= precision * (hits + misses):
                found[kind] = row["score"]
    return found


def judge(vectors: DataFrame, rounds: int, precision: float) -> DataFrame | None:
    """The trees' decisions as ``kind``, the features and ``verdict``, or None without examples to learn from.

    ``vectors`` has the features, kind, known (what the value tells, or null), tested (kept out of
    training) and texts (how many different spans have them).
    """
    totals = {r["known"]: r["n"] for r in vectors.where("NOT tested").groupBy("known").agg(F.sum("texts").alias("n")).collect()}
    if not {True, False} <= totals.keys():
        return None
    share = F.when(F.col("known"), F.lit(1 / totals[True])).otherwise(F.lit(1 / totals[False]))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    examples = vectors.where("known IS NOT NULL AND NOT tested")
    examples = examples.withColumns({"label": F.col("known").cast("double"), "weight": F.col("texts") * share * 1000})
    trees = GBTClassifier(maxIter=rounds, maxDepth=4, weightCol="weight", labelCol="label", seed=3)
    model = trees.fit(assembler.transform(examples.coalesce(1)))
    scored = model.transform(assembler.transform(vectors)).withColumn("score", F.round(vector_to_array("probability")[1], 2))
    scored = saved(scored.select("kind", "known", "tested", "texts", "score", *FEATURES))

    right, wrong = (F.sum(F.when(F.col("known") == verdict, F.col("texts")).otherwise(0)) for verdict in (True, False))
    tested = scored.where("tested AND known IS NOT NULL").groupBy("kind", "score").agg(right.alias("right"), wrong.alias("wrong")).collect()
    accepting = thresholds(tested, precision)
    turned = [Row(kind=r["kind"], score=-r["score"], right=r["wrong"], wrong=r["right"]) for r in tested]
    rejecting = {kind: -limit for kind, limit in thresholds(turned, precision).items()}

    def limit(limits: dict[str, float], careful: float) -> Column:
        own = [F.when(F.col("kind") == kind, F.lit(value)) for kind, value in limits.items()]
        return F.coalesce(*own, F.lit(careful))

    accepted = F.col("score") >= limit(accepting, max(accepting.values(), default=2.0))
    rejected = F.col("score") <= limit(rejecting, min(rejecting.values(), default=-1.0))
    # Where both hold, the surroundings don't tell right from wrong.
    verdict = F.when(accepted & ~rejected, True).when(rejected & ~accepted, False)
    return scored.select("kind", *FEATURES, verdict.alias("verdict")).where("verdict IS NOT NULL").distinct()


def scan_personal_data(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    generators: Sequence[Generator] = GENERATORS,
    rounds: int = 8,
    precision: float = 0.98,
) -> DataFrame:
    """Per row: ``base``, the spans that pass the strict rules, and ``spans``, all that are reported, by kind."""
    texts = docs.select(F.col(id_column).alias("doc_id"), whole_text(text_column).alias("text"))
    proposed = saved(propose(texts, generators))
    each = with_features(proposed.select("row", F.explode("spans").alias("span")).select("row", "span.*"))
    loose = [g.kind for g in generators if not g.strict]
    possible = F.coalesce(*[F.when(F.col("kind") == kind, can_exist(kind, F.col("found"))) for kind in loose], F.col("strict"))
    each = each.withColumn("possible", possible)
    # A possible phone or social security number may still be any other number.
    known = F.when(~F.col("kind").isin("local_phone", "ssn") | ~F.col("possible"), F.col("possible"))
    each = saved(each.withColumn("known", known))
    vectors = each.groupBy("kind", "known", *FEATURES, (F.pmod(F.xxhash64("found"), F.lit(4)) == 0).alias("tested"))
    verdicts = judge(saved(vectors.agg(F.count_distinct("found").alias("texts"))), rounds, precision)
    if verdicts is None:
        each = each.withColumn("verdict", F.lit(None).cast("boolean"))
    else:
        # At most one row for each kind and combination of the few feature values.
        each = each.join(F.broadcast(verdicts), ["kind", *FEATURES], "left")
    by_trees = F.when(F.col("kind").isin(loose), F.col("possible") & F.coalesce("verdict", stated_rule())).otherwise(F.coalesce("verdict", F.lit(False)))
    span = F.struct("place", "start", "kind", "end", "strict")
    found = each.where(F.col("strict") | by_trees).groupBy("row").agg(F.array_sort(F.collect_list(span)).alias("spans"))
    none = F.array().cast("array<struct<place: int, start: long, kind: string, end: long, strict: boolean>>")
    rows = proposed.select("row", "doc_id").join(found, "row", "left").withColumn("spans", F.coalesce("spans", none))
    return rows.select("doc_id", F.filter("spans", lambda s: s["strict"]).alias("base"), "spans")


def find_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document, with counts and a digest of the strict rules' spans."""
    found = scan_personal_data(read_documents(spark, sf_dir).select("doc_id", "text"))

    def count(kind: str) -> Column:
        own = F.size(F.filter("base", lambda s: s["kind"] == kind))
        return F.greatest(own, F.lit(0)).cast("long").alias(f"n_{kind}")

    base, spans = (F.coalesce(listed(F.col(c)), F.lit("")) for c in ("base", "spans"))
    counts = [count(kind) for kind in ("email", "ip", "card", "phone")]
    return found.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"), spans.alias("spans"))
