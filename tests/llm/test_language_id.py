import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.samples import awkward, table
from tickflow.llm import language_id
from tickflow.llm.common import read_documents


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = language_id.predict_languages(spark, folder).join(read_documents(spark, folder).select("doc_id", "lang"), "doc_id")
    tested = rows.where("held_out AND lang IS NOT NULL").select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert tested > 0.97


@pytest.mark.parametrize("n", [2, 3, 4, 5, 6, 7, 30])
def test_codewords_differ_in_several_bits(n):
    codes = language_id.codewords(n)
    differing = [(a != b).sum() for i, a in enumerate(codes) for b in codes[:i]]
    assert min(differing) >= (1 if n == 2 else 2 if n == 3 else 4)


def test_one_wrong_bit_does_not_change_the_answer():
    codes = language_id.codewords(4)
    for language, code in enumerate(codes):
        for bit in range(codes.shape[1]):
            margins = code * np.where(np.arange(codes.shape[1]) == bit, -1.0, 1.0)
            assert np.logaddexp(0, -codes * margins).sum(1).argmin() == language


def plain_grams(text):
    """Buckets of the 1-, 2- and 3-byte sequences, counted one by one."""
    data = b" " + bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in text.encode()) + b" "
    grams = Counter()
    for a, b, c in zip(data, data[1:], data[2:]):
        for gram in (a + 2**25, a + b * 2**8 + 2**24, a + b * 2**8 + c * 2**16):
            grams[gram * 2654435761 % 2**32 >> 18] += 1
    return grams


def plain_language(text, languages, codes, chances):
    grams = plain_grams(text)
    losses = [0.0] * len(languages)
    for bit in range(codes.shape[1]):
        ones, zeros = ([c for c, code in zip(chances, codes) if code[bit] == side] for side in (1, -1))
        margin = 0.0
        for gram, n in grams.items():
            one, zero = (sum(c[gram] for c in side) / len(side) for side in (ones, zeros))
            margin += n * math.log(one / zero)
        margin /= math.sqrt(sum(grams.values()))
        losses = [loss + math.log1p(math.exp(-code[bit] * margin)) for loss, code in zip(losses, codes)]
    return languages[losses.index(min(losses))], 1 / sum(math.exp(min(losses) - loss) for loss in losses)


def test_answers_match_a_plain_decoder(spark):
    texts = {
        "de": ["der weg führt über die alte brücke", "das haus steht am markt und ist alt"],
        "en": ["the road runs over the old bridge", "that house by the market is old"],
        "fr": ["la route passe sur le vieux pont", "cette maison près du marché est vieille"],
    }
    docs = table(spark, [(i, text, lang) for lang, own in texts.items() for i, text in enumerate(own)])
    asked = ["the bridge", "über den markt", "le pont du marché", "old alt vieux", "x", "Das ist THE house 42!"]
    found = language_id.identify(table(spark, list(enumerate(asked))), language_id.fit(docs), name="found").collect()
    chances = []
    for own in texts.values():
        counts = sum((plain_grams(text) for text in own), Counter())
        total = sum(counts.values()) + 0.5 * 2**language_id.GRAM_BITS
        chances.append([(counts[gram] + 0.5) / total for gram in range(2**language_id.GRAM_BITS)])
    for r in found:
        language, score = plain_language(r["text"], list(texts), language_id.codewords(3), chances)
        assert r["found"]["lang_pred"] == language and r["found"]["score"] == pytest.approx(score, rel=1e-3)


def test_awkward_rows(spark):
    docs = table(spark, awkward())
    model = language_id.fit(docs)
    assert model.languages == ["de", "en"]
    found = {r["doc_id"]: r["found"] for r in language_id.identify(docs, model, name="found").collect()}
    for doc_id in (1, 2, 3, 7):
        assert found[doc_id]["lang_pred"] == "und" and found[doc_id]["score"] == 0
    assert found[4]["lang_pred"] == "en" and found[11]["lang_pred"] == "de"
    assert all(0 <= f["score"] <= 1 for f in found.values())


def test_only_texts_without_letters_are_dropped(spark):
    docs = table(spark, awkward())
    kept = language_id.keep_identified(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len(awkward()) - 4


def test_without_labels_or_rows(spark):
    unlabelled = table(spark, [(1, "some words")])
    assert language_id.identify(unlabelled, language_id.fit(unlabelled)).first()["language"]["lang_pred"] == "und"
    assert language_id.keep_identified(table(spark, [])).count() == 0


def test_copies_of_a_text_count_once(spark):
    rows = [(1, "one two three", "en"), (2, "eins zwei drei", "de")]
    once = language_id.fit(table(spark, rows))
    often = language_id.fit(table(spark, rows + [(i, "one two three", "en") for i in range(3, 200)]))
    assert np.array_equal(once.weights, often.weights)


def test_labels_of_few_often_copied_texts_are_learnt(spark):
    labels = [f"l{i}" for i in range(12)]
    rows = [(i, f"word {label} text", label) for label in labels for i in range(50)]
    assert language_id.fit(table(spark, rows), docs_per_language=1).languages == sorted(labels)
    assert language_id.fit(table(spark, rows[:50]), docs_per_language=1).languages == ["l0"]


@pytest.mark.parametrize("label", [None, "und"])
def test_texts_stay_without_known_languages(spark, label):
    rows = [(i, f"some words {i}", label) for i in range(8)] + [(8, None, label), (9, "12 34", label)]
    assert sorted(r["doc_id"] for r in language_id.keep_identified(table(spark, rows)).collect()) == list(range(8))
