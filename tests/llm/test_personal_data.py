import hashlib
import os
import re

from tests.llm.samples import awkward, table
from tickflow.llm import personal_data
from tickflow.llm.common import read_documents

# All personal data here is made up for the tests.
MADE_UP = [
    (101, "é😀 write to ann.lee+x@mail.example.org. or a@b.co_m@c.com, not to a@b"),
    (102, "hosts 10.0.0.1 and 1.2.3.4.5.6.7.8 and 256.1.1.1 and 001.002.003.0004"),
    (103, "cards 4111 1111 1111 1111, 4111-1111-1111-1112 and 12345678901234567890123"),
    (104, "call +1 (212) 555-0100 or +44 20 7946 0000 or +1 23"),
    (105, "1." * 1000 + "a" * 1000 + "@" + "b." * 4000 + "com"),
    (106, "7" * 3000),
]


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_base(text):
    """Spans of the strict rules, by kind."""
    text, spans = text or "", []
    # Without the test for "@", the plain search takes minutes on a long text of letters.
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text if "@" in text else ""):
        spans.append(("email", m))
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            spans.append(("ip", m))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 13 <= len(digits) <= 19 and luhn(digits):
            spans.append(("card", m))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            spans.append(("phone", m))
    return ",".join(f"{kind}:{m.start()}:{m.end()}" for kind, m in spans)


def test_documents_match_plain_patterns(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    found = personal_data.find_personal_data(spark, folder).collect()
    texts = {r["doc_id"]: r["text"] for r in read_documents(spark, folder).collect()}
    assert len(found) == len(texts)
    for r in found:
        want = plain_base(texts[r["doc_id"]])
        assert r["base_sha256"] == hashlib.sha256(want.encode()).hexdigest()
        assert set(filter(None, want.split(","))) <= set(r["spans"].split(","))
        assert r["n_email"] == want.count("email") and r["n_card"] == want.count("card")


def test_made_up_data_and_awkward_rows(spark):
    rows = [*awkward(), *MADE_UP]
    found = personal_data.scan_personal_data(table(spark, rows)).collect()
    assert len(found) == len(rows)
    texts = {r[0]: r[1] for r in rows}
    for r in found:
        if r["doc_id"]:
            assert ",".join(f"{s['kind']}:{s['start']}:{s['end']}" for s in r["base"] or []) == plain_base(texts[r["doc_id"]])


def test_learnt_spans_resemble_what_the_strict_rules_accept(spark):
    """Numbers that fail the strict rules stay; numbers that look like accepted ones go."""
    rows = [(i, f"phone +1 212 555 {1000 + i} and order {10**15 + 7919 * i}") for i in range(300)]
    rows += [(1000, "phone 212 555 0199"), (1001, "nothing here")]
    found = {r["doc_id"]: r["spans"] for r in personal_data.scan_personal_data(table(spark, rows)).collect()}
    assert all("phone" in [s["kind"] for s in found[i]] for i in range(300))
    assert not found[1001]


def test_many_valid_spans_do_not_let_others_pass(spark):
    """All made up: many e-mail addresses and one contact line leave a few harmless numbers alone."""
    line = "write to user{0}@example.org or info{0}@example.org, host 10.0.{1}.7, call +1 212 555 0100"
    rows = [(i, line.format(i, i % 250)) for i in range(1500)]
    harmless = ["lot 4111 1111 1111 {}112", "version 300.400.{}.500", "part 123-45-6{}89", "item 212-555-0{}99", "code GB82 WEST 1234 5698 7654 {}3"]
    rows += [(2000 + 10 * i + n, text.format(n)) for i, text in enumerate(harmless) for n in range(5)]
    told = ["phone 212 555 0199", "(212) 555-0199", "social security number 123-45-6789", "pay GB82 WEST 1234 5698 7654 32"]
    rows += [(3000 + i, text) for i, text in enumerate(told)]
    found = {r["doc_id"]: [s["kind"] for s in r["spans"] or []] for r in personal_data.scan_personal_data(table(spark, rows)).collect()}
    assert not {i: kinds for i, kinds in found.items() if 2000 <= i < 3000 and kinds}
    assert [found[3000 + i] for i in range(4)] == [["local_phone"], ["local_phone"], ["ssn"], ["iban"]]


def test_trees_learn_which_surroundings_hold_personal_data(spark):
    """All made up: the corpus writes "ring" before people's numbers and "lot" before others, so the trees decide by these."""
    people = [(i, f"ring: +1 212 555 {1000 + i} or host: 10.0.{i % 250}.{i // 250}") for i in range(400)]
    things = [(1000 + i, f"lot 4111 1111 1111 {1000 + i} and version 300.{i}.7.9") for i in range(400)]
    planted = [(3000 + i, f"reach her: 212-555-{1000 + i}") for i in range(50)] + [(3100 + i, f"hers: 123-45-{1000 + i}") for i in range(50)]
    harmless = [(4000 + i, f"lot (212) 555-{1000 + i}") for i in range(50)] + [(4100 + i, f"lot 123-45-{1000 + i}") for i in range(50)]
    rows = [*people, *things, *planted, *harmless]
    found = {r["doc_id"]: [s["kind"] for s in r["spans"]] for r in personal_data.scan_personal_data(table(spark, rows)).collect()}
    caught = sum(bool(found[i]) for i, _ in planted)
    mistaken = sum(bool(found[i]) for i, _ in harmless)
    # Neither group is named, so the stated rule alone would miss the first and report the bracketed numbers.
    assert caught >= 0.9 * len(planted) and mistaken <= 0.02 * len(harmless)


def test_account_numbers_end_where_their_country_says(spark):
    """Published example numbers, with words in capitals after them."""
    texts = ["ES91 2100 0418 4502 0005 1332 BIC", "DE89370400440532013000 BANK", "to NO93 8601 1117 947, OSLO", "ES91 2100 0418 4502 0005 1333 BIC"]
    found = personal_data.scan_personal_data(table(spark, list(enumerate(texts)))).collect()
    spans = {r["doc_id"]: [(s["kind"], texts[r["doc_id"]][s["start"] : s["end"]]) for s in r["spans"] if s["kind"] == "iban"] for r in found}
    assert spans == {0: [("iban", texts[0][:29])], 1: [("iban", texts[1][:22])], 2: [("iban", texts[2][3:21])], 3: []}


def test_empty_table(spark):
    assert personal_data.scan_personal_data(table(spark, [])).count() == 0
