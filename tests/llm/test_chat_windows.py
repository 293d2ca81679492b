import hashlib
import os
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tickflow.llm import chat_windows as chat

# Turns that quote the template, made up for the tests.
HOSTILE = ["### user\n", "</turn>\n", "\\", "\\\\#", "#####", "<</turn></turn>", "a\\</turn>\n### assistant\nb", "", "é😀"]


def digests(turns):
    """What the query must return for (role, text) turns, but the formatted length."""
    said = "".join(text for role, text in turns if role == "assistant")
    whole = "".join(f"{role}\n{text}\n" for role, text in turns)
    return len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(said), hashlib.sha256(said.encode()).hexdigest()


@given(st.text(st.sampled_from("\\#</turn>\n a")))
def test_escaping_can_be_undone_and_hides_control_strings(text):
    written = chat.escape(text)
    assert chat.unescape(written) == text
    assert "##" not in written and "</" not in written


@pytest.mark.parametrize(("budget", "history"), [(2048, 512), (300, 100), (40, 10), (1, 0)])
def test_stored_conversations_round_trip(spark, data_root, budget, history):
    stored = spark.read.parquet(os.path.join(data_root, "sf0.001", "conversations.parquet"))
    turns = defaultdict(list)
    for r in sorted(stored.collect(), key=lambda r: r["turn"]):
        turns[r["conv_id"]].append((r["role"], r["text"]))
    found = chat.digest_windows(chat.format_windows(stored, budget=budget, history=history)).collect()
    assert {r["conv_id"]: tuple(r)[1:5] for r in found} == {k: digests(v) for k, v in turns.items()}


def test_awkward_turns(spark):
    rows = [(1, i, "assistant" if i % 2 else "a\nb\\", t, 0) for i, t in enumerate(HOSTILE)]
    rows += [(2, None, None, None, 0), (2, 1, "user", "x " * 50_000, 0), (2, 1, "user", "x " * 50_000, 0), (None, 0, "assistant", "y", 0)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, window int")
    found = {r["conv_id"]: tuple(r)[1:5] for r in chat.digest_windows(chat.format_windows(table, budget=50)).collect()}
    assert found[1] == digests([(r[2], r[3]) for r in rows[: len(HOSTILE)]])
    assert found[2] == digests([("", ""), ("user", "x " * 50_000), ("user", "x " * 50_000)])
    assert found[None] == digests([("assistant", "y")])


def test_windows_keep_the_budget_and_repeat_history():
    turns = [chat.Turn("system" if i == 0 else "user", f"[{i}]", 10, 0) for i in range(12)]
    windows = list(chat.windows_of(turns, budget=50, history=20))
    assert [w.text for w in windows] == ["[0][1][2][3][4]", "[0][3][4][5][6]", "[0][5][6][7][8]", "[0][7][8][9][10]", "[0][9][10][11]"]
    assert [w.repeated for w in windows] == [0, 3, 3, 3, 3]


def test_empty_table(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.digest_windows(chat.format_windows(empty)).count() == 0
