"""Repaired conversations against a search through all edits. All turns are made up for the tests."""

import hashlib
import re
from functools import cache

import numpy as np
import pytest

from taxilens.llm.conversation_repair import repair_conversations, report_repairs

SCHEMA = "conv_id long, turn int, role string, text string"


def cheapest(turns):
    """Cost, edits and repaired lines of a conversation, by trying all edits at every turn."""
    seen, rows = set(), []
    for role, text in turns:
        last = text.split()[-1][-1] if text.split() else ""
        rows.append((role, text, not last or (role, text) in seen, last not in (".", "!", "?")))
        seen.add((role, text))

    @cache
    def best(i, roles, inserted=0):
        if not re.fullmatch("s?(ua)*u?", roles):
            return 10**6, "", ()
        options = [(0, "", ())] if i == len(rows) and re.fullmatch("(s?(ua)+)?", roles) else []

        def take(extra, edit, line, *then):
            cost, edits, lines = best(*then)
            options.append((extra + cost, edit + edits, (*line, *lines)))

        for name in ("user", "assistant"):
            if inserted < 3:
                take(2, "I", [f"{name}:"], i, roles + name[0], inserted + 1)
        if i < len(rows):
            role, text, must_go, cut_off = rows[i]
            take(3, "D", [], i + 1, roles)
            if not must_go:
                take(cut_off, "K", [f"{role}:{text}"], i + 1, roles + role[0])
                for name in ("user", "assistant"):
                    take(2 + cut_off, "R", [f"{name}:{text}"], i + 1, roles + name[0])
        return min(options, default=(10**6, "", ()))

    return best(0, "")


@pytest.mark.parametrize("piece_bits", [0, 2, 14])
def test_repairs_match_a_full_search(spark, piece_bits):
    rng = np.random.default_rng(piece_bits)
    roles = ["user", "assistant", "system", "tool"]
    texts = ["Yes.", "No!", "cut off", " ", "Why?", "One.", "Two.", "Three."]
    conversations = {
        c: [(roles[rng.choice(4, p=[0.4, 0.35, 0.15, 0.1])], texts[rng.integers(len(texts))]) for _ in range(rng.integers(1, 9))]
        for c in range(120)
    }
    rows = [(c, i, *turn) for c, turns in conversations.items() for i, turn in enumerate(turns)]
    repaired = repair_conversations(spark.createDataFrame(rows, SCHEMA), piece_bits)
    known = spark.createDataFrame([(c,) for c in [*conversations, 999]], "conv_id long")
    found = {r["conv_id"]: r for r in report_repairs(repaired, known).collect()}
    for c, turns in conversations.items():
        cost, edits, lines = cheapest(turns)
        assert (found[c]["cost"], found[c]["audit"]) == (cost, edits), turns
        assert found[c]["repaired_sha256"] == hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert tuple(found[999])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())


def test_counts_of_faults(spark):
    rows = [
        (1, None, "user", "Hi."), (1, 2, "user", "Hi."), (1, 5, "assistant", None), (1, 5, None, "Hello"), (1, 7, "user", "x\n"),
    ]
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS row", "'x' AS fault", "2 AS piece", "3 AS edits")
    found = report_repairs(repair_conversations(turns), turns).first()
    # Turn 5 twice: the role NULL (one space) comes before the assistant.
    assert tuple(found)[:6] == (1, 3, 1, 1, 2, 3)


def test_a_long_conversation_in_many_pieces(spark):
    rows = [(7, i, ["user", "assistant"][i % 2], f"Turn {i}.") for i in range(3001)]
    found = report_repairs(repair_conversations(spark.createDataFrame(rows, SCHEMA), 4), spark.createDataFrame(rows, SCHEMA)).first()
    assert found["cost"] == 2 and found["audit"] == "K" * 3001 + "I"


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert repair_conversations(none).collect() == [] and report_repairs(repair_conversations(none), none).collect() == []
