"""Repair of conversations against a search over all edits."""

import heapq
import random

import pytest

from renalwatch.llm import repair as module
from renalwatch.llm.repair import repair

SCHEMA = "conv_id long, turn long, role string, text string, edit string, at string"
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def cheapest(turns):
    """(cost, edits, repaired turns) by trying edits in order of their cost, then their letters."""
    seen, faults = set(), []
    for role, text in turns:
        bare = (text or "").strip()
        faults.append("gone" if not bare or (role, text) in seen else "cut" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    done, heap = set(), [(0, "", 0, "", ())]
    while heap:
        cost, edits, at, end, out = heapq.heappop(heap)
        if (at, end) in done:
            continue
        done.add((at, end))
        if at == len(turns) and end in ("", "a"):
            return cost, edits, list(out)
        due = NEXT[end]
        heapq.heappush(heap, (cost + 5, edits + "I", at, due, (*out, (NAMES[due], ""))))
        if at == len(turns):
            continue
        role, text = turns[at]
        heapq.heappush(heap, (cost + 2, edits + "D", at + 1, end, out))
        if faults[at] != "gone":
            more = 5 if faults[at] else 0
            first = (role or "-")[:1]
            if first == due or (first == "s" and end == ""):
                heapq.heappush(heap, (cost + more, edits + "K", at + 1, first, (*out, (role, text))))
            heapq.heappush(heap, (cost + more + 1, edits + "R", at + 1, due, (*out, (NAMES[due], text))))


@pytest.fixture(scope="module")
def conversations():
    """Made-up turns, with many faults, one long conversation, repeats and NULLs."""
    rng = random.Random(4)
    texts = ["Yes.", "No!", "Why?", "and then", " \n", "", None, "Fine. ", "Once more.", "é 漢."]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None]
    made = {c: [(t, rng.choice(roles), rng.choice(texts) if rng.random() < 0.4 else f"Text {t}.") for t in range(rng.randint(1, 9))] for c in range(150)}
    made[200] = [(t, rng.choice(roles), f"Text {rng.randint(0, 300)}.") for t in range(400)]
    made[None] = [(0, "user", "Hello."), (1, "assistant", "Hello.")]
    made[201] = [(None, "user", "First."), (None, "user", "First."), (5, "assistant", "Then."), (7, "assistant", "Then.")]
    return made


def test_edits_equal_a_search_over_all(spark, conversations, monkeypatch):
    monkeypatch.setattr(module, "LEAST_BLOCK", 3)  # so that conversations are cut into several blocks
    rows = [(c, *t, "clash", "clash") for c, turns in conversations.items() for t in turns]
    edited, report = repair(spark.createDataFrame(rows, SCHEMA).repartition(5))
    found = {r["conv_id"]: r for r in report.collect()}
    made = {}
    for r in sorted(edited.collect(), key=lambda r: r["n"]):
        made.setdefault(r["conv_id"], []).append(r)
    assert found.keys() == conversations.keys() == made.keys()
    for c, turns in conversations.items():
        cost, edits, out = cheapest([t[1:] for t in turns])
        assert (found[c]["cost"], found[c]["audit"]) == (cost, edits)
        assert [r["n"] for r in made[c]] == list(range(len(edits)))
        assert "".join(r["edit"] for r in made[c]) == edits
        assert [(r["role"], r["text"]) for r in made[c] if r["edit"] != "D"] == out


def test_report_counts_faults(spark):
    # Made up: one of each fault, a number missing, and two users in a row.
    turns = [(1, "user", "Hi."), (2, "user", "Hi."), (4, "assistant", " "), (4, "user", "so"), (5, "assistant", "Bye.")]
    _, report = repair(spark.createDataFrame([(1, *t, "", "") for t in turns], SCHEMA))
    assert tuple(report.first()) == (1, 1, 1, 1, 1, 1, 6, "KDDDK")


def test_empty_table(spark):
    edited, report = repair(spark.createDataFrame([], SCHEMA))
    assert edited.count() == report.count() == 0
