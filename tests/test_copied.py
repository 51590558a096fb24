"""Copied passages against a comparison of all notes word by word."""

import random
import re

import pytest

from golden import jan, sources
from renalwatch import Params, Relations
from renalwatch.plans import copied


def common(a, b):
    """(first word, length) of all stretches of 20 or more words that both lists have in a row."""
    out = []
    for i in range(len(a)):
        for j in range(len(b)):
            if a[i] == b[j] and not (i and j and a[i - 1] == b[j - 1]):
                n = 0
                while i + n < len(a) and j + n < len(b) and a[i + n] == b[j + n]:
                    n += 1
                if n >= 20:
                    out.append((i, n))
    return out


@pytest.mark.parametrize("notes_per_task", [4, 2000])
def test_copies_equal_a_comparison_of_all_notes(spark, monkeypatch, notes_per_task):
    monkeypatch.setattr(copied, "NOTES_PER_TASK", notes_per_task)  # so that notes of one patient are cut into parts
    # Made up: notes put together from a few passages, in other case and punctuation.
    rng = random.Random(12)
    vocabulary = ["Niere", "x2", "é", *"abcdefghijklmnop"]
    passages = [rng.choices(vocabulary, k=rng.choice([12, 19, 20, 21, 40])) for _ in range(12)]
    stays = [(1, 7, jan(1), None), (2, 7, jan(1), None), (3, 8, jan(1), None), (4, None, jan(1), None), (5, None, jan(1), None)]
    notes, texts = [], []
    for key in range(1, 61):
        day = None if key % 15 == 0 else 20240101 + rng.randint(0, 9)
        notes.append((key, rng.choice([1, 1, 2, 3, 4, 5, 6, 7000001]), day, 1, "x"))
        for _ in range(rng.choice([1, 1, 2])):
            said = [w for p in rng.choices(passages, k=rng.randint(1, 3)) for w in [*rng.choices(vocabulary, k=rng.randint(0, 3)), *p]]
            texts.append((key, "".join(rng.choice([w, w.upper()]) + rng.choice([" ", "\n", ", ", "_"]) for w in said)))
    texts += [texts[0], (1, None), (61, texts[0][1])]
    found = Relations(sources(spark, encounter=stays, note=notes, note_text=texts), Params()).copied_forward_notes.collect()

    patient = {k: p if p is not None else -k for k, p, *_ in stays} | {6: -6}
    spoken = {}
    for key, text in set(texts):
        if text is not None:
            spoken.setdefault(key, []).append(re.findall(r"[^\W_]+", text.lower()))
    want = {}
    dated = sorted((day, key, patient[stay]) for key, stay, day, *_ in notes if day and stay != 7000001)
    for n, (_, key, who) in enumerate(dated):
        best, taken = (0, 0, 0), set()
        for earlier, (_, other, same) in enumerate(dated[:n]):
            for t, own in enumerate(spoken[key]) if who == same else ():
                for first, length in (c for text in spoken[other] for c in common(own, text)):
                    best = max(best, (length, earlier, other))
                    taken |= {(t, w) for w in range(first, first + length)}
        if taken:
            want[key] = (best[2], best[0], round(len(taken) / sum(map(len, spoken[key])), 9))
    assert {r[0]: (r[1], r[2], round(r[3], 9)) for r in found} == want and len(want) > 15


def test_no_notes(spark):
    assert Relations(sources(spark, note=[], note_text=[]), Params()).copied_forward_notes.count() == 0
