"""Injuries named in notes, turning points of creatinine and waits for levels, against plain versions."""

import datetime as dt
import itertools
import math
import random
import re
from statistics import median

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from golden import MED_ADMIN, d, jan, sources
from renalwatch import Params, Relations
from renalwatch.plans import builds, notes
from renalwatch.plans.turning import levels
from renalwatch.sources import sinks


def mentions(text):
    """(affirmed, ruled out) of one text, word by word."""
    count = [0, 0]
    for sentence in re.split(r"[.!?;\n\r]", text.lower()):
        said = re.findall(r"[^\W_]+", sentence)
        for i in range(len(said)):
            size = 1 if said[i] == "aki" else 3 if " ".join(said[i : i + 3]) in notes.INJURY_PHRASES else 0
            if size:
                after = said[i + size : i + size + 4]
                out = set(said[max(i - 6, 0) : i]) & set(notes.DENIALS) or ("ruled", "out") in zip(after, after[1:])
                count[bool(out)] += 1
    return count


def test_mentions_equal_a_reading_word_by_word(spark):
    rng = random.Random(9)
    parts = ["AKI", "acute kidney", "injury", "Acute Renal Failure", "no", "denies", "family", "ruled", "out", "akin", "the", "Niño", "x2", ". ", "\n", "; ", "_", "(AKI)", "ruled out", "acute renal injury"]
    texts = [" ".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(400)] + ["", None, "AKI", "acute kidney injury"]
    rows = spark.createDataFrame(list(enumerate(texts)), "encounter_key long, note_text string")
    want = {i: tuple(mentions(t)) for i, t in enumerate(texts) if t and sum(mentions(t))}
    assert {r[0]: (r[1], r[2]) for r in notes.injury_mentions(rows).collect()} == want and len(want) > 100


def test_named_and_measured_injuries_meet(spark):
    # Made up: one text stored twice, an addendum, and notes of other stays.
    note = [(1, 1, None, 1, "x"), (2, 2, None, 1, "x"), (3, 3, None, 1, "x"), (4, 7000001, None, 1, "x")]
    texts = [(1, "No AKI."), (1, "No AKI."), (1, "AKI now."), (2, "AKI; father had AKI"), (3, "fine"), (4, "AKI"), (9, "AKI"), (3, None)]
    found = Relations(sources(spark, note=note, note_text=texts), Params()).aki_named_in_notes
    assert sorted(tuple(r) for r in found.collect()) == [(1, 1, 1, True), (2, 1, 1, False)]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from([0.0, 0.25, 0.5, 0.75, 1.0, 2.0]), min_size=1, max_size=9))
def test_levels_equal_every_split_tried(values):
    n = len(values)
    ways = []
    for k in range(n):
        for cuts in itertools.combinations(range(1, n), k):
            parts = [values[a:b] for a, b in zip((0, *cuts), (*cuts, n))]
            if n == 1 or min(map(len, parts)) >= 2:
                ways.append((sum(0.5 + sum(abs(v - median(p)) for v in p) for p in parts), k, cuts, [median(p) for p in parts]))
    _, _, cuts, medians = min(ways)
    assert levels(values) == [{"start": s, "level": m} for s, m in zip((0, *cuts), medians)]


def test_turning_points(spark):
    scr = {1: "0.5", 2: "0.55", 3: "0.5", 5: "1.5", 6: "1.6", 20: "1.5", 21: "<0.2"}
    labs = [(1, 0, jan(day, 6), value, None, None) for day, value in scr.items()] * 2 + [(1, 0, jan(2, 9), "7", None, None), (2, 0, jan(1), "1", None, None)]
    rows = [tuple(r) for r in Relations(sources(spark, lab_result=labs), Params()).creatinine_turning_points.collect()]
    assert [r[:2] for r in rows] == [(1, d(5))] and np.allclose(rows[0][2:], (0.5, 1.5))


def test_waits_stay_within_the_bound_and_months_can_be_added(spark, scratch):
    rng = random.Random(5)
    month = [dt.datetime(2023, 12, 1), jan(1)]
    doses, labs, events, waits = list(MED_ADMIN), [], [(1, dt.datetime(2023, 1, 1), "MICU")], {}
    for key in range(100, 900):
        start = month[key % 2] + dt.timedelta(hours=rng.randint(0, 700))
        hours = rng.choice([1, 2, rng.randint(1, 500)])
        unit = rng.choice(["MICU", "Micu ", None])
        doses += [(key, 0, start), (key, 0, start + dt.timedelta(days=3))]
        labs += [(key, 9, start + dt.timedelta(hours=h), "12", None, None) for h in (hours, hours + 5, -1)]
        events += [(key, start, unit), (key, start, "zz"), (key, start + dt.timedelta(hours=1), "Other")] if unit else [(key, start, None)]
        for period in (("month", start.date().replace(day=1)), ("year", start.date().replace(month=1, day=1))):
            waits.setdefault((unit and "micu", *period), []).append(hours)
    components = [(0, "Creatinine"), (9, "Vancomycin Level, Trough")]
    src = sources(spark, med_admin=doses, lab_result=labs, location_event=events, lab_component=components)
    whole = {tuple(r[:3]): tuple(r[3:]) for r in builds.first_level_waits(src, f"{scratch}/whole", Params()).collect()}
    assert whole.keys() == waits.keys()
    for key, (n, p50, p90) in whole.items():
        hours = np.array(waits[key])
        assert n == len(hours)
        for share, value in ((0.5, p50), (0.9, p90)):
            assert (hours < value).mean() <= share + 0.01 and (hours <= value).mean() >= share - 0.01

    # December first, then January alone: the same counts, and December's summaries are those stored.
    early, late = Params(as_of=dt.date(2024, 1, 1)), Params()
    before = src.replace(med_admin=src.med_admin.where("admin_ts < TIMESTAMP_NTZ '2024-01-01'"))
    builds.first_level_waits(before, f"{scratch}/parts", early)
    added = builds.add_level_waits(src, f"{scratch}/parts", d(1), early, late)
    assert {tuple(r[:3]): r[3] for r in added.collect()} == {k: v[0] for k, v in whole.items()}
    stored = sinks.read_latest(spark, f"{scratch}/parts", "level_wait_summaries", late.as_of)
    assert stored.count() == 4 and math.isclose(stored.agg({"waits": "sum"}).first()[0], 800)
