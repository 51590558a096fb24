"""Shared time in units and spells of care, against plain versions on made-up stays."""

import datetime as dt
import random

import pytest

from golden import jan, sources
from renalwatch import Params, Relations

UNASSIGNED = 7000001


@pytest.fixture(scope="module")
def hospital():
    """Made up: 25 stays of 12 patients in three units, with open stays, repeats and events after discharge."""
    rng = random.Random(8)
    names = ["MICU", "micu ", "\tMicu", "5 West", "5 WEST\n", "Unité B", None]
    stays, events = [(UNASSIGNED, None, jan(1), None)], [(UNASSIGNED, jan(2), "MICU"), (UNASSIGNED, jan(9), "MICU")]
    for key in range(1, 26):
        start = jan(rng.randint(1, 12), rng.randint(0, 23), rng.randint(0, 59))
        end = start + dt.timedelta(hours=rng.randint(0, 150))
        stays.append((key, rng.choice([None, *range(12)]), start, None if key % 6 == 0 else end))
        moves = [(key, start + dt.timedelta(minutes=rng.randint(-100, 9000)), rng.choice(names)) for _ in range(rng.randint(0, 7))]
        events += moves + moves[:1]
    events += [(1, jan(5), "Micu"), (1, jan(5), "5 West"), (99, jan(5), "MICU"), (99, jan(9), "MICU")]
    positive = {k: jan(rng.randint(1, 20), rng.randint(0, 3)) for k in (1, 2, 3, 8, 12, 20)} | {UNASSIGNED: jan(1)}
    labs = [(k, 2, ts + dt.timedelta(days=n), None, "Staphylococcus aureus (MRSA)", None) for k, ts in positive.items() for n in (0, 3)]
    labs += [(5, 2, jan(2), None, "MRSA detected", None), (6, 0, jan(2), None, "Staphylococcus aureus MRSA", None)]
    return stays, events, labs, positive


def test_contacts_equal_a_comparison_of_all_stays(spark, hospital):
    stays, events, labs, positive = hospital
    places = {}
    for key, patient, _, left in stays:
        moves = {}
        for ts, unit in sorted((ts, u) for k, ts, u in events if k == key and u is not None):
            moves.setdefault(ts, unit)
        times = list(moves)
        for ts, after in zip(times, [*times[1:], None]):
            until = min((t for t in (after, left) if t), default=ts)
            if ts < until and key != UNASSIGNED:
                places.setdefault(key, []).append((moves[ts].strip().lower(), ts, until))
    patients = {s[0]: s[1] for s in stays}
    want = set()
    for a in positive:
        for b in places:
            if a not in places or a == b or (patients[a] is not None and patients[a] == patients[b]):
                continue
            if b in positive and (positive[b], b) < (positive[a], a):
                continue
            shared = [(max(s, t), min(e, f)) for u, s, e in places[a] for v, t, f in places[b] if u == v and max(s, t) < min(e, f)]
            if shared:
                hours = sum((e - s for s, e in shared), dt.timedelta()) / dt.timedelta(hours=1)
                want.add((a, b, min(shared)[0], round(hours, 6)))
    src = sources(spark, encounter=stays, location_event=events, lab_result=labs)
    got = [tuple(r) for r in Relations(src, Params()).mrsa_contacts.collect()]
    assert {(*r[:3], round(r[3], 6)) for r in got} == want and len(got) == len(want) > 10


def test_pairs_of_contacts_are_not_shuffled(spark, hospital):
    stays, events, labs, _ = hospital
    contacts = Relations(sources(spark, encounter=stays, location_event=events, lab_result=labs), Params()).mrsa_contacts
    plan = contacts._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(unit" in plan and "hashpartitioning(mrsa_encounter_key" not in plan


def test_spells_join_stays_that_share_an_instant(spark):
    stays = [
        (1, 7, jan(1), jan(10)),
        (2, 7, jan(2), jan(3)),  # within the first
        (3, 7, jan(9), None),  # open: ends with its last dose
        (4, 7, jan(12, 8), jan(13)),  # starts at that instant
        (5, 7, jan(13, 0) + dt.timedelta(microseconds=1), jan(13, 5)),  # a gap of a microsecond
        (6, 7, jan(20), jan(19)),  # left before coming
        (7, 8, jan(1), None),  # nothing known after admission
        (8, None, jan(1), jan(2)),
        (UNASSIGNED, 7, jan(1), jan(30)),
    ]
    src = sources(spark, encounter=stays, med_admin=[(3, 0, jan(12, 8)), (3, 0, jan(10))], lab_result=[(3, 0, jan(11), "1", None, None)])
    assert sorted(tuple(r) for r in Relations(src, Params()).care_spells.collect()) == [
        (7, jan(1), jan(13), 4, 0),
        (7, jan(13, 0) + dt.timedelta(microseconds=1), jan(13, 5), 1, 7),
        (7, jan(20), jan(20), 1, None),
        (8, jan(1), jan(1), 1, None),
    ]
