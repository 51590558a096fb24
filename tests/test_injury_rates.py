"""Time to injury and weekly unit alarms, against plain calculations on made-up rows."""

import datetime as dt
import math
import random

from golden import d, jan, sources
from renalwatch import Params, Relations
from renalwatch.plans import alarms, survival


def test_curves_equal_a_plain_kaplan_meier_calculation(spark):
    rng = random.Random(2)
    stays, doses, labs, episodes, injured, watched = [], [], [], [], [], {}
    for key in range(1, 90):
        start, tail = rng.randint(2, 9), rng.randint(0, 12)
        episodes += [(key, d(start + 1), d(start + 1), d(start + 2)), (key, d(start), d(start), d(start + tail))]
        left = rng.choice([None, start + rng.randint(0, 9)])
        if key % 10:  # every tenth is no known stay
            stays.append((key, 1, jan(1), left and jan(left, 12)))
        seen = start + rng.randint(0, 9)
        drugs = rng.sample([0, 2, 3, 4], rng.randint(1, 4))
        doses += [(key, m, jan(start + (m == 4), 8)) for m in drugs] + [(key, 5, jan(seen, 1))]
        labs.append((key, 1, jan(start, 1), None, "Negative", None))
        hurt = start + rng.randint(0, 6) if rng.random() < 0.4 else None
        if hurt:
            injured.append((key, d(hurt)))
        end = left if left and key % 10 else max(seen, max(start + (m == 4) for m in drugs))
        day = (hurt or max(start, min(max(start + 2, start + tail), end))) - start
        for m in drugs:
            if m != 4 and key != 50:  # ketorolac came a day late, and one has no baseline
                watched.setdefault({0: "vancomycin", 2: "gentamicin", 3: "acyclovir"}[m], []).append((day, hurt is not None))
    src = sources(spark, encounter=stays, med_admin=doses, lab_result=labs)
    frames = [
        spark.createDataFrame(episodes, "encounter_key long, exposure_start_day date, exposure_end_day date, risk_end_day date"),
        spark.createDataFrame([(k, None if k == 50 else 0.5) for k in range(1, 90)], "encounter_key long, baseline_scr_mgdl double"),
        spark.createDataFrame(injured, "encounter_key long, first_naki_day date"),
    ]
    got = survival.time_to_injury_by_drug(*frames, src.med_admin, src.medication, src.lab_result, src.encounter).collect()
    want = []
    for drug, times in watched.items():
        free = 1.0
        for day in sorted({t for t, hurt in times if hurt}):
            at_risk, hurt = sum(t >= day for t, _ in times), sum((day, True) == t for t in times)
            free *= 1 - hurt / at_risk
            want.append((drug, day, at_risk, hurt, round(free, 9)))
    assert sorted((*r[:4], round(r[4], 9)) for r in got) == sorted(want)


def test_curves_of_the_golden_stays(spark):
    assert [tuple(r) for r in Relations(sources(spark), Params()).time_to_injury_by_drug.collect()] == [("vancomycin", 1, 1, 1, 0.0)]


def test_alarms_follow_the_weekly_sum_and_start_afresh(spark):
    """Made up: a unit whose weekly injuries rise from one to four, and a steady one."""
    end = dt.date(2024, 1, 29)  # a Monday; as_of is the Thursday after
    weeks = [end - dt.timedelta(weeks=n) for n in range(80, 0, -1)]
    events, hurt, key = [], [], 100
    for n, week in enumerate(weeks):
        for unit, count in ((" MICU", 4 if n >= 70 else 1), ("5 West", 1)):
            for i in range(10):
                key += 1
                at = dt.datetime.combine(week + dt.timedelta(days=i % 7), dt.time(23, 59))
                events += [(key, at, unit), (key, at, unit.upper() + "\t"), (key, at, None)]
                if i < count:
                    hurt.append((key, week + dt.timedelta(days=i % 7), unit.upper()))
    events += [(7000001, jan(3), "MICU"), (1, jan(31), "MICU"), (1, jan(31), "late"), (2, dt.datetime(2017, 1, 1), "early")]
    src = sources(spark, location_event=events)
    units = spark.createDataFrame([*hurt, (3, d(2), None)], "encounter_key long, first_naki_day date, unit_at_aki string")
    got = {(r["unit"], r["week_start"]): r for r in alarms.unit_injury_alarms(src.location_event, units).collect()}
    assert len(got) == 104 and {u for u, _ in got} == {"micu", "5 west"}
    excess = 0.0
    for n, week in enumerate(weeks[-52:], 28):
        row, injuries = got["micu", week], 4 if n >= 70 else 1
        excess = max(0.0, (excess if excess < 4 else 0.0) + injuries - 1 / math.log(2))
        assert (row["patients"], row["injuries"], row["expected"], row["alarm"]) == (10, injuries, 1.0, excess >= 4)
        assert math.isclose(row["excess"], excess, abs_tol=1e-9)
    assert sum(r["alarm"] for r in got.values()) == 5
    assert not any(r["alarm"] for (u, _), r in got.items() if u == "5 west")
