"""Monthly rates, dose gaps, drug odds, case timelines and urine stages, on rows worked out by hand."""

import datetime as dt
import math

from golden import ENCOUNTER, LAB_RESULT, MED_ADMIN, d, jan, sources
from renalwatch import Params, Relations
from renalwatch.plans import staging, surveillance
from renalwatch.sources.schemas import struct

UNASSIGNED = 7000001


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_monthly_rates_count_open_and_unassigned_stays(spark):
    src = sources(
        spark,
        encounter=ENCOUNTER + [(4, 300, dt.datetime(2023, 12, 30, 9), None), (5, 301, jan(2), None), (UNASSIGNED, None, jan(1), None)],
        med_admin=MED_ADMIN + [(4, 5, jan(1, 8))] + [(UNASSIGNED, m, jan(9, 8)) for m in (0, 2, 3, 4)],
        lab_result=LAB_RESULT + [(4, 1, jan(2, 6), None, "Negative", None)],
    )
    got = rows(Relations(src, Params()).monthly_safety_rates)
    assert len(got) == 72 and got[0] == (dt.date(2018, 2, 1), 0, 0, 0, 0, None, None)
    assert got[-2] == (dt.date(2023, 12, 1), 2, 0, 0, 0, 0.0, 0.0)
    assert got[-1] == (d(1), 14, 4, 2, 1, 2000 / 14, 1000 / 14)
    # In the middle of a month the months at both ends are not whole.
    part = rows(Relations(src, Params(as_of=dt.date(2024, 1, 15))).monthly_safety_rates)
    assert (part[0][0], part[-1][0], len(part)) == (dt.date(2018, 2, 1), dt.date(2023, 12, 1), 71)


def test_dose_gaps_tell_missed_from_stopped(spark):
    orders = [
        (1, 0, jan(1, 8), jan(6, 8), 24),  # due up to the 5th: the next one would fall on its end
        (1, 0, jan(6, 9), jan(6, 9), 6),  # cancelled
        (2, 2, jan(10, 8), None, 48),  # runs until discharge on the 14th
        (2, 3, jan(10, 8), None, None),  # as needed
        (9, 4, jan(1, 8), None, 24),  # an unknown stay without doses
        (UNASSIGNED, 0, jan(1, 8), jan(9), 24),
    ]
    src = sources(spark, med_admin=MED_ADMIN * 2, med_order=orders)
    assert rows(Relations(src, Params()).nephrotoxin_dose_gaps) == [
        (1, "vancomycin", d(5), "missed"),
        (2, "acyclovir", d(11), "not_due"),
        (2, "gentamicin", d(11), "not_due"),
        (2, "ketorolac", d(11), "stopped"),
    ]


def test_drug_odds_minimise_the_penalised_likelihood(spark):
    flags = [(i % 2 == 0, i % 3 == 0, i % 5 == 0) for i in range(60)]
    pairs = spark.createDataFrame(
        [(i, *f) for i, f in enumerate([*flags, (True, True, True)])],
        "encounter_key long, vanc_flag boolean, piptazo_flag boolean, ag_flag boolean",
    )
    baseline = spark.createDataFrame([(i, 1.0 if i < 60 else None) for i in range(61)], "encounter_key long, baseline_scr_mgdl double")
    hurt = [i for i in range(60) if i % 6 == 0 or i % 7 == 1]
    aki = spark.createDataFrame([(i,) for i in hurt], "encounter_key long")
    found = {r["term"]: r for r in surveillance.aki_drug_odds(pairs, baseline, aki).collect()}
    x = [(1, v, t, a, v and t, v and a) for v, t, a in flags]
    b = [math.log(r["odds_ratio"]) for r in found.values()]
    left = [(i in hurt) - 1 / (1 + math.exp(-sum(c * e for c, e in zip(b, x[i])))) for i in range(60)]
    for k, (term, row) in enumerate(found.items()):
        assert row["encounters"] == sum(r[k] for r in x) and row["injured"] == sum(x[i][k] for i in hurt)
        # The slope is zero at the minimum; the intercept is not penalised.
        assert abs(sum(e * r[k] for e, r in zip(left, x)) - (b[k] if term != "intercept" else 0)) < 1e-6
    nobody = surveillance.aki_drug_odds(pairs, baseline, aki.limit(0)).collect()
    assert len(nobody) == 6 and all(r["odds_ratio"] is None and r["injured"] == 0 for r in nobody)
    assert {r["encounters"] for r in surveillance.aki_drug_odds(pairs.limit(0), baseline, aki).collect()} == {0}


def test_timeline_of_an_injured_encounter(spark):
    got = rows(Relations(sources(spark, med_admin=MED_ADMIN * 2), Params()).aki_case_timeline)
    assert [r[1] for r in got] == list(range(1, 13)) and {r[0] for r in got} == {1}
    assert got[0][2:] == (jan(1, 6), -3, "lab", "Creatinine", "0.50", "mg/dL")
    on_the_day = [r[2:] for r in got if r[3] == 0]
    assert on_the_day == [
        (jan(4), 0, "note", "NEPHROLOGY", "a" * 400, None),
        (jan(4), 0, "note", "Pediatric Nephrology", "b" * 400, None),
        (jan(4, 6), 0, "lab", "Creatinine", "1.10", "mg/dL"),
        (jan(4, 8), 0, "dose", "Vancomycin 1 g", None, None),
        (jan(4, 10), 0, "location", "PICU", None, None),
    ]


def test_urine_stages(spark):
    # Hours and millilitres of patients of 10 kg.
    charts = {
        1: dict.fromkeys(range(12), 0),
        2: dict.fromkeys(range(12), 4),
        3: dict.fromkeys(range(6), 4),
        4: dict.fromkeys(range(6), 5),
        5: dict.fromkeys(range(5), 0),
        6: dict.fromkeys((0, 1, 2, 4, 5, 6), 0),
        7: dict.fromkeys(range(6), 0),
        8: {h: 2 + h % 2 for h in range(24)},
    }
    charted = [(k, jan(2 + h // 24, h % 24, 5), ml, None if k == 7 else 10_000) for k, c in charts.items() for h, ml in c.items()]
    charted += [(3, jan(2, 3, 30), -4, 90_000), (4, jan(1), None, 10_000), (4, jan(30), 0, 10_000), (99, jan(2), 0, 10_000)]
    cohort = spark.createDataFrame(
        [(k, jan(1, 8), jan(4, 8)) for k in charts], "encounter_key long, first_dose_instant timestamp_ntz, last_dose_instant timestamp_ntz"
    )
    urine = staging.urine_stages(cohort, spark.createDataFrame(charted * 2, struct("urine_output")))
    assert dict(rows(urine.where("urine_stage IS NOT NULL"))) == {1: 3, 2: 2, 3: 1, 4: 0, 8: 3}
    stages = spark.createDataFrame([(1, 2), (5, 1), (50, 0)], "encounter_key long, kdigo_stage int")
    assert rows(staging.staging_with_urine_output(stages, urine))[0] == (1, 2, 3, 3)
    both = {r[0]: r[1:] for r in staging.staging_with_urine_output(stages, urine).collect()}
    assert both[5] == (1, None, 1) and both[50] == (0, None, 0) and both[2] == (None, 2, 2) and 7 not in both
