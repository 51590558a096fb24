"""Matched comparison: the model, the pairs and what is written about them, on made-up rows."""

import datetime as dt
import math
import random

import numpy as np
import pytest

from golden import jan, sources
from renalwatch import Params
from renalwatch.operators import matching
from renalwatch.operators.logistic import fit, log_odds
from renalwatch.plans import builds, comparison


def test_coefficients_minimise_the_penalised_likelihood(spark):
    rng = np.random.default_rng(1)
    x = rng.standard_normal((400, 2)) * (1, 30)
    y = (rng.random(400) < 1 / (1 + np.exp(1 - x[:, 0] - x[:, 1] / 20))).astype(int)
    rows = spark.createDataFrame([(float(a), float(b), int(c)) for (a, b), c in zip(x, y)], "a double, b double, hit int")
    found = fit(rows, ["a", "b"], "hit")
    left = y - 1 / (1 + np.exp(-found[0] - x @ found[1:]))
    # The slope is zero at the minimum; the intercept is not penalised.
    assert np.allclose([left.sum(), *(x.T @ left - found[1:])], 0, atol=1e-6)
    scored = [r[0] for r in rows.selectExpr(log_odds(["a", "b"], found.tolist())).collect()]
    assert np.allclose(scored, found[0] + x @ found[1:])


@pytest.mark.parametrize("part_rows", [7, 1000])
def test_pairs_lie_within_the_caliper_and_none_is_missed(spark, monkeypatch, part_rows):
    monkeypatch.setattr(matching, "PART_ROWS", part_rows)  # so that large groups are numbered in parts
    rng = random.Random(3)
    values = [(i, rng.random() < 0.3, rng.choice([0.0, 0.25, rng.gauss(0, 2), rng.gauss(0, 40)])) for i in range(600)]
    rows = spark.createDataFrame(values, "id long, first boolean, value double")
    found = dict(tuple(r) for r in matching.match_within(rows, "id", "first", "value", 0.5).collect())
    side, value = {i: s for i, s, _ in values}, {i: v for i, _, v in values}
    assert len(found) > 200
    for a, b in found.items():
        assert found[b] == a and side[a] != side[b] and abs(value[a] - value[b]) <= 0.5
    alone = [i for i in side if i not in found]
    assert all(abs(value[a] - value[b]) >= 0.49 for a in alone for b in alone if side[a] and not side[b])


def test_comparison_job(spark, scratch):
    # Made up: even stays are exposed for three days, every fifth patient comes twice.
    rng = random.Random(6)
    start = {k: jan(1 + k % 9, k % 24) for k in range(1, 81)}
    stays = [(k, None if k == 80 else k % 64, t, t + dt.timedelta(days=1 + k % 5), "Inpatient" if k % 3 else "Emergency") for k, t in start.items()]
    stays += [(7000001, None, jan(1), None, "Inpatient"), (90, 1, dt.datetime(2010, 1, 1), None, "Inpatient"), (91, 1, jan(1), None, None)]
    doses = [(k, 0, t + dt.timedelta(days=n)) for k, t in start.items() if k % 2 == 0 for n in range(3)]
    labs = [(k, 0, t + dt.timedelta(days=n), f"{rng.uniform(0.3, 2):.2f}", None, "mg/dL") for k, t in start.items() for n in (0, 1)]
    labs += [(k, 0, start[k], "9.9", None, "mg/dL") for k in (1, 2)] + [(91, 0, jan(1), "-1", None, None), (90, 0, jan(1), "1", None, None)]
    src = sources(spark, encounter=[s[:4] for s in stays], med_admin=doses, lab_result=labs)
    schema = "encounter_key long, patient_key long, admission_ts timestamp_ntz, discharge_ts timestamp_ntz, encounter_class string"
    src = src.replace(encounter=spark.createDataFrame(stays, schema))
    rows = {r["encounter_key"]: r for r in builds.matched_exposure_comparison(src, scratch, Params()).collect()}
    assert rows.keys() == start.keys() and all(r["exposed"] == (k % 2 == 0) for k, r in rows.items())

    visits = {k: sum(s[1] is not None and s[1] == p and s[2] < t for s in stays) for k, p, t, *_ in stays}
    terms = {r["encounter_key"]: r for r in spark.read.parquet(f"{scratch}/_work_comparable_stays/as_of=2024-02-01/*").collect()}
    lowest = {k: min(float(v[3]) for v in labs if v[0] == k and v[2].date() == t.date()) for k, t in start.items()}
    for k, r in terms.items():
        want = (math.log(lowest[k]), math.log(1 + visits[k]), 4.0, float(k % 3 > 0))
        assert np.allclose([r[t] for t in comparison.TERMS], want)

    paired = [r for r in rows.values() if r["match_key"]]
    assert paired and all(rows[r["match_key"]]["match_key"] == r["encounter_key"] for r in paired)
    outcomes = {r["exposed"]: r for r in spark.table("matched_outcomes").collect()}
    for side in (True, False):
        own = [r["encounter_key"] for r in paired if r["exposed"] == side]
        assert outcomes[side]["stays"] == len(own) and math.isclose(outcomes[side]["avg_los_days"], np.mean([1 + k % 5 for k in own]))
    before = {r["term"]: r for r in spark.table("matched_balance").where("stage = 'before'").collect()}
    assert math.isclose(before["inpatient"]["exposed_mean"], np.mean([k % 3 > 0 for k in start if k % 2 == 0]))
    assert spark.table("matched_balance").count() == 8


def test_no_scores_without_both_groups(spark, scratch):
    src = sources(spark, med_admin=[])
    rows = builds.matched_exposure_comparison(src, scratch, Params()).collect()
    assert sorted(tuple(r) for r in rows) == [(1, False, None, None), (2, False, None, None)]
