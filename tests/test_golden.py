"""Hand-worked results on three encounters, one relation at a time."""

from decimal import Decimal

import pytest

from golden import d, jan, sources
from renalwatch import Params, Relations


@pytest.fixture(scope="module")
def rel(spark):
    return Relations(sources(spark), Params())


@pytest.fixture(scope="module")
def rel0(spark):
    return Relations(sources(spark), Params(scr_scale=0))


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_daily_summary_and_rule(rel):
    got = rows(rel.exposure_days)
    assert len(got) == 8
    meets = sorted((r[0], r[1]) for r in got if r[5])
    assert meets == [(1, d(3)), (1, d(4)), (2, d(10)), (2, d(12))]
    assert [r[2] for r in got if r[0] == 2 and r[1] == d(10)] == [3]


def test_episodes(rel):
    assert rows(rel.exposure_episodes) == [
        (1, d(3), d(4), d(6)), (2, d(10), d(10), d(12)), (2, d(12), d(12), d(14))
    ]


def test_baseline_and_injury(rel):
    assert rows(rel.baseline_creatinine) == [(1, 0.5, "lowest_6mo"), (2, 0.4, "lowest_6mo")]
    assert rows(rel.aki_events) == [(1, d(4), 1.1, "50pct")]
    assert rows(rel.unit_attribution) == [(1, d(4), "PICU")]


def test_monitoring(rel):
    assert rows(rel.monitoring_compliance) == [(1, 4, 3, 75.0), (2, 6, 3, 50.0)]
    assert rows(rel.compliance_summary) == [(62.5, 2, 2)]
    assert rows(rel.missed_monitoring_days) == [(1, d(6)), (2, d(11)), (2, d(13)), (2, d(14))]


def test_core_reports(rel):
    assert rows(rel.cohort_by_year) == [(2024, 2)]
    assert rows(rel.exposure_duration) == [(1, 2), (2, 1), (2, 1)]
    assert rows(rel.time_to_aki) == [(1, 1)]
    assert rows(rel.aki_by_unit) == [("PICU", 1)]
    assert rows(rel.unit_hotspots) == [("PICU", 1)]
    assert rows(rel.aki_incidence) == [(1, 3)]
    assert rows(rel.exposure_distribution) == [(1, 1), (2, 1)]


def test_stewardship(rel):
    assert rows(rel.vanc_iv_starts) == [(1, d(1))]
    nares = rows(rel.nares_window_results)
    assert len(nares) == 5
    assert [r for r in nares if r[4] or r[5]] == [(1, d(1), "mrsa pcr nares", "not detected", 1, 1)]
    assert rows(rel.nares_decision) == [(1, 1, 1)]
    assert rows(rel.culture_72h) == [(1, 0, 1, 1)]
    assert rows(rel.vanc_appropriateness) == [
        (1, d(3), 1, 1, 1, 0, 1, 1, 1),
        (2, d(10), 0, 0, 0, 0, 0, 0, 0),
        (2, d(12), 0, 0, 0, 0, 0, 0, 0),
    ]
    assert rows(rel.deescalation_eligibility) == [(3, 1, 1, 33.3, 33.3)]
    assert rows(rel.nares_negative_summary) == [(3, 1, 1)]
    assert rows(rel.culture_negative_summary) == [(3, 1, 1, 1)]


def test_outcomes(rel):
    assert rows(rel.risky_pairs) == [(1, True, True, False), (2, False, False, True)]
    assert rows(rel.risky_pair_outcomes) == [(1, True, True, False, 1), (2, False, False, True, 0)]
    assert rows(rel.los_by_aki) == [("AKI", 6.0), ("No AKI", 3.5)]
    assert rows(rel.readmission_by_aki) == [("AKI", 1, 1), ("No AKI", 2, 0)]


def test_staging(rel, rel0):
    assert rows(rel.recent_cohort) == [(1, jan(1, 8), jan(4, 8)), (2, jan(10, 8), jan(12, 8))]
    assert len(rel.cohort_labs.collect()) == 6
    assert len(rel.creatinine_series.collect()) == 6
    assert rows(rel.first_abnormal) == [(1, jan(5, 6)), (2, jan(10, 6))]
    assert rows(rel.kdigo_stage) == [
        (1, Decimal("0.5"), Decimal("1.1"), 2), (2, Decimal("0.45"), Decimal("35.36"), 3)
    ]
    assert rows(rel0.kdigo_stage) == [(1, Decimal(1), Decimal(1), 0), (2, Decimal(0), Decimal(35), 3)]
    notes = rows(rel.notes_context)
    assert notes == [(1, d(4), 1, "Physician", "NEPHROLOGY", "a" * 400)]
    ctx = rows(rel.aki_with_context)
    assert [(r[0], r[4], r[5]) for r in ctx] == [(1, d(4), "NEPHROLOGY"), (2, None, None)]


def test_monitoring_days_and_doses(rel):
    assert rows(rel.expected_monitoring_days) == [(1, d(x)) for x in (3, 4, 5, 6)] + [(2, d(x)) for x in (10, 11, 12, 12, 13, 14)]
    assert rows(rel.observed_monitoring_days) == [(1, d(3)), (1, d(4)), (1, d(5)), (2, d(10)), (2, d(12))]
    assert rel.medication_doses.count() == 13


def test_series_ends(rel):
    # The staging series takes numbers as they are, micromolar ones too.
    assert {r[0]: float(r[1]) for r in rel.series_baseline.collect()} == {1: 0.5, 2: 0.45}
    assert {r[0]: float(r[1]) for r in rel.series_peak.collect()} == {1: 1.1, 2: 35.36}
