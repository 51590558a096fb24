"""Invariants on the odd tables (NULLs, repeated rows, repeated keys)."""

import pytest

from conftest import data_dir
from renalwatch import Relations


@pytest.fixture(scope="module")
def rel(spark):
    return Relations.at(spark, data_dir("odd"))


def test_episodes_of_an_encounter_are_disjoint(rel):
    eps = sorted((r[0], r[1], r[2]) for r in rel.exposure_episodes.collect())
    for (k1, _, e1), (k2, s2, _) in zip(eps, eps[1:]):
        if k1 == k2:
            assert s2 > e1


def test_observed_never_exceeds_expected(rel):
    for r in rel.monitoring_compliance.collect():
        assert 0 <= r["observed_days"] <= r["expected_days"]
        assert 0.0 <= r["pct_compliance"] <= 100.0


def test_injured_encounters_are_exposed(rel):
    exposed = {r[0] for r in rel.exposure_episodes.select("encounter_key").collect()}
    injured = {r[0] for r in rel.aki_events.collect()}
    assert injured <= exposed
    assert sum(r["naki_count"] for r in rel.aki_by_unit.collect()) == len(injured)


def test_stage_bounds_and_keys(rel):
    stages = rel.kdigo_stage.collect()
    assert {r["kdigo_stage"] for r in stages} <= {0, 1, 2, 3}
    assert len({r[0] for r in stages}) == len(stages)


def _snapshot(rel):
    return sorted(map(repr, (tuple(r) for r in rel.aki_events.collect())))


def test_time_zone_and_partitioning_change_nothing(spark):
    base = _snapshot(Relations.at(spark, data_dir("odd")))
    tz, parts = spark.conf.get("spark.sql.session.timeZone"), spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        assert _snapshot(Relations.at(spark, data_dir("odd"))) == base
    finally:
        spark.conf.set("spark.sql.session.timeZone", tz)
        spark.conf.set("spark.sql.shuffle.partitions", parts)


def test_input_order_changes_nothing(spark):
    from renalwatch.sources.reader import Sources
    d = data_dir("odd")
    src = Sources.at(spark, d)
    shuffled = src.replace(
        med_admin=src.raw("med_admin").orderBy("admin_ts", ascending=False),
        lab_result=src.raw("lab_result").repartition(5),
    )
    assert _snapshot(Relations(shuffled)) == _snapshot(Relations(src))


def test_views_serve_sql(spark, rel):
    rel.register_views(["aki_events", "exposure_episodes"])
    n = spark.sql("SELECT count(*) FROM aki_events a JOIN exposure_episodes e USING (encounter_key)").first()[0]
    assert n == rel.time_to_aki.count()


def test_monitoring_gaps_by_unit_against_brute_force(rel):
    """The unit report recomputed in Python from the relations it builds on."""
    left = {r["encounter_key"]: r["discharge_ts"] for r in rel.sources.encounter.collect()}
    window = {
        (enc, day)
        for enc, day in rel.expected_monitoring_days.collect()
        if enc != 7000001 and (left.get(enc) is None or day <= left[enc].date())
    }
    seen = {(r[0], r[1]) for r in rel.creatinine_results.collect()}
    events = {}
    for r in rel.sources.location_event.collect():
        if r["unit_name"] is not None:
            events.setdefault(r["encounter_key"], []).append((r["event_ts"], r["unit_name"].strip().upper()))
    want = {}
    for enc, day in window:
        before = [e for e in events.get(enc, []) if e[0].date() <= day]
        unit = max(before)[1] if before else None
        encs, n, hit = want.setdefault(unit, (set(), 0, 0))
        encs.add(enc)
        want[unit] = (encs, n + 1, hit + ((enc, day) in seen))
    got = rel.monitoring_gaps_by_unit.collect()
    assert {r["unit"]: (r["encounters"], r["window_days"], r["monitored_days"]) for r in got} == {
        u: (len(e), n, h) for u, (e, n, h) in want.items()
    }
    assert all(r["missed_days"] == r["window_days"] - r["monitored_days"] for r in got)
    assert [r["missed_days"] for r in got] == sorted((r["missed_days"] for r in got), reverse=True)
