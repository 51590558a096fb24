"""Whole jobs write committed table versions; reruns give identical tables."""

import os

from golden import sources
from renalwatch import Params, Relations
from renalwatch.plans import builds
from renalwatch.sources import sinks


def table_rows(df):
    return sorted(map(repr, (tuple(r) for r in df.collect())))


def test_core_build_writes_every_relation(spark, scratch):
    src = sources(spark)
    p = Params()
    report = {r[0]: r[1] for r in builds.core_safety_build(src, scratch, p).collect()}
    assert sorted(report) == sorted(builds.CORE_TABLES)
    rel = Relations(src, p)
    for name, n in report.items():
        assert n == rel.relation(name).count(), name
        assert sinks.read_latest(spark, scratch, name, p.as_of).count() == n
    assert os.path.isdir(os.path.join(scratch, "aki_events", f"as_of={p.as_of.isoformat()}"))


def test_rerun_gives_identical_tables(spark, scratch):
    src = sources(spark)
    p = Params()
    builds.kdigo_staging_build(src, scratch, p, run_id="20240101T000000000000-aaaaaaaa")
    first = {n: table_rows(sinks.read_latest(spark, scratch, n, p.as_of)) for n in builds.STAGING_TABLES}
    builds.kdigo_staging_build(src, scratch, p, run_id="20240101T000000000001-bbbbbbbb")
    assert len(sinks.committed_runs(spark, scratch, "kdigo_stage", p.as_of)) == 2
    second = {n: table_rows(sinks.read_latest(spark, scratch, n, p.as_of)) for n in builds.STAGING_TABLES}
    assert first == second


def test_uncommitted_run_is_never_read(spark, scratch):
    src = sources(spark)
    p = Params()
    builds.vanc_stewardship_build(src, scratch, p, run_id="20240101T000000000000-aaaaaaaa")
    half = sinks.version_path(scratch, "vanc_iv_starts", p.as_of, "20991231T000000000000-cccccccc")
    os.makedirs(half)
    runs = sinks.committed_runs(spark, scratch, "vanc_iv_starts", p.as_of)
    assert len(runs) == 1 and runs[0].endswith("aaaaaaaa")


def test_publish_reports(spark, scratch):
    src = sources(spark)
    report = dict(tuple(r) for r in builds.publish_reports(src, scratch, Params()).collect())
    assert sorted(report) == sorted(builds.REPORTS)
    assert report["aki_incidence"] == 1 and report["deescalation_eligibility"] == 1
    assert report["vanc_appropriateness"] == 3 and report["aki_with_context"] == 2
