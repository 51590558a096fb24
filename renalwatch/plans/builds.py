"""Whole jobs that write their relations as lasting tables.

Each job computes its relations in dependency order and writes every one as
a new committed version (``renalwatch.sources.sinks``). Relations that later
ones depend on are re-read from the written table, so each is computed once
and the lineage of the next stage starts from files in the shared folder.
A stopped job is rerun as a whole: it writes a fresh run, and readers keep
seeing the last complete one until then.
"""

from __future__ import annotations

import datetime as dt
from typing import Callable

from pyspark.sql import DataFrame, SparkSession

from renalwatch.config import DEFAULT, Params
from renalwatch.plans import comparison, exposure, injury, monitoring, outcomes, staging, stewardship, waits
from renalwatch.relations import Relations
from renalwatch.sources import sinks
from renalwatch.sources.reader import Sources


class _Writer:
    def __init__(self, spark: SparkSession, root: str, p: Params, run_id: str | None):
        self.spark, self.root, self.p = spark, root, p
        self.run_id = run_id or sinks.new_run_id()
        self.written: list[tuple[str, int]] = []

    def put(self, name: str, df: DataFrame) -> DataFrame:
        table, n = sinks.publish(df, self.root, name, self.p.as_of, self.run_id)
        self.written.append((name, n))
        return table

    def work(self, name: str, df: DataFrame) -> DataFrame:
        """Keep an intermediate relation; it gets no lasting name and is not reported."""
        path = sinks.write_version(df, self.root, f"_work_{name}", self.p.as_of, self.run_id)
        return self.spark.read.schema(df.schema).parquet(path)

    def report(self, label: str) -> DataFrame:
        return self.spark.createDataFrame(self.written, f"{label} string, rows_written bigint")


def _core(w: _Writer, src: Sources, keep: Callable[[str], bool]) -> dict[str, DataFrame]:
    """The core relations; those not kept are computed but not written."""
    p = w.p
    made: dict[str, DataFrame] = {}

    def stage(name: str, df: DataFrame, needed_later: bool) -> DataFrame:
        if keep(name):
            made[name] = w.put(name, df)
        elif needed_later:
            made[name] = w.work(name, df)
        else:
            made[name] = df
        return made[name]

    summary = stage("daily_drug_summary", exposure.daily_drug_summary(src.med_admin, src.medication, p), True)
    days = stage("exposure_days", exposure.exposure_days(summary, p), True)
    episodes = stage("exposure_episodes", exposure.exposure_episodes(exposure.exposure_runs(days), p), True)
    # Labs are read once, to one row per encounter and day; baseline, injury and monitoring need no more.
    scr_days = w.work("creatinine_days", injury.creatinine_days(injury.creatinine_results(src.lab_result, src.lab_component, p)))
    lowest = scr_days.withColumnRenamed("day_min", "scr_mgdl")
    if keep("baseline_creatinine"):
        stage("baseline_creatinine", injury.baseline_creatinine(episodes, lowest, p), False)
    aki = stage("aki_events", injury.aki_from_days(episodes, scr_days, p), True)
    units = stage("unit_attribution", injury.unit_attribution(aki, src.location_event), True)
    stage("monitoring_compliance", monitoring.monitoring_compliance(episodes, lowest), True)
    stage("cohort_by_year", exposure.cohort_by_year(episodes), False)
    stage("exposure_duration", exposure.exposure_duration(episodes), False)
    stage("time_to_aki", injury.time_to_aki(episodes, aki), False)
    stage("aki_by_unit", injury.aki_by_unit(units), False)
    stage("aki_incidence", injury.aki_incidence(aki, episodes), False)
    return made


CORE_TABLES = (
    "daily_drug_summary", "exposure_days", "exposure_episodes", "baseline_creatinine", "aki_events",
    "unit_attribution", "monitoring_compliance", "cohort_by_year", "exposure_duration", "time_to_aki",
    "aki_by_unit", "aki_incidence",
)

STEWARDSHIP_TABLES = (
    "vanc_iv_starts", "nares_window_results", "nares_decision", "culture_window_results", "culture_72h",
    "vanc_appropriateness", "deescalation_eligibility",
)

STAGING_TABLES = (
    "recent_cohort", "cohort_labs", "creatinine_series", "series_baseline", "first_abnormal", "series_peak",
    "kdigo_stage", "notes_context", "aki_with_context",
)

REPORTS = (
    "monitoring_compliance", "cohort_by_year", "exposure_duration", "time_to_aki", "aki_by_unit",
    "aki_incidence", "vanc_appropriateness", "deescalation_eligibility", "exposure_distribution",
    "risky_pairs", "risky_pair_outcomes", "compliance_summary", "nares_negative_summary",
    "culture_negative_summary", "los_by_aki", "readmission_by_aki", "unit_hotspots", "aki_with_context",
)


def core_safety_build(src: Sources, root: str, p: Params = DEFAULT, run_id: str | None = None) -> DataFrame:
    """Doses and labs to episodes, injury, unit, monitoring and five reports,
    each written as a table. Returns (relation_name, rows_written)."""
    w = _Writer(src.spark, root, p, run_id)
    _core(w, src, lambda n: n in CORE_TABLES)
    return w.report("relation_name")


def _stewardship(w: _Writer, src: Sources, episodes: DataFrame, keep: Callable[[str], bool]) -> dict[str, DataFrame]:
    p = w.p
    made: dict[str, DataFrame] = {}

    def stage(name: str, df: DataFrame) -> DataFrame:
        made[name] = w.put(name, df) if keep(name) else w.work(name, df)
        return made[name]

    starts = stage("vanc_iv_starts", stewardship.vanc_iv_starts(src.med_admin, src.medication, p))
    if any(keep(n) for n in ("nares_window_results", "nares_decision", "culture_window_results", "culture_72h")):
        nares = stage("nares_window_results",
                      stewardship.nares_window_results(starts, src.lab_result, src.lab_component, p))
        decision = stage("nares_decision", stewardship.nares_decision(nares))
        cultures = stage("culture_window_results",
                         stewardship.culture_window_results(starts, src.lab_result, src.lab_component, p))
        flags = stage("culture_72h", stewardship.culture_72h(cultures))
        approp = stage("vanc_appropriateness", stewardship.vanc_appropriateness(episodes, decision, flags))
    else:
        # No window tables wanted: one pass over nares tests and cultures.
        evidence = stewardship.lab_evidence(starts, src.lab_result, src.lab_component, p)
        approp = stage("vanc_appropriateness", stewardship.vanc_appropriateness(episodes, evidence))
    stage("deescalation_eligibility", stewardship.deescalation_eligibility(approp))
    return made


def vanc_stewardship_build(src: Sources, root: str, p: Params = DEFAULT, run_id: str | None = None) -> DataFrame:
    """Vancomycin starts, nares and culture evidence, de-escalation flags and
    the eligibility report, each written as a table."""
    w = _Writer(src.spark, root, p, run_id)
    episodes = w.work("exposure_episodes", Relations(src, p).exposure_episodes)
    _stewardship(w, src, episodes, lambda n: True)
    return w.report("relation_name")


def _staging(w: _Writer, src: Sources, keep: Callable[[str], bool]) -> dict[str, DataFrame]:
    p = w.p
    made: dict[str, DataFrame] = {}

    def stage(name: str, df: DataFrame, needed_later: bool = True) -> DataFrame:
        if keep(name):
            made[name] = w.put(name, df)
        else:
            made[name] = w.work(name, df) if needed_later else df
        return made[name]

    cohort = stage("recent_cohort", staging.recent_cohort(src.med_admin, src.medication, p))
    labs = stage("cohort_labs", staging.cohort_labs(cohort, src.lab_result, src.lab_component, p))
    series = stage("creatinine_series", staging.creatinine_series(labs, cohort, p))
    stage("series_baseline", staging.series_baseline(series), False)
    stage("first_abnormal", staging.first_abnormal(series, p), False)
    stage("series_peak", staging.series_peak(series), False)
    stage_df = stage("kdigo_stage", staging.kdigo_stage(series, p))
    notes = stage("notes_context", staging.notes_context(cohort, src.note, src.note_text, src.date_dim, src.provider, p))
    stage("aki_with_context", staging.aki_with_context(stage_df, notes), False)
    return made


def kdigo_staging_build(src: Sources, root: str, p: Params = DEFAULT, run_id: str | None = None) -> DataFrame:
    """60-day cohort, creatinine series, stage and note context, each written as a table."""
    w = _Writer(src.spark, root, p, run_id)
    _staging(w, src, lambda n: n in STAGING_TABLES)
    return w.report("relation_name")


def publish_reports(src: Sources, root: str, p: Params = DEFAULT, run_id: str | None = None) -> DataFrame:
    """The eighteen lasting reports for one as_of, each a new committed version.

    Shared stages are written once under ``_work_`` names and read back; the
    reports are then written under their own names. Returns
    (report_name, rows_written) for the eighteen reports.
    """
    w = _Writer(src.spark, root, p, run_id)
    core = _core(w, src, lambda n: False)
    episodes, aki, units = core["exposure_episodes"], core["aki_events"], core["unit_attribution"]
    compliance = core["monitoring_compliance"]
    stew = _stewardship(w, src, episodes, lambda n: False)
    approp = stew["vanc_appropriateness"]
    stag = _staging(w, src, lambda n: False)
    pairs = w.work("risky_pairs", exposure.risky_pairs(episodes, src.med_admin, src.medication, p))
    reports = {
        "monitoring_compliance": compliance,
        "cohort_by_year": exposure.cohort_by_year(episodes),
        "exposure_duration": exposure.exposure_duration(episodes),
        "time_to_aki": injury.time_to_aki(episodes, aki),
        "aki_by_unit": injury.aki_by_unit(units),
        "aki_incidence": injury.aki_incidence(aki, episodes),
        "vanc_appropriateness": approp,
        "deescalation_eligibility": stew["deescalation_eligibility"],
        "exposure_distribution": exposure.exposure_distribution(episodes),
        "risky_pairs": pairs,
        "risky_pair_outcomes": outcomes.risky_pair_outcomes(pairs, aki),
        "compliance_summary": monitoring.compliance_summary(compliance),
        "nares_negative_summary": stewardship.nares_negative_summary(approp),
        "culture_negative_summary": stewardship.culture_negative_summary(approp),
        "los_by_aki": outcomes.los_by_aki(src.encounter, aki),
        "readmission_by_aki": outcomes.readmission_by_aki(outcomes.readmission_flags(src.encounter, p), aki),
        "unit_hotspots": injury.aki_by_unit(units),
        "aki_with_context": staging.aki_with_context(stag["kdigo_stage"], stag["notes_context"]),
    }
    for name in REPORTS:
        w.put(name, reports[name])
    return w.report("report_name")


def catalog_reports(src: Sources, root: str, p: Params = DEFAULT) -> DataFrame:
    """Publish the eighteen reports, then read each by its lasting name as a new session would.

    Returns (report_name, as_of, rows_read).
    """
    publish_reports(src, root, p)
    reader = src.spark.newSession()
    found = [(name, p.as_of, reader.table(name).count()) for name in REPORTS]
    return src.spark.createDataFrame(found, "report_name string, as_of date, rows_read bigint")


def matched_exposure_comparison(src: Sources, root: str, p: Params = DEFAULT, run_id: str | None = None) -> DataFrame:
    """Pair each exposed stay with a similar unexposed one, and write what the pairs show.

    Writes the pairs as ``matched_exposure_comparison``, how alike both groups
    are before and after as ``matched_balance``, and their length of stay and
    readmissions as ``matched_outcomes``. Returns the pairs: (encounter_key,
    exposed, score, match_key).
    """
    w = _Writer(src.spark, root, p, run_id)
    rel = Relations(src, p)
    stays = w.work("comparable_stays", comparison.comparable_stays(src.encounter, rel.creatinine_results, rel.exposure_episodes, p))
    matched = w.work("matched_stays", comparison.matched_stays(stays))
    w.put("matched_balance", comparison.balance(matched))
    w.put("matched_outcomes", comparison.matched_outcomes(matched, src.encounter, p))
    return w.put("matched_exposure_comparison", matched.selectExpr("encounter_key", "exposed = 1 AS exposed", "score", "match_key"))


def first_level_waits(src: Sources, root: str, p: Params = DEFAULT, run_id: str | None = None) -> DataFrame:
    """Waits for the first drug level: a stored summary per unit and month, and percentiles from these.

    Writes ``level_wait_courses`` (the courses that the summaries cover),
    ``level_wait_summaries`` and ``first_level_waits``, and returns the last.
    ``add_level_waits`` takes in later months.
    """
    w = _Writer(src.spark, root, p, run_id)
    return _level_waits(w, src, w.put("level_wait_courses", Relations(src, p).drug_level_monitoring), None)


def add_level_waits(
    src: Sources, root: str, month: dt.date, before: Params, p: Params = DEFAULT, run_id: str | None = None
) -> DataFrame:
    """Add the courses that began in ``month`` to the tables last written for ``before``.

    Reads doses of that month and levels from then on; earlier months are
    taken from their stored summaries. A course that is known from an earlier
    month is no new one. Run it when the month's levels are in.
    """
    w = _Writer(src.spark, root, p, run_id)
    known, summaries = (sinks.read_latest(src.spark, root, f"level_wait_{t}", before.as_of) for t in ("courses", "summaries"))
    after = (month.replace(day=1) + dt.timedelta(days=31)).replace(day=1)
    recent = src.replace(
        med_admin=src.med_admin.where(exposure.since("admin_ts", month.replace(day=1))).where(f"NOT ({exposure.since('admin_ts', after)})"),
        lab_result=src.lab_result.where(exposure.since("result_ts", month.replace(day=1))),
    )
    keys = ["encounter_key", "drug"]
    new = w.work("new_level_courses", Relations(recent, p).drug_level_monitoring.join(known.select(keys), keys, "left_anti"))
    w.put("level_wait_courses", known.unionByName(new))
    return _level_waits(w, src, new, summaries)


def _level_waits(w: _Writer, src: Sources, courses: DataFrame, earlier: DataFrame | None) -> DataFrame:
    summaries = waits.month_summaries(waits.level_waits(courses, src.location_event, w.p))
    stored = w.put("level_wait_summaries", summaries if earlier is None else earlier.unionByName(summaries))
    return w.put("first_level_waits", waits.wait_percentiles(stored))
