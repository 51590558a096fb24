"""Entry points: one function per named query, taking ``(spark, source_dir)``.

``source_dir`` holds one Parquet file per source table (``med_admin.parquet``
and so on). Every function reads the whole tables and returns a lazy
DataFrame; the build jobs also write their tables under the session's shared
work folder (``spark.checkpoint.dir``) and return what they wrote.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from renalwatch.config import DEFAULT, Params
from renalwatch.plans import builds
from renalwatch.relations import Relations
from renalwatch.session import work_dir
from renalwatch.sources.checks import source_checks as _source_checks
from renalwatch.sources.reader import Sources, rows_read
from renalwatch.sources.schemas import TABLES
from renalwatch.streaming import continuous


def _params(as_of: dt.date | str | None) -> Params:
    return DEFAULT if as_of is None else DEFAULT.with_as_of(as_of)


def _rel(spark: SparkSession, source_dir: str, as_of=None) -> Relations:
    return Relations.at(spark, source_dir, _params(as_of))


def tables_root(spark: SparkSession) -> str:
    """Where the build jobs write their lasting tables."""
    return f"{work_dir(spark)}/tables"


# -- sources ------------------------------------------------------------
def load_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows read per source table under the declared schemas (ten rows)."""
    return rows_read(Sources.at(spark, source_dir))


def source_checks(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Repeated rows, orphan keys, missing values and unparsable creatinine."""
    return _source_checks(Sources.at(spark, source_dir), _params(as_of))


# -- exposure -----------------------------------------------------------
def medication_doses(spark, source_dir, as_of=None):
    return _rel(spark, source_dir, as_of).medication_doses


def daily_drug_summary(spark, source_dir, as_of=None):
    return _rel(spark, source_dir, as_of).daily_drug_summary


def exposure_days(spark, source_dir, as_of=None):
    return _rel(spark, source_dir, as_of).exposure_days


def exposure_runs(spark, source_dir, as_of=None):
    return _rel(spark, source_dir, as_of).exposure_runs


def exposure_episodes(spark, source_dir, as_of=None):
    return _rel(spark, source_dir, as_of).exposure_episodes


def cohort_by_year(spark, source_dir, as_of=None):
    return _rel(spark, source_dir, as_of).cohort_by_year


def exposure_duration(spark, source_dir, as_of=None):
    return _rel(spark, source_dir, as_of).exposure_duration


def exposure_distribution(spark, source_dir, as_of=None):
    return _rel(spark, source_dir, as_of).exposure_distribution


def risky_pairs(spark, source_dir, as_of=None):
    return _rel(spark, source_dir, as_of).risky_pairs


# -- injury -------------------------------------------------------------
def creatinine_results(spark, source_dir, as_of=None):
    return _rel(spark, source_dir, as_of).creatinine_results


def baseline_creatinine(spark, source_dir, as_of=None):
    return _rel(spark, source_dir, as_of).baseline_creatinine


def risk_window_creatinine(spark, source_dir, as_of=None):
    return _rel(spark, source_dir, as_of).risk_window_creatinine


def classify_creatinine(spark, source_dir, as_of=None):
    return _rel(spark, source_dir, as_of).classify_creatinine


def aki_events(spark, source_dir, as_of=None):
    return _rel(spark, source_dir, as_of).aki_events


def unit_attribution(spark, source_dir, as_of=None):
    return _rel(spark, source_dir, as_of).unit_attribution


def time_to_aki(spark, source_dir, as_of=None):
    return _rel(spark, source_dir, as_of).time_to_aki


def aki_by_unit(spark, source_dir, as_of=None):
    return _rel(spark, source_dir, as_of).aki_by_unit


def unit_hotspots(spark, source_dir, as_of=None):
    return _rel(spark, source_dir, as_of).unit_hotspots


def aki_incidence(spark, source_dir, as_of=None):
    return _rel(spark, source_dir, as_of).aki_incidence


# -- monitoring ---------------------------------------------------------
def expected_monitoring_days(spark, source_dir, as_of=None):
    return _rel(spark, source_dir, as_of).expected_monitoring_days


def observed_monitoring_days(spark, source_dir, as_of=None):
    return _rel(spark, source_dir, as_of).observed_monitoring_days


def missed_monitoring_days(spark, source_dir, as_of=None):
    """Risk-window days with no creatinine result, per exposed encounter."""
    return _rel(spark, source_dir, as_of).missed_monitoring_days


def monitoring_worklist(spark, source_dir, as_of=None):
    """Encounters in a risk window on the as_of day with no creatinine in the last two days."""
    return _rel(spark, source_dir, as_of).monitoring_worklist


def monitoring_gaps_by_unit(spark, source_dir, as_of=None):
    """Creatinine monitoring of risk-window days per hospital unit, most missed first."""
    return _rel(spark, source_dir, as_of).monitoring_gaps_by_unit


def monitoring_compliance(spark, source_dir, as_of=None):
    return _rel(spark, source_dir, as_of).monitoring_compliance


def compliance_summary(spark, source_dir, as_of=None):
    return _rel(spark, source_dir, as_of).compliance_summary


# -- stewardship --------------------------------------------------------
def vanc_iv_starts(spark, source_dir, as_of=None):
    return _rel(spark, source_dir, as_of).vanc_iv_starts


def nares_window_results(spark, source_dir, as_of=None):
    return _rel(spark, source_dir, as_of).nares_window_results


def nares_decision(spark, source_dir, as_of=None):
    return _rel(spark, source_dir, as_of).nares_decision


def culture_window_results(spark, source_dir, as_of=None):
    return _rel(spark, source_dir, as_of).culture_window_results


def culture_72h(spark, source_dir, as_of=None):
    return _rel(spark, source_dir, as_of).culture_72h


def vanc_appropriateness(spark, source_dir, as_of=None):
    return _rel(spark, source_dir, as_of).vanc_appropriateness


def deescalation_eligibility(spark, source_dir, as_of=None):
    return _rel(spark, source_dir, as_of).deescalation_eligibility


def nares_negative_summary(spark, source_dir, as_of=None):
    return _rel(spark, source_dir, as_of).nares_negative_summary


def culture_negative_summary(spark, source_dir, as_of=None):
    return _rel(spark, source_dir, as_of).culture_negative_summary


# -- outcomes -----------------------------------------------------------
def risky_pair_outcomes(spark, source_dir, as_of=None):
    return _rel(spark, source_dir, as_of).risky_pair_outcomes


def los_by_aki(spark, source_dir, as_of=None):
    return _rel(spark, source_dir, as_of).los_by_aki


def exposure_burden_by_drug(spark, source_dir, as_of=None):
    """Exposure days per nephrotoxin and unit, with injured encounters, largest first."""
    return _rel(spark, source_dir, as_of).exposure_burden_by_drug


def readmission_flags(spark, source_dir, as_of=None):
    return _rel(spark, source_dir, as_of).readmission_flags


def readmission_by_aki(spark, source_dir, as_of=None):
    return _rel(spark, source_dir, as_of).readmission_by_aki


# -- staging ------------------------------------------------------------
def recent_cohort(spark, source_dir, as_of=None):
    return _rel(spark, source_dir, as_of).recent_cohort


def cohort_labs(spark, source_dir, as_of=None):
    return _rel(spark, source_dir, as_of).cohort_labs


def creatinine_series(spark, source_dir, as_of=None):
    return _rel(spark, source_dir, as_of).creatinine_series


def series_baseline(spark, source_dir, as_of=None):
    return _rel(spark, source_dir, as_of).series_baseline


def series_peak(spark, source_dir, as_of=None):
    return _rel(spark, source_dir, as_of).series_peak


def first_abnormal(spark, source_dir, as_of=None):
    return _rel(spark, source_dir, as_of).first_abnormal


def kdigo_stage(spark, source_dir, as_of=None):
    return _rel(spark, source_dir, as_of).kdigo_stage


def kdigo_stage_scale0(spark, source_dir, as_of=None):
    """Staging with creatinine parsed to whole numbers (rounded half up); a
    zero baseline then makes any positive peak stage 3."""
    rel = _rel(spark, source_dir, as_of)
    return rel.with_params(replace(rel.p, scr_scale=0)).kdigo_stage


def notes_context(spark, source_dir, as_of=None):
    return _rel(spark, source_dir, as_of).notes_context


def aki_with_context(spark, source_dir, as_of=None):
    return _rel(spark, source_dir, as_of).aki_with_context


def aki_recovery(spark, source_dir, as_of=None):
    """How long creatinine stayed raised after each injury, and when it came back down."""
    return _rel(spark, source_dir, as_of).aki_recovery


def drug_level_monitoring(spark, source_dir, as_of=None):
    """Whether courses of drugs that need level checks had one, how soon and how high."""
    return _rel(spark, source_dir, as_of).drug_level_monitoring


def monthly_safety_rates(spark, source_dir, as_of=None):
    """Nephrotoxin exposures and kidney injuries per 1,000 patient days, month by month."""
    return _rel(spark, source_dir, as_of).monthly_safety_rates


def nephrotoxin_dose_gaps(spark, source_dir, as_of=None):
    """Days without a dose in courses of nephrotoxic drugs: missed, not due or stopped."""
    return _rel(spark, source_dir, as_of).nephrotoxin_dose_gaps


def aki_drug_odds(spark, source_dir, as_of=None):
    """Odds ratios of kidney injury for risky drugs and pairs over all exposed encounters."""
    return _rel(spark, source_dir, as_of).aki_drug_odds


def aki_case_timeline(spark, source_dir, as_of=None):
    """Doses, renal labs, unit moves and notes of every injured encounter in one timeline."""
    return _rel(spark, source_dir, as_of).aki_case_timeline


def staging_with_urine_output(spark, source_dir, as_of=None):
    """Injury stage of the 60-day cohort by creatinine and urine output."""
    return _rel(spark, source_dir, as_of).staging_with_urine_output


def unit_injury_alarms(spark, source_dir, as_of=None):
    """Weeks in which kidney injuries exceeded a hospital unit's own past rate."""
    return _rel(spark, source_dir, as_of).unit_injury_alarms


def time_to_injury_by_drug(spark, source_dir, as_of=None):
    """Share of exposed encounters still free of kidney injury, day by day, for each nephrotoxic drug."""
    return _rel(spark, source_dir, as_of).time_to_injury_by_drug


def aki_named_in_notes(spark, source_dir, as_of=None):
    """Encounters whose notes name kidney injury or whose labs show one."""
    return _rel(spark, source_dir, as_of).aki_named_in_notes


def copied_forward_notes(spark, source_dir, as_of=None):
    """Notes that repeat passages of the same patient's earlier notes."""
    return _rel(spark, source_dir, as_of).copied_forward_notes


def creatinine_turning_points(spark, source_dir, as_of=None):
    """Days on which an encounter's creatinine moved to a lasting new level."""
    return _rel(spark, source_dir, as_of).creatinine_turning_points


def dose_timing(spark, source_dir, as_of=None):
    """Every due time of an ordered nephrotoxic dose with the dose that served it."""
    return _rel(spark, source_dir, as_of).dose_timing


# -- stays --------------------------------------------------------------
def mrsa_contacts(spark, source_dir, as_of=None):
    """Patients who shared a unit with an MRSA-positive patient, and for how long."""
    return _rel(spark, source_dir, as_of).mrsa_contacts


def care_spells(spark, source_dir, as_of=None):
    """Overlapping or adjoining stays of each patient, joined into continuous care."""
    return _rel(spark, source_dir, as_of).care_spells


# -- builds -------------------------------------------------------------
def core_safety_build(spark, source_dir, as_of=None, root: str | None = None):
    return builds.core_safety_build(Sources.at(spark, source_dir), root or tables_root(spark), _params(as_of))


def vanc_stewardship_build(spark, source_dir, as_of=None, root: str | None = None):
    return builds.vanc_stewardship_build(Sources.at(spark, source_dir), root or tables_root(spark), _params(as_of))


def kdigo_staging_build(spark, source_dir, as_of=None, root: str | None = None):
    return builds.kdigo_staging_build(Sources.at(spark, source_dir), root or tables_root(spark), _params(as_of))


def publish_reports(spark, source_dir, as_of=None, root: str | None = None):
    return builds.publish_reports(Sources.at(spark, source_dir), root or tables_root(spark), _params(as_of))


def matched_exposure_comparison(spark, source_dir, as_of=None, root: str | None = None):
    """Exposed stays paired with similar unexposed ones; also writes balance and outcomes of the pairs."""
    return builds.matched_exposure_comparison(Sources.at(spark, source_dir), root or tables_root(spark), _params(as_of))


def first_level_waits(spark, source_dir, as_of=None, root: str | None = None):
    """Median and 90th percentile wait for the first drug level, per unit, month and year."""
    return builds.first_level_waits(Sources.at(spark, source_dir), root or tables_root(spark), _params(as_of))


def catalog_reports(spark, tables: dict[str, str] | None = None, as_of=None, root: str | None = None):
    """The reports from and to the catalog: ``tables`` gives the catalog name of
    a source table where it differs from its own, and each report can then be
    read by its name in any session of the catalog."""
    names = {t: t for t in TABLES} | (tables or {})
    src = Sources.of(spark, **{t: spark.table(name) for t, name in names.items()})
    return builds.catalog_reports(src, root or tables_root(spark), _params(as_of))


# -- streaming ----------------------------------------------------------
def streaming_daily_drug_summary(spark, source_dir, as_of=None):
    """Run the dose table as a stream to its end; returns ``exposure_days``."""
    p = _params(as_of)
    root = continuous.stream_root(
        spark, work_dir(spark), "daily_drug_summary", source_dir, ("med_admin",), ("medication",), p
    )
    medication = Sources.at(spark, source_dir).medication
    return continuous.daily_summary_stream(spark, source_dir, medication, root, p)


def streaming_aki_alerts(spark, source_dir, as_of=None):
    """Run the dose and lab tables as streams to their end; returns the current
    injury row of every injured encounter."""
    p = _params(as_of)
    root = continuous.stream_root(
        spark, work_dir(spark), "aki_alerts", source_dir, ("med_admin", "lab_result"), ("medication", "lab_component"), p
    )
    src = Sources.at(spark, source_dir)
    return continuous.aki_alert_stream(spark, source_dir, src.medication, src.lab_component, root, p)
