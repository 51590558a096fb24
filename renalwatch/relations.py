"""All named relations of the project, wired to one set of sources.

``Relations`` builds each relation lazily from the source tables and caches
the DataFrame, so the relations that several reports share (episodes,
creatinine, injuries, the staging cohort) are planned once per instance.
Nothing runs until an action; a relation that Spark plans twice within one
query is still read once, as the planner reuses identical exchanges.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from renalwatch.config import DEFAULT, Params
from renalwatch.plans import (
    alarms,
    copied,
    exposure,
    injury,
    monitoring,
    notes,
    outcomes,
    staging,
    stays,
    stewardship,
    surveillance,
    survival,
    timing,
    turning,
)
from renalwatch.sources.reader import Sources


class Relations:
    def __init__(self, sources: Sources, params: Params = DEFAULT):
        self.sources = sources
        self.p = params

    @classmethod
    def at(cls, spark: SparkSession, root: str, params: Params = DEFAULT) -> "Relations":
        return cls(Sources.at(spark, root), params)

    def with_params(self, params: Params) -> "Relations":
        return Relations(self.sources, params)

    # -- exposure -------------------------------------------------------
    @cached_property
    def medication_doses(self) -> DataFrame:
        return exposure.medication_doses(self.sources.med_admin, self.sources.medication)

    @cached_property
    def daily_drug_summary(self) -> DataFrame:
        return exposure.daily_drug_summary(self.sources.med_admin, self.sources.medication, self.p)

    @cached_property
    def exposure_days(self) -> DataFrame:
        return exposure.exposure_days(self.daily_drug_summary, self.p)

    @cached_property
    def exposure_runs(self) -> DataFrame:
        return exposure.exposure_runs(self.exposure_days)

    @cached_property
    def exposure_episodes(self) -> DataFrame:
        return exposure.exposure_episodes(self.exposure_runs, self.p)

    @cached_property
    def cohort_by_year(self) -> DataFrame:
        return exposure.cohort_by_year(self.exposure_episodes)

    @cached_property
    def exposure_duration(self) -> DataFrame:
        return exposure.exposure_duration(self.exposure_episodes)

    @cached_property
    def exposure_distribution(self) -> DataFrame:
        return exposure.exposure_distribution(self.exposure_episodes)

    @cached_property
    def risky_pairs(self) -> DataFrame:
        return exposure.risky_pairs(self.exposure_episodes, self.sources.med_admin, self.sources.medication, self.p)

    # -- injury ---------------------------------------------------------
    @cached_property
    def creatinine_results(self) -> DataFrame:
        return injury.creatinine_results(self.sources.lab_result, self.sources.lab_component, self.p)

    @cached_property
    def baseline_creatinine(self) -> DataFrame:
        return injury.baseline_creatinine(self.exposure_episodes, self.creatinine_results, self.p)

    @cached_property
    def risk_window_creatinine(self) -> DataFrame:
        return injury.risk_window_creatinine(self.exposure_episodes, self.creatinine_results)

    @cached_property
    def classify_creatinine(self) -> DataFrame:
        return injury.classify_creatinine(self.risk_window_creatinine, self.baseline_creatinine, self.p)

    @cached_property
    def aki_events(self) -> DataFrame:
        return injury.aki_from_sources(self.exposure_episodes, self.creatinine_results, self.p)

    @cached_property
    def unit_attribution(self) -> DataFrame:
        return injury.unit_attribution(self.aki_events, self.sources.location_event)

    @cached_property
    def time_to_aki(self) -> DataFrame:
        return injury.time_to_aki(self.exposure_episodes, self.aki_events)

    @cached_property
    def aki_by_unit(self) -> DataFrame:
        return injury.aki_by_unit(self.unit_attribution)

    @cached_property
    def unit_hotspots(self) -> DataFrame:
        return injury.aki_by_unit(self.unit_attribution)

    @cached_property
    def aki_incidence(self) -> DataFrame:
        return injury.aki_incidence(self.aki_events, self.exposure_episodes)

    @cached_property
    def aki_recovery(self) -> DataFrame:
        days = injury.creatinine_days(self.creatinine_results)
        return injury.aki_recovery(self.aki_events, self.baseline_creatinine, days, self.p)

    # -- monitoring -----------------------------------------------------
    @cached_property
    def drug_level_monitoring(self) -> DataFrame:
        s = self.sources
        return monitoring.drug_level_monitoring(s.med_admin, s.medication, s.lab_result, s.lab_component, self.p)

    @cached_property
    def expected_monitoring_days(self) -> DataFrame:
        return monitoring.expected_monitoring_days(self.exposure_episodes)

    @cached_property
    def observed_monitoring_days(self) -> DataFrame:
        return monitoring.observed_monitoring_days(self.exposure_episodes, self.creatinine_results)

    @cached_property
    def missed_monitoring_days(self) -> DataFrame:
        return monitoring.missed_monitoring_days(
            self.exposure_episodes, self.creatinine_results, self.sources.encounter, self.p
        )

    @cached_property
    def monitoring_gaps_by_unit(self) -> DataFrame:
        return monitoring.monitoring_gaps_by_unit(
            self.exposure_episodes, self.creatinine_results, self.sources.location_event, self.sources.encounter, self.p
        )

    @cached_property
    def monitoring_worklist(self) -> DataFrame:
        return monitoring.monitoring_worklist(
            self.exposure_episodes, self.creatinine_results, self.sources.encounter, self.p
        )

    @cached_property
    def monitoring_compliance(self) -> DataFrame:
        return monitoring.monitoring_compliance(self.exposure_episodes, self.creatinine_results)

    @cached_property
    def compliance_summary(self) -> DataFrame:
        return monitoring.compliance_summary(self.monitoring_compliance)

    # -- stewardship ----------------------------------------------------
    @cached_property
    def vanc_iv_starts(self) -> DataFrame:
        return stewardship.vanc_iv_starts(self.sources.med_admin, self.sources.medication, self.p)

    @cached_property
    def nares_window_results(self) -> DataFrame:
        return stewardship.nares_window_results(
            self.vanc_iv_starts, self.sources.lab_result, self.sources.lab_component, self.p
        )

    @cached_property
    def nares_decision(self) -> DataFrame:
        return stewardship.nares_decision(self.nares_window_results)

    @cached_property
    def culture_window_results(self) -> DataFrame:
        return stewardship.culture_window_results(
            self.vanc_iv_starts, self.sources.lab_result, self.sources.lab_component, self.p
        )

    @cached_property
    def culture_72h(self) -> DataFrame:
        return stewardship.culture_72h(self.culture_window_results)

    @cached_property
    def vanc_appropriateness(self) -> DataFrame:
        s = self.sources
        evidence = stewardship.lab_evidence(self.vanc_iv_starts, s.lab_result, s.lab_component, self.p)
        return stewardship.vanc_appropriateness(self.exposure_episodes, evidence)

    @cached_property
    def deescalation_eligibility(self) -> DataFrame:
        return stewardship.deescalation_eligibility(self.vanc_appropriateness)

    @cached_property
    def nares_negative_summary(self) -> DataFrame:
        return stewardship.nares_negative_summary(self.vanc_appropriateness)

    @cached_property
    def culture_negative_summary(self) -> DataFrame:
        return stewardship.culture_negative_summary(self.vanc_appropriateness)

    # -- outcomes -------------------------------------------------------
    @cached_property
    def risky_pair_outcomes(self) -> DataFrame:
        return outcomes.risky_pair_outcomes(self.risky_pairs, self.aki_events)

    @cached_property
    def exposure_burden_by_drug(self) -> DataFrame:
        s = self.sources
        return outcomes.exposure_burden_by_drug(
            self.exposure_episodes, s.med_admin, s.medication, s.location_event, self.aki_events, self.p
        )

    @cached_property
    def los_by_aki(self) -> DataFrame:
        return outcomes.los_by_aki(self.sources.encounter, self.aki_events)

    @cached_property
    def readmission_flags(self) -> DataFrame:
        return outcomes.readmission_flags(self.sources.encounter, self.p)

    @cached_property
    def readmission_by_aki(self) -> DataFrame:
        return outcomes.readmission_by_aki(self.readmission_flags, self.aki_events)

    # -- staging --------------------------------------------------------
    @cached_property
    def recent_cohort(self) -> DataFrame:
        return staging.recent_cohort(self.sources.med_admin, self.sources.medication, self.p)

    @cached_property
    def cohort_labs(self) -> DataFrame:
        return staging.cohort_labs(self.recent_cohort, self.sources.lab_result, self.sources.lab_component, self.p)

    @cached_property
    def creatinine_series(self) -> DataFrame:
        return staging.creatinine_series(self.cohort_labs, self.recent_cohort, self.p)

    @cached_property
    def series_baseline(self) -> DataFrame:
        return staging.series_baseline(self.creatinine_series)

    @cached_property
    def series_peak(self) -> DataFrame:
        return staging.series_peak(self.creatinine_series)

    @cached_property
    def first_abnormal(self) -> DataFrame:
        return staging.first_abnormal(self.creatinine_series, self.p)

    @cached_property
    def kdigo_stage(self) -> DataFrame:
        return staging.kdigo_stage(self.creatinine_series, self.p)

    @cached_property
    def notes_context(self) -> DataFrame:
        s = self.sources
        return staging.notes_context(self.recent_cohort, s.note, s.note_text, s.date_dim, s.provider, self.p)

    @cached_property
    def aki_with_context(self) -> DataFrame:
        return staging.aki_with_context(self.kdigo_stage, self.notes_context)

    @cached_property
    def staging_with_urine_output(self) -> DataFrame:
        urine = staging.urine_stages(self.recent_cohort, self.sources.urine_output, self.p)
        return staging.staging_with_urine_output(self.kdigo_stage, urine)

    # -- surveillance ---------------------------------------------------
    @cached_property
    def monthly_safety_rates(self) -> DataFrame:
        s = self.sources
        return surveillance.monthly_safety_rates(
            s.encounter, s.med_admin, s.lab_result, self.exposure_days, self.aki_events, self.p
        )

    @cached_property
    def nephrotoxin_dose_gaps(self) -> DataFrame:
        s = self.sources
        return surveillance.nephrotoxin_dose_gaps(s.med_admin, s.medication, s.med_order, s.encounter, self.p)

    @cached_property
    def aki_drug_odds(self) -> DataFrame:
        return surveillance.aki_drug_odds(self.risky_pairs, self.baseline_creatinine, self.aki_events, self.p)

    @cached_property
    def aki_case_timeline(self) -> DataFrame:
        s = self.sources
        return surveillance.aki_case_timeline(
            self.aki_events, s.med_admin, s.medication, s.lab_result, s.lab_component, s.location_event,
            s.note, s.note_text, s.date_dim, self.p,
        )

    @cached_property
    def unit_injury_alarms(self) -> DataFrame:
        return alarms.unit_injury_alarms(self.sources.location_event, self.unit_attribution, self.p)

    @cached_property
    def time_to_injury_by_drug(self) -> DataFrame:
        s = self.sources
        return survival.time_to_injury_by_drug(
            self.exposure_episodes, self.baseline_creatinine, self.aki_events,
            s.med_admin, s.medication, s.lab_result, s.encounter, self.p,
        )

    @cached_property
    def aki_named_in_notes(self) -> DataFrame:
        return notes.aki_named_in_notes(self.sources.note, self.sources.note_text, self.aki_events, self.p)

    @cached_property
    def copied_forward_notes(self) -> DataFrame:
        s = self.sources
        return copied.copied_forward_notes(s.note, s.note_text, s.date_dim, s.encounter, self.p)

    @cached_property
    def creatinine_turning_points(self) -> DataFrame:
        return turning.creatinine_turning_points(self.creatinine_results, self.p)

    @cached_property
    def dose_timing(self) -> DataFrame:
        s = self.sources
        return timing.dose_timing(s.med_admin, s.medication, s.med_order, s.encounter, self.p)

    # -- stays ----------------------------------------------------------
    @cached_property
    def mrsa_contacts(self) -> DataFrame:
        s = self.sources
        return stays.mrsa_contacts(s.location_event, s.encounter, s.lab_result, s.lab_component, self.p)

    @cached_property
    def care_spells(self) -> DataFrame:
        s = self.sources
        return stays.care_spells(s.encounter, s.med_admin, s.lab_result, self.p)

    def register_views(self, names: list[str] | None = None) -> None:
        """Name relations as temp views, so that SQL in this session can read them."""
        for name in names or self.names():
            self.relation(name).createOrReplaceTempView(name)

    @classmethod
    def names(cls) -> list[str]:
        return sorted(n for n, v in vars(cls).items() if isinstance(v, cached_property))

    def relation(self, name: str) -> DataFrame:
        if name.startswith("_") or not isinstance(getattr(type(self), name, None), cached_property):
            raise KeyError(name)
        return getattr(self, name)
