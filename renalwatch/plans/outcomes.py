"""Outcomes of nephrotoxin-associated injury: drug pairs, stay length, readmission."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from renalwatch.config import DEFAULT, Params
from renalwatch.functions.columns import col, lit, pct_one_place
from renalwatch.operators.temporal import carry_forward, day_calendar
from renalwatch.plans.exposure import lookback_start, product_flags, since
from renalwatch.plans.injury import located_units

KEY = "encounter_key"


def _injured(aki: DataFrame) -> DataFrame:
    return aki.selectExpr(KEY, "true AS __injured")


AKI_LABEL = "CASE WHEN __injured THEN 'AKI' ELSE 'No AKI' END"


def risky_pair_outcomes(pairs: DataFrame, aki: DataFrame) -> DataFrame:
    """The drug-pair flags with ``aki_flag`` = 1 for injured encounters, else 0."""
    return pairs.join(_injured(aki), KEY, "left").selectExpr(
        KEY, "vanc_flag", "piptazo_flag", "ag_flag", "CASE WHEN __injured THEN 1 ELSE 0 END AS aki_flag",
    )


def los_by_aki(encounter: DataFrame, aki: DataFrame) -> DataFrame:
    """Mean days from admission date to discharge date, for injured and other
    encounters (unexposed ones included). Open stays leave the mean."""
    return (
        encounter.select(KEY, "admission_ts", "discharge_ts")
        .join(_injured(aki), KEY, "left")
        .groupBy(col(f"{AKI_LABEL} AS aki_flag"))
        .agg(col("avg(datediff(to_date(discharge_ts), to_date(admission_ts))) AS avg_los_days"))
    )


def readmission_flags(encounter: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Per encounter: 1 when the same patient has another discharge strictly
    later and at most ``p.readmit_days`` days later, else 0.

    Discharges are first reduced to one row per patient and discharge day
    (earliest and latest instant). A discharge earlier than its day's latest
    is readmitted within the day; the latest one looks at the earliest
    discharge of the patient's next discharge day. The per-patient window thus
    sees one row per day, however many stays a patient key collects, and the
    answer returns to the stays by an equi-join on (patient, day). Stays with
    no patient or no discharge are 0 without taking part in the join, so
    however many of them there are, they never share one join partition.
    """
    dated = encounter.selectExpr(KEY, "patient_key", "discharge_ts", "to_date(discharge_ts) AS __dday")
    known = "patient_key IS NOT NULL AND discharge_ts IS NOT NULL"
    stays = dated.where(known)
    days = stays.groupBy("patient_key", "__dday").agg(
        col("min(discharge_ts) AS __day_first"), col("max(discharge_ts) AS __day_last")
    )
    w = Window.partitionBy("patient_key").orderBy("__dday")
    days = days.select("patient_key", "__dday", "__day_last", F.lead("__day_first").over(w).alias("__next_first"))
    readmitted = (
        f"discharge_ts < __day_last OR __next_first <= discharge_ts + make_dt_interval({p.readmit_days})"
    )
    flagged = stays.join(days, ["patient_key", "__dday"]).selectExpr(
        KEY, "patient_key", "discharge_ts", f"CASE WHEN {readmitted} THEN 1 ELSE 0 END AS readmitted_30d",
    )
    unmatched = dated.where(f"NOT ({known})").selectExpr(KEY, "patient_key", "discharge_ts", "0 AS readmitted_30d")
    return flagged.unionByName(unmatched)


def readmission_by_aki(flags: DataFrame, aki: DataFrame) -> DataFrame:
    """Index encounters and 30-day readmissions for injured and other encounters."""
    return (
        flags.join(_injured(aki), KEY, "left")
        .groupBy(col(f"{AKI_LABEL} AS aki_flag"))
        .agg(
            col(f"count(DISTINCT {KEY}) AS index_encounters"),
            col("CAST(sum(readmitted_30d) AS BIGINT) AS readmissions_30d"),
        )
    )


def exposure_burden_by_drug(
    episodes: DataFrame,
    med_admin: DataFrame,
    medication: DataFrame,
    location_event: DataFrame,
    aki: DataFrame,
    p: Params = DEFAULT,
) -> DataFrame:
    """Exposure days per nephrotoxin and hospital unit, with how many of the
    exposed encounters had a kidney injury: which drugs make up the exposure
    on each ward, largest first.

    A drug's exposure day is an episode day (start to end, risk tail
    excluded; encounters that only collect unassigned rows left out) on which the encounter had a dose of a product whose name holds
    that nephrotoxin, on a route that counts in the exposure rule; a product
    holding two names counts for both. The day is placed on the unit of the
    encounter's latest located event on or before it (NULL before any). Per
    unit and drug: exposure days, encounters, injured encounters and their
    share in percent (rounded half up to one place).

    Names are matched once on the product dimension, doses are reduced to
    distinct (encounter, day, drug) rows before they meet the episode days,
    units are looked up once per distinct episode day, and the counts go
    through one row per (unit, drug, encounter) instead of distinct counts.
    """
    terms = "array(" + ", ".join(lit(t) for t in p.nephrotoxins) + ")"
    drugs = product_flags(medication, p).where("counts_ntx").selectExpr(
        "medication_key", f"explode(filter({terms}, t -> contains(med_name, t))) AS nephrotoxin"
    )
    dose_days = (
        med_admin.where(since("admin_ts", lookback_start(p)))
        .selectExpr(KEY, "medication_key", "to_date(admin_ts) AS cal_day")
        .join(drugs, "medication_key")
        .select(KEY, "cal_day", "nephrotoxin")
        .distinct()
    )
    unassigned = ", ".join(map(str, p.unassigned_encounters)) or "NULL"
    spans = episodes.where(f"coalesce({KEY} NOT IN ({unassigned}), true)").select(KEY, "exposure_start_day", "exposure_end_day")
    ep_days = day_calendar(spans, "exposure_start_day", "exposure_end_day", out="cal_day").select(KEY, "cal_day").distinct()
    placed = carry_forward(ep_days, located_units(location_event, "cal_day"), KEY, "cal_day", "event_ts", "unit", "unit")
    per_encounter = (
        placed.join(dose_days, [KEY, "cal_day"]).groupBy("unit", "nephrotoxin", KEY).agg(col("count(1) AS __days"))
    )
    counts = per_encounter.join(_injured(aki), KEY, "left").groupBy("unit", "nephrotoxin").agg(
        col("sum(__days) AS exposure_days"), col("count(1) AS encounters"), col("count_if(__injured) AS injured_encounters")
    )
    return counts.selectExpr(
        "unit", "nephrotoxin", "exposure_days", "encounters", "injured_encounters",
        f"{pct_one_place('injured_encounters', 'encounters')} AS pct_injured",
    ).orderBy(F.desc("exposure_days"), "unit", "nephrotoxin")
