"""KDIGO-style staging of a rolling 60-day nephrotoxin cohort, with note context.

This chain stands apart from the core rules: its cohort takes any route, its
creatinine is parsed as an exact decimal with no unit conversion (it expects
mg/dL; micromolar values usually stage as 3), and its baseline and peak are
the minimum and maximum of the whole series, regardless of order in time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from renalwatch.config import DEFAULT, Params
from renalwatch.functions.columns import col, contains_any, dec, in_list, lit, parse_decimal
from renalwatch.operators.temporal import interval_join
from renalwatch.plans.exposure import flagged_doses, since

KEY = "encounter_key"


def cutoff(p: Params) -> dt.date:
    return p.as_of - dt.timedelta(days=p.staging_lookback_days)


def recent_cohort(med_admin: DataFrame, medication: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Encounters with a nephrotoxin dose (any route) since the cutoff, with the
    first and last such dose instants. No upper bound: later rows pass."""
    doses = flagged_doses(med_admin.where(since("admin_ts", cutoff(p))), medication, p).where("is_ntx")
    return doses.groupBy(KEY).agg(col("min(admin_ts) AS first_dose_instant"), col("max(admin_ts) AS last_dose_instant"))


def cohort_labs(cohort: DataFrame, lab_result: DataFrame, lab_component: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """The cohort's renal-marker and drug-level results since the cutoff, unchanged."""
    components = lab_component.where(contains_any("lower(name)", p.staging_labs)).selectExpr(
        "lab_component_key", "name AS lab_component_name"
    )
    labs = lab_result.where(since("result_ts", cutoff(p))).join(components, "lab_component_key")
    # The cohort has one row per encounter. A semi join would be moved below the choice of components.
    return labs.join(cohort.select(KEY), KEY).selectExpr(
        KEY, "lab_component_name", "result_ts AS result_instant", "numeric_value", "value AS text_result", "unit",
    )


def creatinine_series(labs: DataFrame, cohort: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Creatinine rows from a week before the first dose to two weeks after the
    last (as instants, both ends included), parsed as exact decimals at
    ``p.scr_scale`` places, the text result being the fallback."""
    windows = cohort.selectExpr(
        KEY,
        f"first_dose_instant - make_dt_interval({p.staging_days_before}) AS __lo",
        f"last_dose_instant + make_dt_interval({p.staging_days_after}) AS __hi",
    )
    scr = labs.where(f"contains(lower(lab_component_name), {lit(p.creatinine_pattern)})").selectExpr(
        "*", "to_date(result_instant) AS __day"
    )
    paired = interval_join(scr, windows, KEY, "__day", col("to_date(__lo)"), col("to_date(__hi)"))
    value = (
        f"coalesce({parse_decimal('numeric_value', 20, p.scr_scale)}, "
        f"{parse_decimal('text_result', 20, p.scr_scale)})"
    )
    return paired.where("result_instant BETWEEN __lo AND __hi").selectExpr(
        KEY, "result_instant", f"{value} AS scr_mg_dl", "unit"
    )


def series_baseline(series: DataFrame) -> DataFrame:
    return series.groupBy(KEY).agg(col("min(scr_mg_dl) AS baseline_scr"))


def series_peak(series: DataFrame) -> DataFrame:
    return series.groupBy(KEY).agg(col("max(scr_mg_dl) AS peak_scr"))


def first_abnormal(series: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Time of the lowest abnormal value (not the earliest), ties to the earliest.

    Abnormal: at least baseline + rise or ratio x baseline, in exact decimals.
    The series is first reduced to one row per encounter and value, so an
    encounter with very many results brings few rows to the join.
    """
    abnormal = f"scr_mg_dl >= baseline_scr + {dec(p.aki_rise)} OR scr_mg_dl >= baseline_scr * {dec(p.aki_ratio)}"
    values = series.groupBy(KEY, "scr_mg_dl").agg(col("min(result_instant) AS result_instant"))
    joined = values.join(series_baseline(values), KEY).where(abnormal)
    return joined.groupBy(KEY).agg(
        col("min(struct(scr_mg_dl, result_instant)).result_instant AS first_abnormal_instant")
    )


def kdigo_stage(series: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Stage 0-3 from the series minimum (baseline) and maximum (peak).

    First match wins: 3 at three times baseline or 4.0; 2 at twice baseline;
    1 at 1.5 times baseline or a rise of 0.3; else 0, NULLs included. One
    aggregate gives both ends of the series, so no join is needed.
    """
    agg = series.groupBy(KEY).agg(col("min(scr_mg_dl) AS baseline_scr"), col("max(scr_mg_dl) AS peak_scr"))
    stage = (
        f"CASE WHEN peak_scr >= baseline_scr * {dec(3)} OR peak_scr >= {dec('4.0')} THEN 3 "
        f"WHEN peak_scr >= baseline_scr * {dec(2)} THEN 2 "
        f"WHEN peak_scr >= baseline_scr * {dec(p.aki_ratio)} OR peak_scr - baseline_scr >= {dec(p.aki_rise)} THEN 1 "
        "ELSE 0 END"
    )
    return agg.selectExpr(KEY, "baseline_scr", "peak_scr", f"{stage} AS kdigo_stage")


def urine_stages(cohort: DataFrame, urine_output: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Stage 0 to 3 of each cohort encounter by urine output alone, NULL where it can't be told.

    Volumes are added up per clock hour and compared over runs of 6, 12 and
    24 charted hours, as mL per kg and hour. The lowest run of each length
    decides, so one row per encounter meets the patient's first weight.
    """
    windows = cohort.selectExpr(
        KEY,
        f"first_dose_instant - make_dt_interval({p.staging_days_before}) AS __lo",
        f"last_dose_instant + make_dt_interval({p.staging_days_after}) AS __hi",
    )
    hours = (
        urine_output.where(f"volume_ml >= 0 AND {since('charted_ts', cutoff(p))}")
        .distinct()
        .join(windows, KEY)
        .where("charted_ts BETWEEN __lo AND __hi")
        .groupBy(KEY, col("timestampdiff(HOUR, TIMESTAMP_NTZ '1970-01-01 00:00:00', charted_ts)").alias("hour"))
        .agg(F.sum("volume_ml").alias("ml"))
    )
    by_hour = Window.partitionBy(KEY).orderBy("hour")
    lowest = []
    for n in (6, 12, 24):
        run = by_hour.rangeBetween(1 - n, 0)
        hours = hours.withColumn(f"ml_{n}", F.when(F.count("*").over(run) == n, F.sum("ml").over(run)))
        lowest.append(F.min(f"ml_{n}").alias(f"ml_{n}"))
    weights = urine_output.where("weight_g > 0").groupBy(KEY).agg(F.min(F.struct("charted_ts", "weight_g")).alias("first"))

    def below(n: int, tenths: int) -> str:  # mL per kg and hour, in whole numbers
        return f"ml_{n} * 10000 < {tenths} * {n} * CAST(first.weight_g AS BIGINT)"

    stage = f"""CASE WHEN first IS NULL OR ml_6 IS NULL THEN NULL WHEN {below(24, 3)} OR ml_12 = 0 THEN 3
        WHEN {below(12, 5)} THEN 2 WHEN {below(6, 5)} THEN 1 ELSE 0 END"""
    return hours.groupBy(KEY).agg(*lowest).join(weights, KEY, "left").selectExpr(KEY, f"{stage} AS urine_stage")


def staging_with_urine_output(stages: DataFrame, urine: DataFrame) -> DataFrame:
    """The higher of the creatinine and the urine stage, for every encounter that has one."""
    return (
        stages.selectExpr(KEY, "CAST(kdigo_stage AS INT) AS creatinine_stage")
        .join(urine, KEY, "full")
        .selectExpr("*", "greatest(creatinine_stage, urine_stage) AS kdigo_stage")
        .where("kdigo_stage IS NOT NULL")
    )


def notes_context(
    cohort: DataFrame,
    note: DataFrame,
    note_text: DataFrame,
    date_dim: DataFrame,
    provider: DataFrame,
    p: Params = DEFAULT,
) -> DataFrame:
    """Recent focus-service notes around each cohort encounter's doses.

    Note headers are filtered (date, service, cohort window) before they meet
    the note bodies, and the bodies are cut to the preview length before the
    join, so only previews cross the shuffle. One row per body row and per
    current provider row of the author; NULL author type when there is none.
    """
    services = [s.lower() for s in p.note_services]
    dated = note.join(
        date_dim.selectExpr("date_key AS last_edited_date_key", "date_value AS note_date"), "last_edited_date_key",
    ).where(f"note_date >= DATE '{cutoff(p).isoformat()}' AND {in_list('lower(service)', services)}")
    in_window = dated.join(cohort, KEY).where(
        f"note_date BETWEEN date_sub(to_date(first_dose_instant), {p.staging_days_before}) "
        f"AND date_add(to_date(last_dose_instant), {p.staging_days_after})"
    )
    bodies = note_text.selectExpr(
        "clinical_note_key", f"substring(note_text, 1, {p.note_preview_chars}) AS note_preview"
    )
    authors = provider.where("is_current = 1").selectExpr(
        "durable_key AS author_durable_key", "provider_type_name AS author_type"
    )
    return (
        in_window.join(bodies, "clinical_note_key")
        .join(authors, "author_durable_key", "left")
        .select(KEY, "note_date", "clinical_note_key", "author_type", "service", "note_preview")
    )


def aki_with_context(stage: DataFrame, notes: DataFrame) -> DataFrame:
    """Every staged encounter with each of its context notes, or NULL note fields."""
    return stage.join(notes.select(KEY, "note_date", "service", "author_type", "note_preview"), KEY, "left").select(
        KEY, "baseline_scr", "peak_scr", "kdigo_stage", "note_date", "service", "author_type", "note_preview"
    )
