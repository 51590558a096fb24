"""Hospital-wide surveillance: monthly rates, missed doses, drug odds and case files."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from renalwatch.config import DEFAULT, Params
from renalwatch.functions.columns import col, contains_any
from renalwatch.plans.exposure import lookback_start, nephrotoxin_products

KEY = "encounter_key"


def assigned(df: DataFrame, p: Params) -> DataFrame:
    """Rows of real stays: those of encounters that collect unassigned rows are left out."""
    return df.where(~F.col(KEY).isin(*p.unassigned_encounters)) if p.unassigned_encounters else df


def monthly_safety_rates(
    encounter: DataFrame, med_admin: DataFrame, lab_result: DataFrame, exposed: DataFrame, aki: DataFrame, p: Params = DEFAULT
) -> DataFrame:
    """Exposures and injuries per 1,000 patient days, for every whole month of the lookback.

    A stay counts its days from admission up to the day before discharge; an
    open one ends on the day of its last dose or lab result. ``exposed`` are
    the rows of ``exposure_days``. Every source is reduced to counts per
    month before they meet, and months without data stay.
    """
    start = lookback_start(p)
    first = start if start.day == 1 else (start.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
    end = p.as_of.replace(day=1)
    period = f"DATE '{first}'", f"DATE '{end}'"

    seen = assigned(med_admin, p).selectExpr(KEY, "admin_ts AS ts").unionByName(assigned(lab_result, p).selectExpr(KEY, "result_ts AS ts"))
    open_stays = assigned(encounter, p).where("discharge_ts IS NULL")
    last_seen = seen.groupBy(KEY).agg(F.max("ts").alias("left_ts"))
    stays = (
        assigned(encounter, p)
        .where("discharge_ts IS NOT NULL")
        .selectExpr("admission_ts", "discharge_ts AS left_ts")
        .unionByName(open_stays.join(last_seen, KEY).select("admission_ts", "left_ts"))
        .selectExpr(f"greatest(to_date(admission_ts), {period[0]}) AS since", f"least(to_date(left_ts), {period[1]}) AS until")
        .where("since < until")
        .selectExpr("*", "explode(sequence(trunc(since, 'MM'), date_sub(until, 1), INTERVAL 1 MONTH)) AS month")
        .selectExpr("month", "datediff(least(until, add_months(month, 1)), greatest(since, month)) AS days")
    )
    per_encounter = (
        assigned(exposed, p).where("meets_exposure_day").groupBy(F.expr("trunc(cal_day, 'MM')").alias("month"), KEY).count()
    )
    months = encounter.sparkSession.range(1).selectExpr(
        f"explode(sequence({period[0]}, add_months({period[1]}, -1), INTERVAL 1 MONTH)) AS month"
    )
    names = ["patient_days", "exposure_days", "exposed_encounters", "injured_encounters"]

    def counted(df: DataFrame, **counts: str) -> DataFrame:
        return df.groupBy("month").agg(*(col(f"CAST({counts.get(n, '0')} AS BIGINT)").alias(n) for n in names))

    parts = [
        counted(months),
        counted(stays, patient_days="sum(days)"),
        counted(per_encounter, exposure_days="sum(count)", exposed_encounters="count(*)"),
        counted(assigned(aki, p).selectExpr("trunc(first_naki_day, 'MM') AS month"), injured_encounters="count(*)"),
    ]
    together = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
    return (
        together.where(f"month >= {period[0]} AND month < {period[1]}")
        .groupBy("month")
        .agg(*(F.sum(n).alias(n) for n in names))
        .selectExpr(
            "*",
            "CASE WHEN patient_days > 0 THEN 1000 * exposed_encounters / patient_days END AS exposures_per_1000_days",
            "CASE WHEN patient_days > 0 THEN 1000 * injured_encounters / patient_days END AS injuries_per_1000_days",
        )
    )


def running_orders(doses: DataFrame, drugs: DataFrame, med_order: DataFrame, encounter: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Orders of the given drugs that ran for some time, with their end: when they were
    stopped or the patient left; with neither known, the last dose of any drug."""
    last_dose = doses.groupBy(KEY).agg(F.max("admin_ts").alias("last_dose_ts"))
    return (
        assigned(med_order, p)
        .join(drugs, "medication_key")
        .join(encounter.select(KEY, "discharge_ts"), KEY, "left")
        .join(last_dose, KEY, "left")
        .withColumn("end_ts", col("coalesce(least(stop_ts, discharge_ts), last_dose_ts)"))
        .where("start_ts < end_ts")
    )


def nephrotoxin_dose_gaps(
    med_admin: DataFrame, medication: DataFrame, med_order: DataFrame, encounter: DataFrame, p: Params = DEFAULT
) -> DataFrame:
    """Days without a dose within each encounter's course of a nephrotoxic drug, and why.

    A course lasts from the first to the last day on which the drug was given
    or due. ``gap_reason`` is 'missed' if an order was due that day, 'not_due'
    if one ran only, and 'stopped' if none did. An order runs until it is
    stopped or the patient leaves; with neither known, until the last dose of
    any drug. Doses and orders become rows of days before they meet.
    """
    drugs = nephrotoxin_products(medication, p)
    doses = assigned(med_admin, p)
    given = (
        doses.join(drugs, "medication_key")
        .selectExpr(KEY, "drug", "to_date(admin_ts) AS day")
        .distinct()
        .selectExpr("*", "true AS given", "false AS due")
    )
    orders = running_orders(doses, drugs, med_order, encounter, p)
    # The first due time of a day is the start plus the fewest whole intervals that reach the day.
    step = "interval_hours * 3600000000L"
    wait = "greatest(timestampdiff(MICROSECOND, start_ts, CAST(day AS TIMESTAMP_NTZ)), 0L)"
    ordered = (
        orders.selectExpr(
            "*", "explode(sequence(to_date(start_ts), to_date(end_ts - INTERVAL '0.000001' SECOND))) AS day"
        )
        .withColumn("due_after", col(f"CASE WHEN interval_hours > 0 THEN ({wait} + {step} - 1) div ({step}) * {step} END"))
        .withColumn("left_after", col("timestampdiff(MICROSECOND, start_ts, least(end_ts, CAST(date_add(day, 1) AS TIMESTAMP_NTZ)))"))
        .selectExpr(KEY, "drug", "day", "false AS given", "coalesce(due_after < left_after, false) AS due")
    )
    days = given.unionByName(ordered).groupBy(KEY, "drug", "day").agg(F.bool_or("given").alias("given"), F.bool_or("due").alias("due"))
    course = Window.partitionBy(KEY, "drug")
    in_course = F.when(col("given OR due"), F.col("day"))
    return (
        days.withColumns(
            {
                "first_day": F.min(in_course).over(course),
                "last_day": F.max(in_course).over(course),
                "next_day": F.lead("day").over(course.orderBy("day")),
            }
        )
        .selectExpr("*", "explode(sequence(day, coalesce(date_sub(next_day, 1), day))) AS gap_day")
        .where("gap_day BETWEEN first_day AND last_day AND NOT (given AND gap_day = day)")
        .selectExpr(
            KEY, "drug", "gap_day", "CASE WHEN gap_day > day THEN 'stopped' WHEN due THEN 'missed' ELSE 'not_due' END AS gap_reason"
        )
    )


#: The terms of the odds model, as conditions on an encounter's drug flags.
TERMS = {
    "intercept": "true",
    "vancomycin": "vanc_flag",
    "piptazo": "piptazo_flag",
    "aminoglycoside": "ag_flag",
    "vancomycin+piptazo": "vanc_flag AND piptazo_flag",
    "vancomycin+aminoglycoside": "vanc_flag AND ag_flag",
}


def _log_odds(x: np.ndarray, injured: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Coefficients of a ridge logistic regression on counted cells; the first one is not penalised."""
    penalty = np.r_[0.0, np.ones(x.shape[1] - 1)]

    def loss(b: np.ndarray) -> float:
        return injured @ np.logaddexp(0, -x @ b) + others @ np.logaddexp(0, x @ b) + penalty @ b**2 / 2

    b = np.zeros(x.shape[1])
    for _ in range(200):
        share = 1 / (1 + np.exp(-x @ b))
        slope = x.T @ ((injured + others) * share - injured) + penalty * b
        curve = (x.T * ((injured + others) * share * (1 - share))) @ x + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        while loss(b - step) > loss(b) and np.abs(step).max() > 1e-12:
            step /= 2
        b = b - step
        if np.abs(step).max() < 1e-10:
            break
    return b


def aki_drug_odds(pairs: DataFrame, baseline: DataFrame, aki: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Odds ratio of kidney injury for each risky drug and pair, the other drugs accounted for.

    Covers the exposed encounters with a baseline. Spark counts them by drug
    flags and injury; the model is fitted on these counts, at most sixteen
    rows however many encounters there are. Ratios are NULL if all
    encounters, or none, are injured.
    """
    cells = (
        assigned(pairs, p)
        .join(baseline.where("baseline_scr_mgdl IS NOT NULL").select(KEY), KEY)
        .join(aki.selectExpr(KEY, "1 AS hurt"), KEY, "left")
        .groupBy("vanc_flag", "piptazo_flag", "ag_flag")
        .agg(F.count("*").alias("n"), F.count("hurt").alias("injured"))
        .selectExpr("n", "injured", *(f"CAST({condition} AS INT) AS `{term}`" for term, condition in TERMS.items()))
        .collect()
    )
    x = np.array([[c[t] for t in TERMS] for c in cells], dtype=float).reshape(-1, len(TERMS))
    n, injured = (np.array([c[k] for c in cells], dtype=float) for k in ("n", "injured"))
    known = 0 < injured.sum() < n.sum()
    ratios = np.exp(_log_odds(x, injured, n - injured)).tolist() if known else [None] * len(TERMS)
    rows = [(t, int(n @ x[:, i]), int(injured @ x[:, i]), ratios[i]) for i, t in enumerate(TERMS)]
    return pairs.sparkSession.createDataFrame(rows, "term string, encounters bigint, injured bigint, odds_ratio double")


def aki_case_timeline(
    aki: DataFrame,
    med_admin: DataFrame,
    medication: DataFrame,
    lab_result: DataFrame,
    lab_component: DataFrame,
    location_event: DataFrame,
    note: DataFrame,
    note_text: DataFrame,
    date_dim: DataFrame,
    p: Params = DEFAULT,
) -> DataFrame:
    """The record of every injured encounter as one ordered timeline, for chart review.

    Doses, renal labs and drug levels, unit moves and notes (with a preview)
    are numbered by time; equal events appear once. ``days_from_injury`` is
    negative before the injury day.
    """
    no_text = "CAST(NULL AS STRING)"
    doses = med_admin.join(medication.select("medication_key", "name"), "medication_key").selectExpr(
        KEY, "admin_ts AS event_ts", "'dose' AS event_type", "name AS item", f"{no_text} AS result", f"{no_text} AS unit"
    )
    renal = lab_component.where(contains_any("lower(name)", p.staging_labs)).select("lab_component_key", "name")
    labs = lab_result.join(renal, "lab_component_key").selectExpr(
        KEY, "result_ts AS event_ts", "'lab' AS event_type", "name AS item", "coalesce(value, numeric_value) AS result", "unit"
    )
    moves = location_event.selectExpr(
        KEY, "event_ts", "'location' AS event_type", "unit_name AS item", f"{no_text} AS result", f"{no_text} AS unit"
    )
    previews = note_text.selectExpr("clinical_note_key", f"left(note_text, {p.note_preview_chars}) AS result")
    notes = (
        note.join(date_dim, F.col("last_edited_date_key") == F.col("date_key"))
        .join(previews, "clinical_note_key", "left")
        .selectExpr(
            KEY, "CAST(date_value AS TIMESTAMP_NTZ) AS event_ts", "'note' AS event_type", "service AS item", "result", f"{no_text} AS unit"
        )
    )
    events = doses.unionByName(labs).unionByName(moves).unionByName(notes)
    order = [F.asc_nulls_first(c) for c in ("event_ts", "event_type", "item", "result", "unit")]
    return (
        assigned(events, p)
        .join(aki.select(KEY, "first_naki_day"), KEY)
        .distinct()
        .withColumn("event_no", F.row_number().over(Window.partitionBy(KEY).orderBy(*order)).cast("long"))
        .selectExpr(
            KEY, "event_no", "event_ts", "datediff(to_date(event_ts), first_naki_day) AS days_from_injury",
            "event_type", "item", "result", "unit",
        )
    )
