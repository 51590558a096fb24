"""Creatinine, baseline and nephrotoxin-associated kidney injury (core rules).

Core compares creatinine as doubles, exactly as the published rule is
written; the staging chain (``staging``) compares exact decimals instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from renalwatch.config import DEFAULT, Params
from renalwatch.functions.columns import col, divide_round, in_list, lit, parse_decimal
from renalwatch.operators.temporal import interval_join, next_at_or_after

KEY = "encounter_key"
EPISODE = (KEY, "exposure_start_day", "exposure_end_day", "risk_end_day")


def creatinine_components(lab_component: DataFrame, p: Params = DEFAULT) -> DataFrame:
    return lab_component.where(f"contains(lower(name), {lit(p.creatinine_pattern)})").select("lab_component_key")


def creatinine_results(lab_result: DataFrame, lab_component: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Creatinine results in mg/dL with their day; unparsable values stay as NULL rows.

    Any component whose name contains the pattern counts. Micromolar values
    are divided by the conversion factor and rounded once to
    ``p.mgdl_scale`` places; other units, NULL included, pass through.
    """
    micromolar = in_list("lower(coalesce(unit, ''))", p.micromolar_units)
    mgdl = (
        f"CASE WHEN {micromolar} THEN {divide_round('__x', 10, p.micromolar_per_mgdl, p.mgdl_scale)} "
        "ELSE CAST(__x AS DOUBLE) END"
    )
    return (
        lab_result.join(creatinine_components(lab_component, p), "lab_component_key")
        .selectExpr(KEY, "to_date(result_ts) AS scr_day", "unit", f"{parse_decimal('numeric_value', 19, 10)} AS __x")
        .selectExpr(KEY, "scr_day", f"{mgdl} AS scr_mgdl")
    )


def baseline_creatinine(episodes: DataFrame, creatinine: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Per encounter, the lowest creatinine on a day within the baseline window
    (``p.baseline_months`` before an episode start, up to that start) of any of
    its episodes, pooled over the episodes.

    Results are first reduced to one row per encounter and day; each day then
    learns the next episode start on or after it in one sweep. The day lies in
    some window exactly when it lies in the window of that next start, since
    window starts grow with episode starts.
    """
    lab_days = creatinine.groupBy(KEY, "scr_day").agg(col("min(scr_mgdl) AS day_min"))
    starts = episodes.select(KEY, "exposure_start_day").distinct()
    swept = next_at_or_after(lab_days, starts, KEY, "scr_day", "exposure_start_day", "next_start")
    inside = swept.where(f"next_start IS NOT NULL AND scr_day >= add_months(next_start, -{p.baseline_months})")
    return inside.groupBy(KEY).agg(col("min(day_min) AS baseline_scr_mgdl"), col("'lowest_6mo' AS baseline_method"))


def risk_window_creatinine(episodes: DataFrame, creatinine: DataFrame) -> DataFrame:
    """Every (episode, creatinine row) pair with the result day inside the
    episode's risk window; a result in two overlapping windows appears twice."""
    pairs = interval_join(
        creatinine, episodes.select(*EPISODE), KEY, "scr_day", "exposure_start_day", "risk_end_day"
    )
    return pairs.select(*EPISODE, "scr_day", "scr_mgdl")


def classify_creatinine(window_rows: DataFrame, baseline: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Adds the encounter baseline and the injury criterion each value meets."""
    joined = window_rows.join(baseline.select(KEY, "baseline_scr_mgdl"), KEY, "left")
    label = injury_label("scr_mgdl", "baseline_scr_mgdl", p)
    return joined.selectExpr(*EPISODE, "scr_day", "scr_mgdl", "baseline_scr_mgdl", f"{label} AS kdigo_delta_type")


def injury_label(value: str, baseline: str, p: Params = DEFAULT) -> str:
    """SQL: the criterion ``value`` meets against ``baseline``, or NULL.

    Both criteria only get easier as the value grows: of several values on a
    day, the highest meets a criterion whenever any of them does.
    """
    floor, ratio, rise = (f"{float(v)!r}D" for v in (p.aki_floor, p.aki_ratio, p.aki_rise))
    return (
        f"CASE WHEN {value} >= {floor} AND {value} >= {baseline} * {ratio} THEN '50pct' "
        f"WHEN {value} >= {floor} AND {value} - {baseline} >= {rise} THEN '0.3mgdl' END"
    )


def aki_events(classified: DataFrame) -> DataFrame:
    """One row per injured encounter: first injury day, peak qualifying value,
    and the label of the highest value on the first injury day."""
    hits = classified.where("kdigo_delta_type IS NOT NULL")
    return hits.groupBy(KEY).agg(
        col("min(scr_day) AS first_naki_day"),
        col("max(scr_mgdl) AS peak_scr_mgdl"),
        col("min(struct(scr_day, -scr_mgdl, kdigo_delta_type)).kdigo_delta_type AS kdigo_delta_type"),
    )


def aki_from_sources(episodes: DataFrame, creatinine: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """The same rows as ``aki_events`` over ``classify_creatinine``, computed in
    one pass per encounter over day-grain rows.

    Creatinine is first reduced to one row per encounter and day with the
    day's lowest and highest value (combined map-side), so the largest table
    is read and shuffled once, and a catch-all encounter brings one row per
    day. Episode rows join the day rows in one partitioning by encounter:

    - a descending sweep gives each day the next episode start on or after
      it, which places the day in a baseline window (as in
      ``baseline_creatinine``); the encounter baseline is the lowest day
      minimum over such days;
    - an ascending sweep gives the largest risk-window end among episodes
      started on or before the day; the day lies in a risk window exactly
      when that end is not before it.

    The first injury day, the peak and the label then follow from the day
    maxima alone, since the highest value of a day meets a criterion
    whenever any value of that day does (``injury_label``); repeats of a
    value in overlapping windows never change a minimum or maximum.
    """
    return aki_from_days(episodes, creatinine_days(creatinine), p)


def creatinine_days(creatinine: DataFrame) -> DataFrame:
    """One row per encounter and result day with the day's lowest and highest
    creatinine (``day_min``, ``day_max``; NULL when no value parsed)."""
    return creatinine.groupBy(KEY, "scr_day").agg(col("min(scr_mgdl) AS day_min"), col("max(scr_mgdl) AS day_max"))


def combine_creatinine_days(parts: DataFrame) -> DataFrame:
    """``creatinine_days`` from day rows of any number of batches."""
    return parts.groupBy(KEY, "scr_day").agg(col("min(day_min) AS day_min"), col("max(day_max) AS day_max"))


def aki_from_days(episodes: DataFrame, days: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """``aki_from_sources`` over ``creatinine_days`` rows (one per encounter and day)."""
    starts = episodes.selectExpr(
        KEY, "exposure_start_day AS scr_day", "exposure_start_day AS ep_start", "risk_end_day AS ep_risk_end"
    )
    both = days.unionByName(starts, allowMissingColumns=True)
    later = Window.partitionBy(KEY).orderBy(F.col("scr_day").desc()).rangeBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(KEY).orderBy("scr_day").rangeBetween(Window.unboundedPreceding, 0)
    swept = both.select(
        KEY, "scr_day", "day_min", "day_max", "ep_start",
        F.min("ep_start").over(later).alias("next_start"),
        F.max("ep_risk_end").over(earlier).alias("cover_end"),
    ).where("ep_start IS NULL")
    in_baseline = f"next_start IS NOT NULL AND scr_day >= add_months(next_start, -{p.baseline_months})"
    based = swept.select(
        "*", F.min(col(f"CASE WHEN {in_baseline} THEN day_min END")).over(Window.partitionBy(KEY)).alias("baseline")
    )
    label = injury_label("day_max", "baseline", p)
    hits = based.where("scr_day <= cover_end").selectExpr(KEY, "scr_day", "day_max", f"{label} AS kdigo_delta_type")
    return hits.where("kdigo_delta_type IS NOT NULL").groupBy(KEY).agg(
        col("min(scr_day) AS first_naki_day"),
        col("max(day_max) AS peak_scr_mgdl"),
        col("min(struct(scr_day, -day_max, kdigo_delta_type)).kdigo_delta_type AS kdigo_delta_type"),
    )


def unit_attribution(aki: DataFrame, location_event: DataFrame) -> DataFrame:
    """The unit of the earliest located event on the injury day, or NULL.

    Events are matched on (encounter, day), so a catch-all encounter's events
    spread over their days; ties in time go to the smallest unit name.
    """
    located = location_event.where("unit_name IS NOT NULL").selectExpr(
        KEY, "to_date(event_ts) AS first_naki_day", "event_ts", "unit_name"
    )
    joined = aki.select(KEY, "first_naki_day").join(located, [KEY, "first_naki_day"], "left")
    return joined.groupBy(KEY, "first_naki_day").agg(
        col("min(struct(event_ts, unit_name)).unit_name AS unit_at_aki")
    )


def located_units(location_event: DataFrame, day: str) -> DataFrame:
    """Located events with their ``day`` and the unit name trimmed and
    upper-cased, since the same unit arrives in both spellings."""
    return location_event.where("unit_name IS NOT NULL").selectExpr(
        KEY, f"to_date(event_ts) AS {day}", "event_ts", "upper(trim(unit_name)) AS unit"
    )


def time_to_aki(episodes: DataFrame, aki: DataFrame) -> DataFrame:
    """Days from each episode start of an injured encounter to its first injury."""
    return episodes.join(aki.select(KEY, "first_naki_day"), KEY).selectExpr(
        KEY, "datediff(first_naki_day, exposure_start_day) AS days_to_aki"
    )


def aki_by_unit(units: DataFrame) -> DataFrame:
    """Injuries per unit as given, largest first; the NULL group reads 'UNKNOWN'.

    Grouping happens before the NULL is renamed, so a unit really named
    'UNKNOWN' and the unattributed group stay two rows.
    """
    return (
        units.groupBy("unit_at_aki")
        .agg(col("count(1) AS naki_count"))
        .selectExpr("coalesce(unit_at_aki, 'UNKNOWN') AS unit_at_aki", "naki_count")
        .orderBy(F.desc("naki_count"), "unit_at_aki")
    )


def aki_incidence(aki: DataFrame, episodes: DataFrame) -> DataFrame:
    """One row: injured encounters beside exposure episodes; (0, 0) when empty.

    Both counts come from one global aggregate over a tagged union, so no
    join of single-row results is needed.
    """
    tagged = aki.selectExpr("1 AS src").unionByName(episodes.selectExpr("2 AS src"))
    return tagged.agg(col("count_if(src = 1) AS naki_encounters"), col("count_if(src = 2) AS exposure_events"))


def aki_recovery(aki: DataFrame, baseline: DataFrame, days: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Per injured encounter: the last day with raised creatinine and the first
    later day with a result, which shows that the value came back down.

    ``days`` are ``creatinine_days``; a day counts as raised by its highest
    value. ``recovered_day`` and ``days_to_recovery`` are NULL if no result
    follows. A fall before a new rise is no recovery.
    """
    raised = f"({injury_label('day_max', 'baseline_scr_mgdl', p)}) IS NOT NULL"
    readings = (
        days.where("day_max IS NOT NULL")
        .join(aki.select(KEY, "first_naki_day"), KEY)
        .where("scr_day >= first_naki_day")
        .join(baseline.select(KEY, "baseline_scr_mgdl"), KEY, "left")
        .selectExpr(
            KEY, "first_naki_day", "scr_day", f"max(CASE WHEN {raised} THEN scr_day END) OVER (PARTITION BY {KEY}) AS last_raised_day"
        )
    )
    return (
        readings.groupBy(KEY, "first_naki_day", "last_raised_day")
        .agg(col("min(CASE WHEN scr_day > last_raised_day THEN scr_day END) AS recovered_day"))
        .selectExpr("*", "datediff(recovered_day, first_naki_day) AS days_to_recovery")
    )
