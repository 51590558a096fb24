"""Nephrotoxin exposure: doses, encounter-day summary, exposure rule, episodes.

The chain is: doses (one row per dose) -> one row per encounter and dosed
day -> the exposure rule over each encounter's days in order -> episodes,
the unbroken runs of qualifying days. Every window runs on day-grain rows.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from renalwatch.config import DEFAULT, Params
from renalwatch.functions.columns import col, contains_any, in_list, lit
from renalwatch.operators.temporal import day_calendar, island_id, streak

KEY = "encounter_key"


def shift_years(day: dt.date, years: int) -> dt.date:
    """Calendar shift by whole years, clamping 29 February to the 28th."""
    y = day.year + years
    return dt.date(y, day.month, min(day.day, calendar.monthrange(y, day.month)[1]))


def since(column: str, day: dt.date) -> str:
    """SQL: ``column >= day`` at midnight, as a literal of the column's own type
    so that the comparison reaches the Parquet scan as a pushed filter."""
    return f"{column} >= TIMESTAMP_NTZ '{day.isoformat()} 00:00:00'"


def lookback_start(p: Params) -> dt.date:
    return shift_years(p.as_of, -p.lookback_years)


def product_flags(medication: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Per product: lower-cased name and route, and the drug-class flags.

    Computed once on the product dimension rather than once per dose.
    """
    name, route = "lower(name)", "lower(coalesce(route, ''))"
    iv = in_list(route, p.iv_routes)
    return medication.selectExpr(
        "medication_key",
        f"{name} AS med_name",
        f"{route} AS route",
        f"{contains_any(name, p.nephrotoxins)} AND NOT {in_list(route, p.excluded_routes)} AS counts_ntx",
        f"contains({name}, 'vancomycin') AND {iv} AS vanc_iv",
        f"{contains_any(name, p.aminoglycosides)} AND {iv} AS ag_iv",
        f"contains({name}, 'vancomycin') AS is_vanc",
        f"{name} LIKE {lit(p.piptazo_pattern)} AS is_piptazo",
        f"{contains_any(name, p.aminoglycosides)} AS is_ag",
        f"{contains_any(name, p.nephrotoxins)} AS is_ntx",
    )


def nephrotoxin_products(medication: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Products that count in the exposure rule, with each nephrotoxic ``drug`` that their name holds."""
    words = f"filter(array({', '.join(map(lit, p.nephrotoxins))}), w -> contains(med_name, w))"
    return product_flags(medication, p).where("counts_ntx").selectExpr("medication_key", f"explode({words}) AS drug")


def flagged_doses(med_admin: DataFrame, medication: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Doses with a known product, carrying the product flags and the dose day
    (no date filter)."""
    return med_admin.selectExpr(KEY, "medication_key", "admin_ts", "to_date(admin_ts) AS cal_day").join(
        product_flags(medication, p), "medication_key"
    )


def medication_doses(med_admin: DataFrame, medication: DataFrame) -> DataFrame:
    """Doses joined to their product: encounter, instant, day, route and name.

    Inner match, so doses with a NULL or unknown product drop; repeated dose
    rows stay repeated. Name and route are lower-cased, a NULL route becomes
    the empty string, and white space is kept. No date filter.
    """
    return flagged_doses(med_admin, medication).select(KEY, "admin_ts", "cal_day", "route", "med_name")


def daily_drug_summary(med_admin: DataFrame, medication: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """One row per encounter and day with any dose since the lookback start.

    ``ntmx_count`` counts distinct nephrotoxic product names given that day on
    a route that counts; the two flags mark IV vancomycin and IV
    aminoglycoside days. Doses of any drug create the row, because a dosed day
    without the drug is what breaks a streak later on.
    """
    doses = flagged_doses(med_admin.where(since("admin_ts", lookback_start(p))), medication, p)
    return doses.groupBy(KEY, "cal_day").agg(
        # The day's set of counted names is a handful of products, so a set per
        # (encounter, day) merges map-side and needs one shuffle, where a
        # distinct count would need two.
        col("CAST(size(collect_set(CASE WHEN counts_ntx THEN med_name END)) AS BIGINT) AS ntmx_count"),
        col("bool_or(vanc_iv) AS vanc_iv_day"),
        col("bool_or(ag_iv) AS ag_iv_day"),
    )


def _day_order() -> Window:
    return Window.partitionBy(KEY).orderBy("cal_day")


def exposure_days(summary: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Adds ``meets_exposure_day``: enough concurrent nephrotoxins, or a streak
    of ``p.streak_rows`` dosed rows with IV vancomycin, or with an IV
    aminoglycoside. Streaks count dosed rows, not calendar days."""
    w = _day_order()
    meets = (
        col(f"ntmx_count >= {p.concurrent_drugs}")
        | streak(col("vanc_iv_day"), p.streak_rows, w)
        | streak(col("ag_iv_day"), p.streak_rows, w)
    )
    return summary.select("*", meets.alias("meets_exposure_day"))


def exposure_runs(days: DataFrame) -> DataFrame:
    """Adds ``gap_flag`` and ``grp``: qualifying rows of one unbroken run share ``grp``."""
    gap, grp = island_id(col("meets_exposure_day"), _day_order())
    return days.select("*", gap.alias("gap_flag"), grp.alias("grp"))


def exposure_episodes(runs: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """One row per run of qualifying days: start, end and the end of the risk tail.

    Grouping on (encounter, grp) reuses the window's partitioning on the
    encounter, so no further shuffle is needed.
    """
    return (
        runs.where("meets_exposure_day")
        .groupBy(KEY, "grp")
        .agg(F.min("cal_day").alias("exposure_start_day"), F.max("cal_day").alias("exposure_end_day"))
        .selectExpr(
            KEY,
            "exposure_start_day",
            "exposure_end_day",
            f"date_add(exposure_end_day, {p.risk_tail_days}) AS risk_end_day",
        )
    )


def episodes_from_doses(med_admin: DataFrame, medication: DataFrame, p: Params = DEFAULT) -> DataFrame:
    return exposure_episodes(exposure_runs(exposure_days(daily_drug_summary(med_admin, medication, p), p)), p)


def cohort_by_year(episodes: DataFrame) -> DataFrame:
    """Distinct exposed encounters per calendar year of episode start, ascending."""
    return (
        episodes.groupBy(F.year("exposure_start_day").alias("year"))
        .agg(F.count_distinct(KEY).alias("exposed_encounters"))
        .orderBy("year")
    )


def exposure_duration(episodes: DataFrame) -> DataFrame:
    """Inclusive calendar length of every episode; equal rows are kept."""
    return episodes.selectExpr(KEY, "datediff(exposure_end_day, exposure_start_day) + 1 AS exposure_days")


def exposure_distribution(episodes: DataFrame) -> DataFrame:
    """Distinct encounters per episode length, ascending by length."""
    return (
        exposure_duration(episodes)
        .groupBy("exposure_days")
        .agg(F.count_distinct(KEY).alias("n_encounters"))
        .orderBy("exposure_days")
    )


def risky_pairs(episodes: DataFrame, med_admin: DataFrame, medication: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Per exposed encounter: vancomycin, piperacillin-tazobactam and
    aminoglycoside doses on any episode day (risk tail excluded, any route).

    Doses are first reduced to one row per encounter and day, then matched to
    the episode days by an equi-join on (encounter, day). Episodes only hold
    days since the lookback start, so earlier doses are skipped at the scan.
    """
    dose_days = (
        flagged_doses(med_admin.where(since("admin_ts", lookback_start(p))), medication, p)
        .groupBy(KEY, "cal_day")
        .agg(col("bool_or(is_vanc) AS vanc"), col("bool_or(is_piptazo) AS piptazo"), col("bool_or(is_ag) AS ag"))
    )
    spans = episodes.select(KEY, "exposure_start_day", "exposure_end_day")
    ep_days = day_calendar(spans, "exposure_start_day", "exposure_end_day", out="cal_day").select(KEY, "cal_day")
    hit = ep_days.join(dose_days, [KEY, "cal_day"], "left")
    return hit.groupBy(KEY).agg(
        col("bool_or(coalesce(vanc, false)) AS vanc_flag"),
        col("bool_or(coalesce(piptazo, false)) AS piptazo_flag"),
        col("bool_or(coalesce(ag, false)) AS ag_flag"),
    )
