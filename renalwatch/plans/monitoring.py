"""Creatinine monitoring during exposure: expected days, observed days, compliance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from renalwatch.config import DEFAULT, Params
from renalwatch.functions.columns import col, in_list, lit, mean_tenths, parse_decimal, pct_one_place
from renalwatch.operators.temporal import carry_forward, day_calendar
from renalwatch.plans.exposure import lookback_start, since
from renalwatch.plans.injury import located_units

KEY = "encounter_key"


def expected_monitoring_days(episodes: DataFrame) -> DataFrame:
    """Every date of every episode's risk window, once per episode (no dedup)."""
    spans = episodes.select(KEY, "exposure_start_day", "risk_end_day")
    return day_calendar(spans, "exposure_start_day", "risk_end_day", out="day_in_window").select(KEY, "day_in_window")


def observed_monitoring_days(episodes: DataFrame, creatinine: DataFrame) -> DataFrame:
    """Distinct risk-window days with any creatinine row, parsable or not.

    Equal to the distinct days of the risk-window pairs, but computed from the
    distinct result days and the distinct window days, which keeps both sides
    at day grain before they meet.
    """
    result_days = creatinine.selectExpr(KEY, "scr_day AS day_in_window").distinct()
    window_days = expected_monitoring_days(episodes).distinct()
    return result_days.join(window_days, [KEY, "day_in_window"], "left_semi")


def days_in_stay(days: DataFrame, encounter: DataFrame, p: Params = DEFAULT, day: str = "day_in_window") -> DataFrame:
    """The days on which a patient was there to be tested: none after the
    discharge day, and none of the encounters that only collect unassigned
    rows (``p.unassigned_encounters``). Stays without a discharge are open."""
    unassigned = ", ".join(map(str, p.unassigned_encounters)) or "NULL"
    left = encounter.selectExpr(KEY, "to_date(discharge_ts) AS __left")
    stays = days.where(f"coalesce({KEY} NOT IN ({unassigned}), true)").join(left, KEY, "left")
    return stays.where(f"__left IS NULL OR {day} <= __left").drop("__left")


def missed_monitoring_days(
    episodes: DataFrame, creatinine: DataFrame, encounter: DataFrame, p: Params = DEFAULT
) -> DataFrame:
    """Distinct risk-window days within the stay of each exposed encounter
    that had no creatinine result at all: the follow-up list behind a
    compliance gap.

    The window days and the result days meet at day grain, so the anti-join
    is on (encounter, day) and no encounter is handled in one piece.
    """
    window_days = days_in_stay(expected_monitoring_days(episodes).distinct(), encounter, p)
    result_days = creatinine.selectExpr(KEY, "scr_day AS day_in_window").distinct()
    return window_days.join(result_days, [KEY, "day_in_window"], "left_anti")


def monitoring_compliance(episodes: DataFrame, creatinine: DataFrame) -> DataFrame:
    """Per exposed encounter: expected and observed risk-window days and the
    percentage observed. A day shared by two windows counts in both, in both
    counts; the percentage is rounded half up to one place."""
    expected = expected_monitoring_days(episodes)
    result_days = creatinine.selectExpr(KEY, "scr_day AS day_in_window").distinct().selectExpr("*", "1 AS seen")
    joined = expected.join(result_days, [KEY, "day_in_window"], "left")
    counts = joined.groupBy(KEY).agg(col("count(1) AS expected_days"), col("count(seen) AS observed_days"))
    return counts.selectExpr("*", f"{pct_one_place('observed_days', 'expected_days')} AS pct_compliance")


def monitoring_gaps_by_unit(
    episodes: DataFrame,
    creatinine: DataFrame,
    location_event: DataFrame,
    encounter: DataFrame,
    p: Params = DEFAULT,
) -> DataFrame:
    """Creatinine monitoring of risk-window days per hospital unit, most
    missed days first, to show where pharmacy follow-up is most needed.

    Each distinct risk-window day within an exposed encounter's stay is counted once and
    placed on the unit of the encounter's latest located event on or before
    that day (the unit it was on that day; a transfer on the day counts). Unit
    names are compared trimmed and upper-cased, since the same unit arrives in
    both spellings; a day before any located event has a NULL unit. Per unit:
    encounters, window days, days with any creatinine row, days without, and
    the share monitored in percent (rounded half up to one place).
    """
    window_days = days_in_stay(expected_monitoring_days(episodes).distinct(), encounter, p)
    located = located_units(location_event, "day_in_window")
    placed = carry_forward(window_days, located, KEY, "day_in_window", "event_ts", "unit", "unit")
    seen = creatinine.selectExpr(KEY, "scr_day AS day_in_window").distinct().selectExpr("*", "1 AS seen")
    per_encounter = placed.join(seen, [KEY, "day_in_window"], "left").groupBy("unit", KEY).agg(
        col("count(1) AS __days"), col("count(seen) AS __seen")
    )
    counts = per_encounter.groupBy("unit").agg(
        col("count(1) AS encounters"), col("sum(__days) AS window_days"), col("sum(__seen) AS monitored_days")
    )
    return counts.selectExpr(
        "unit", "encounters", "window_days", "monitored_days",
        "window_days - monitored_days AS missed_days",
        f"{pct_one_place('monitored_days', 'window_days')} AS pct_monitored",
    ).orderBy(F.desc("missed_days"), "unit")


def monitoring_worklist(
    episodes: DataFrame, creatinine: DataFrame, encounter: DataFrame, p: Params = DEFAULT
) -> DataFrame:
    """The day's creatinine follow-up list: exposed encounters still open in a risk
    window on the ``p.as_of`` day whose latest creatinine row on or before
    that day is missing or more than ``p.worklist_gap_days`` days old.

    Per listed encounter: the earliest start and latest risk end of its
    episodes covering the day, the last result day (NULL when none) and the
    days since it. Results are reduced to one row per encounter before they
    meet the list.
    """
    day = f"DATE '{p.as_of.isoformat()}'"
    open_eps = days_in_stay(
        episodes.where(f"exposure_start_day <= {day} AND risk_end_day >= {day}")
        .groupBy(KEY)
        .agg(col("min(exposure_start_day) AS exposure_start_day"), col("max(risk_end_day) AS risk_end_day")),
        encounter, p, day,
    )
    latest = creatinine.where(f"scr_day <= {day}").groupBy(KEY).agg(col("max(scr_day) AS last_scr_day"))
    return (
        open_eps.join(latest, KEY, "left")
        .selectExpr(KEY, "exposure_start_day", "risk_end_day", "last_scr_day",
                    f"datediff({day}, last_scr_day) AS days_since_scr")
        .where(f"last_scr_day IS NULL OR days_since_scr > {p.worklist_gap_days}")
    )


def compliance_summary(compliance: DataFrame) -> DataFrame:
    """One row: mean of the rounded percentages (rounded again, exactly),
    encounters below 100 and the total; NULL, NULL, 0 when empty."""
    agg = compliance.agg(
        col("sum(CAST(round(pct_compliance * 10.0D) AS BIGINT)) AS sum_tenths"),
        col("sum(CASE WHEN pct_compliance < 100 THEN 1 ELSE 0 END) AS encounters_with_gaps"),
        col("count(1) AS total_encounters"),
    )
    return agg.selectExpr(
        f"{mean_tenths('sum_tenths', 'total_encounters')} AS avg_pct_compliance",
        "CAST(encounters_with_gaps AS BIGINT) AS encounters_with_gaps",
        "total_encounters",
    )


def drug_level_monitoring(
    med_admin: DataFrame, medication: DataFrame, lab_result: DataFrame, lab_component: DataFrame, p: Params = DEFAULT
) -> DataFrame:
    """Per encounter and IV drug that needs level checks (vancomycin and the
    aminoglycosides): first dose, dosed days, and the first and highest level
    after the first dose, NULL if there is none.

    Levels are read as exact decimals in the unit they came in; unreadable
    ones still count as taken.
    """
    drugs = ", ".join(map(lit, ("vancomycin", *p.aminoglycosides)))
    assigned = f"coalesce({KEY} NOT IN ({', '.join(map(str, p.unassigned_encounters)) or 'NULL'}), true)"
    products = medication.where(in_list("lower(coalesce(route, ''))", p.iv_routes)).selectExpr(
        "medication_key", f"explode(filter(array({drugs}), d -> contains(lower(name), d))) AS drug"
    )
    courses = (
        med_admin.where(since("admin_ts", lookback_start(p)))
        .where(assigned)
        .join(products, "medication_key")
        .groupBy(KEY, "drug", col("to_date(admin_ts) AS cal_day"))
        .agg(col("min(admin_ts) AS first_of_day"))
        .groupBy(KEY, "drug")
        .agg(col("min(first_of_day) AS first_dose_instant"), col("count(*) AS dose_days"))
    )
    components = lab_component.selectExpr(
        "lab_component_key", f"explode(filter(array({drugs}), d -> contains(lower(name), concat(d, ' level')))) AS drug"
    )
    value = f"coalesce({parse_decimal('numeric_value', 20, 10)}, {parse_decimal('value', 20, 10)})"
    levels = lab_result.where(assigned).join(components, "lab_component_key").selectExpr(KEY, "drug", "result_ts", f"{value} AS level")
    after = levels.join(courses, [KEY, "drug"]).where("result_ts > first_dose_instant")
    found = after.groupBy(KEY, "drug").agg(col("min(result_ts) AS first_level_instant"), col("max(level) AS highest_level"))
    return courses.join(found, [KEY, "drug"], "left").select(
        KEY, "drug", "first_dose_instant", "dose_days", "first_level_instant", "highest_level"
    )
