"""Vancomycin de-escalation evidence from MRSA nares screens and early cultures.

The flags are lab-only reporting proxies for a stewardship review; they are
not treatment advice. Text rules ignore context: "gram negative rods" reads
as a negative culture, and "MRSA detected" alone is not MRSA-positive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from renalwatch.config import (
    CULTURE_NAME,
    CULTURE_NEGATIVE_TEXT,
    DEFAULT,
    MRSA_MARKERS,
    MRSA_ORGANISM,
    NARES_NAME_ALL,
    NARES_NAME_ANY,
    NEGATIVE_TEXT,
    Params,
)
from renalwatch.functions.columns import col, contains_all, contains_any, flag, lit, pct_one_place
from renalwatch.operators.temporal import day_calendar, interval_join
from renalwatch.plans.exposure import flagged_doses

KEY = "encounter_key"


def vanc_iv_starts(med_admin: DataFrame, medication: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """First IV vancomycin day per encounter over all history."""
    return (
        flagged_doses(med_admin, medication, p)
        .where("vanc_iv")
        .groupBy(KEY)
        .agg(col("min(cal_day) AS vanc_iv_first_day"))
    )


def _results_in_window(starts: DataFrame, lab_result: DataFrame, lab_component: DataFrame, lo: int, hi: int):
    labs = lab_result.selectExpr(KEY, "lab_component_key", "value", "to_date(result_ts) AS result_day").join(
        lab_component.select("lab_component_key", "name"), "lab_component_key"
    )
    return interval_join(labs, starts.select(KEY, "vanc_iv_first_day"), KEY, "result_day",
                         col(f"date_add(vanc_iv_first_day, {lo})"), col(f"date_add(vanc_iv_first_day, {hi})"))


LAB_NAME = "lower(coalesce(name, ''))"
RESULT_TEXT = "lower(coalesce(value, ''))"


def mrsa_positive(text: str) -> str:
    """SQL: whether a culture's lower-cased result text reports MRSA."""
    return f"contains({text}, {lit(MRSA_ORGANISM)}) AND {contains_any(text, MRSA_MARKERS)}"


def nares_window_results(
    starts: DataFrame, lab_result: DataFrame, lab_component: DataFrame, p: Params = DEFAULT
) -> DataFrame:
    """Every lab result from ``p.nares_days_before`` days before to
    ``p.nares_days_after`` days after the first IV vancomycin day, flagged as
    an MRSA nares test and as negative text."""
    rows = _results_in_window(starts, lab_result, lab_component, -p.nares_days_before, p.nares_days_after)
    nares = f"{contains_all(LAB_NAME, NARES_NAME_ALL)} AND {contains_any(LAB_NAME, NARES_NAME_ANY)}"
    return rows.selectExpr(
        KEY,
        "result_day",
        f"{LAB_NAME} AS lab_name",
        f"{RESULT_TEXT} AS result_text",
        f"{flag(nares)} AS is_mrsa_nares_test",
        f"{flag(contains_any(RESULT_TEXT, NEGATIVE_TEXT))} AS is_negative",
    )


def nares_decision(nares_rows: DataFrame) -> DataFrame:
    """Whether any nares test was done, and whether any nares test was negative."""
    return nares_rows.groupBy(KEY).agg(
        col(f"max({flag('is_mrsa_nares_test = 1')}) AS any_nares_test"),
        col(f"max({flag('is_mrsa_nares_test = 1 AND is_negative = 1')}) AS any_nares_negative"),
    )


def culture_window_results(
    starts: DataFrame, lab_result: DataFrame, lab_component: DataFrame, p: Params = DEFAULT
) -> DataFrame:
    """Every lab result on calendar days ``p.culture_first_day`` to
    ``p.culture_last_day`` after the first IV vancomycin day (by result time)."""
    rows = _results_in_window(starts, lab_result, lab_component, p.culture_first_day, p.culture_last_day)
    return rows.selectExpr(KEY, "result_day", f"{LAB_NAME} AS lab_name", f"{RESULT_TEXT} AS result_text")


def culture_72h(culture_rows: DataFrame) -> DataFrame:
    """Per encounter: MRSA-positive, negative and any culture in the window."""
    culture = f"contains(lab_name, {lit(CULTURE_NAME)})"
    positive = mrsa_positive("result_text")
    negative = contains_any("result_text", CULTURE_NEGATIVE_TEXT)
    return culture_rows.groupBy(KEY).agg(
        col(f"max({flag(f'{culture} AND {positive}')}) AS mrsa_positive_72h"),
        col(f"max({flag(f'{culture} AND {negative}')}) AS culture_negative_72h"),
        col(f"max({flag(culture)}) AS any_culture_72h"),
    )


def lab_evidence(starts: DataFrame, lab_result: DataFrame, lab_component: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Per IV vancomycin encounter, the flags of ``nares_decision`` and
    ``culture_72h`` together, in one pass over the lab results.

    Only nares tests and cultures can set a flag, and which a result is
    follows from its component alone, so the other results leave at the
    (small, fixed) component dimension before any shuffle. The kept results
    are reduced to one row per encounter and day ("any" flags, combined
    map-side) and matched to one day calendar per start that spans both the
    nares and the culture window. An encounter with no nares test or culture
    in its windows gets no row, which the left joins of
    ``vanc_appropriateness`` read as zeros.
    """
    nares = f"{contains_all(LAB_NAME, NARES_NAME_ALL)} AND {contains_any(LAB_NAME, NARES_NAME_ANY)}"
    culture = f"contains({LAB_NAME}, {lit(CULTURE_NAME)})"
    kinds = lab_component.selectExpr(
        "lab_component_key", f"{nares} AS is_nares", f"{culture} AS is_culture"
    ).where("is_nares OR is_culture")
    positive = mrsa_positive("result_text")
    days = (
        lab_result.selectExpr(KEY, "lab_component_key", "to_date(result_ts) AS result_day", f"{RESULT_TEXT} AS result_text")
        .join(kinds, "lab_component_key")
        .groupBy(KEY, "result_day")
        .agg(
            col("bool_or(is_nares) AS nares"),
            col(f"bool_or(is_nares AND {contains_any('result_text', NEGATIVE_TEXT)}) AS nares_negative"),
            col("bool_or(is_culture) AS culture"),
            col(f"bool_or(is_culture AND {positive}) AS culture_positive"),
            col(f"bool_or(is_culture AND {contains_any('result_text', CULTURE_NEGATIVE_TEXT)}) AS culture_negative"),
        )
    )
    n_lo, n_hi, c_lo, c_hi = -p.nares_days_before, p.nares_days_after, p.culture_first_day, p.culture_last_day
    spans = starts.selectExpr(
        KEY,
        f"date_add(vanc_iv_first_day, {n_lo}) AS n_lo", f"date_add(vanc_iv_first_day, {n_hi}) AS n_hi",
        f"date_add(vanc_iv_first_day, {c_lo}) AS c_lo", f"date_add(vanc_iv_first_day, {c_hi}) AS c_hi",
    )
    cal = day_calendar(spans, "least(n_lo, c_lo)", "greatest(n_hi, c_hi)", out="result_day")
    hit = cal.join(days, [KEY, "result_day"])
    in_nares, in_culture = "result_day BETWEEN n_lo AND n_hi", "result_day BETWEEN c_lo AND c_hi"
    return hit.groupBy(KEY).agg(
        col(f"max({flag(f'{in_nares} AND nares')}) AS any_nares_test"),
        col(f"max({flag(f'{in_nares} AND nares_negative')}) AS any_nares_negative"),
        col(f"max({flag(f'{in_culture} AND culture_positive')}) AS mrsa_positive_72h"),
        col(f"max({flag(f'{in_culture} AND culture_negative')}) AS culture_negative_72h"),
        col(f"max({flag(f'{in_culture} AND culture')}) AS any_culture_72h"),
    )


def vanc_appropriateness(episodes: DataFrame, decision: DataFrame, cultures: DataFrame | None = None) -> DataFrame:
    """One row per exposure episode with its encounter's nares and culture flags
    (0 when missing) and the two de-escalation proxies.

    ``decision`` and ``cultures`` are the per-encounter frames of
    ``nares_decision`` and ``culture_72h``; a frame holding all five flags,
    such as ``lab_evidence``, may be passed alone as ``decision``.
    """
    joined = episodes.select(KEY, "exposure_start_day").join(decision, KEY, "left")
    if cultures is not None:
        joined = joined.join(cultures, KEY, "left")
    z = {c: f"coalesce({c}, 0)" for c in (
        "any_nares_test", "any_nares_negative", "any_culture_72h", "mrsa_positive_72h", "culture_negative_72h")}
    return joined.selectExpr(
        KEY,
        "exposure_start_day",
        f"{z['any_nares_test']} AS any_nares_test",
        f"{z['any_nares_negative']} AS nares_negative_flag",
        f"{z['any_culture_72h']} AS any_culture_72h",
        f"{z['mrsa_positive_72h']} AS mrsa_positive_72h",
        f"{z['culture_negative_72h']} AS culture_negative_72h",
        f"{flag(z['any_nares_negative'] + ' = 1')} AS deescalate_by_nares",
        f"{flag(z['any_culture_72h'] + ' = 1 AND ' + z['mrsa_positive_72h'] + ' = 0 AND ' + z['culture_negative_72h'] + ' = 1')}"
        " AS deescalate_by_72h",
    )


def _count_if(cond: str, name: str):
    return col(f"CAST(sum({flag(cond)}) AS BIGINT) AS {name}")


def deescalation_eligibility(appropriateness: DataFrame) -> DataFrame:
    """One row: episodes, eligible episodes under each rule and their shares."""
    agg = appropriateness.agg(
        col("count(1) AS vanc_exposure_events"),
        _count_if("deescalate_by_nares = 1", "nares_neg_eligible"),
        _count_if("deescalate_by_72h = 1", "culture_72h_eligible"),
    )
    return agg.selectExpr(
        "*",
        f"{pct_one_place('nares_neg_eligible', 'vanc_exposure_events')} AS pct_nares_neg_eligible",
        f"{pct_one_place('culture_72h_eligible', 'vanc_exposure_events')} AS pct_culture_72h_eligible",
    )


def nares_negative_summary(appropriateness: DataFrame) -> DataFrame:
    """One row: episodes, those with a negative nares screen, those eligible by it."""
    return appropriateness.agg(
        col("count(1) AS vanc_exposure_events"),
        _count_if("nares_negative_flag = 1", "nares_negative_events"),
        _count_if("nares_negative_flag = 1 AND deescalate_by_nares = 1", "deescalation_eligible_by_nares"),
    )


def culture_negative_summary(appropriateness: DataFrame) -> DataFrame:
    """One row: the 72-hour culture funnel of episodes."""
    return appropriateness.agg(
        col("count(1) AS vanc_exposure_events"),
        _count_if("any_culture_72h = 1", "had_culture_72h"),
        _count_if("culture_negative_72h = 1", "culture_negative_72h_events"),
        _count_if("culture_negative_72h = 1 AND deescalate_by_72h = 1", "deescalation_eligible_by_72h"),
    )
