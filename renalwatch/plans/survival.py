"""Time from nephrotoxin exposure to kidney injury, stays that end or go on taken into account."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from renalwatch.config import DEFAULT, Params
from renalwatch.functions.columns import col
from renalwatch.plans.exposure import lookback_start, nephrotoxin_products, since
from renalwatch.plans.stays import last_seen
from renalwatch.plans.surveillance import assigned

KEY = "encounter_key"


def observed_times(
    episodes: DataFrame, baseline: DataFrame, aki: DataFrame, encounter: DataFrame, seen: DataFrame, p: Params = DEFAULT
) -> DataFrame:
    """Per exposed encounter with a baseline: the day its exposure began, days watched since, and whether they end in injury.

    An encounter without injury is watched to the end of its last risk window
    or of its stay, whichever is earlier. ``seen`` gives the end of open stays.
    """
    exposed = (
        assigned(episodes, p)
        .groupBy(KEY)
        .agg(F.min("exposure_start_day").alias("first_day"), F.max("risk_end_day").alias("risk_end_day"))
        .join(baseline.where("baseline_scr_mgdl IS NOT NULL").select(KEY), KEY)
    )
    end = "greatest(first_day, least(risk_end_day, to_date(coalesce(discharge_ts, seen_ts))))"
    return (
        exposed.join(aki.select(KEY, "first_naki_day"), KEY, "left")
        .join(encounter.select(KEY, "discharge_ts"), KEY, "left")
        .join(seen, KEY, "left")
        .selectExpr(
            KEY, "first_day", f"datediff(coalesce(first_naki_day, {end}), first_day) AS day", "first_naki_day IS NOT NULL AS injured"
        )
    )


def time_to_injury_by_drug(
    episodes: DataFrame,
    baseline: DataFrame,
    aki: DataFrame,
    med_admin: DataFrame,
    medication: DataFrame,
    lab_result: DataFrame,
    encounter: DataFrame,
    p: Params = DEFAULT,
) -> DataFrame:
    """Kaplan-Meier curve of each nephrotoxic drug: the share of encounters still free of injury.

    An encounter belongs to the drugs given by the day its exposure began,
    day 0. There is a row for each day with an injury: how many encounters
    were still watched then, how many were injured, and the share free of
    injury since day 0. Encounters are counted per drug and day first, so the
    curves are worked out on a row per day.
    """
    times = observed_times(episodes, baseline, aki, encounter, last_seen(med_admin, lab_result), p)
    given = (
        med_admin.where(since("admin_ts", lookback_start(p)))
        .join(nephrotoxin_products(medication, p), "medication_key")
        .groupBy(KEY, "drug")
        .agg(F.to_date(F.min("admin_ts")).alias("given_day"))
    )
    by_day = Window.partitionBy("drug").orderBy("day")
    return (
        times.join(given, KEY)
        .where("given_day <= first_day")
        .groupBy("drug", "day")
        .agg(F.count("*").alias("leaving"), F.count_if("injured").alias("injured"))
        .withColumn("at_risk", F.sum("leaving").over(by_day.rowsBetween(0, Window.unboundedFollowing)))
        .where("injured > 0")
        .withColumn("injury_free", F.product(col("1 - injured / at_risk")).over(by_day))
        .select("drug", "day", "at_risk", "injured", "injury_free")
    )
