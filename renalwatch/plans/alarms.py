"""Weekly alarms when kidney injuries in a hospital unit exceed its own past rate."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from renalwatch.config import DEFAULT, Params
from renalwatch.functions.columns import bare, col
from renalwatch.plans.exposure import lookback_start
from renalwatch.plans.surveillance import assigned

KEY = "encounter_key"
#: Weeks that are watched; those before them give the expected rate.
WATCHED_WEEKS = 52
#: Injuries beyond the expected ones at which an alarm is raised.
ALARM_EXCESS = 4


def unit_injury_alarms(location_event: DataFrame, units: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Per unit and watched week: patients, injuries, those expected, the excess so far, and whether it raises an alarm.

    ``units`` are the rows of ``unit_attribution``. A cumulative sum takes up
    what a week's injuries exceed, the limit lying between the unit's past
    rate and twice that rate. It never falls below zero and starts afresh
    after an alarm. Weeks run from Monday to Sunday and lie wholly in the
    lookback; units are compared in lower case without surrounding white
    space. Patients and injuries are counted per unit and week before the
    sums are formed, over the fixed number of watched weeks of each unit.
    """
    start = lookback_start(p)
    first = start + dt.timedelta(days=-start.weekday() % 7)
    end = p.as_of - dt.timedelta(days=p.as_of.weekday())
    watched = max(first, end - dt.timedelta(weeks=WATCHED_WEEKS))
    in_period = f"unit IS NOT NULL AND week_start >= DATE '{first}' AND week_start < DATE '{end}'"

    patients = (
        assigned(location_event, p)
        .selectExpr(KEY, f"{bare('unit_name')} AS unit", "CAST(date_trunc('WEEK', event_ts) AS DATE) AS week_start")
        .where(in_period)
        .distinct()
        .groupBy("unit", "week_start")
        .agg(F.count("*").alias("patients"))
        .withColumn("injuries", F.lit(0).cast("long"))
    )
    injuries = (
        assigned(units, p)
        .selectExpr(f"{bare('unit_at_aki')} AS unit", "CAST(date_trunc('WEEK', first_naki_day) AS DATE) AS week_start")
        .where(in_period)
        .groupBy("unit", "week_start")
        .agg(F.count("*").alias("injuries"))
        .withColumn("patients", F.lit(0).cast("long"))
    )
    is_watched = f"week_start >= DATE '{watched}'"
    per_unit = (
        patients.unionByName(injuries)
        .groupBy("unit", "week_start")
        .agg(F.sum("patients").alias("patients"), F.sum("injuries").alias("injuries"))
        .groupBy("unit")
        .agg(
            col("sum(patients) AS all_patients"),
            col(f"sum(CASE WHEN NOT ({is_watched}) THEN patients ELSE 0 END) AS past_patients"),
            col(f"sum(CASE WHEN NOT ({is_watched}) THEN injuries ELSE 0 END) AS past_injuries"),
            col(f"map_from_entries(collect_list(CASE WHEN {is_watched} THEN struct(week_start, struct(patients, injuries)) END)) AS weeks"),
        )
        .where("all_patients > 0")
    )
    every_week = f"sequence(DATE '{watched}', DATE '{end - dt.timedelta(weeks=1)}', INTERVAL 7 DAY)" if watched < end else "array()"
    counted = f"""transform({every_week}, w -> named_struct(
        'week_start', w, 'patients', coalesce(weeks[w].patients, 0L), 'injuries', coalesce(weeks[w].injuries, 0L),
        'expected', CASE WHEN past_patients > 0 THEN coalesce(weeks[w].patients, 0L) * past_injuries / past_patients ELSE 0D END))"""
    before = "coalesce(try_element_at(done, -1), 0D)"
    excess = f"""aggregate(counted, CAST(array() AS ARRAY<DOUBLE>), (done, w) -> concat(done, array(greatest(0D,
        CASE WHEN {before} < {ALARM_EXCESS} THEN {before} ELSE 0D END + w.injuries - w.expected / {math.log(2)!r}D))))"""
    return (
        per_unit.withColumn("counted", col(counted))
        .withColumn("excess", col(excess))
        .selectExpr("unit", "inline(arrays_zip(counted, excess))")
        .selectExpr("unit", "counted.*", "excess", f"excess >= {ALARM_EXCESS} AS alarm")
    )
