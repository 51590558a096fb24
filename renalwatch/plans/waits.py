"""How long patients wait for their first drug level, as quantile sketches that merge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from renalwatch.config import DEFAULT, Params
from renalwatch.functions.columns import bare, col
from renalwatch.plans.surveillance import assigned

#: Size of a sketch: ranks read from it are off by well under one per cent.
SKETCH_SIZE = 1000


def level_waits(courses: DataFrame, location_event: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Hours from first dose to first level of each course, with the month and the unit of the first dose.

    ``courses`` are rows of ``drug_level_monitoring``. The unit is that of the
    latest located event up to the first dose, of several at one instant the
    smallest name, in lower case without surrounding white space.
    """
    measured = courses.where("first_level_instant IS NOT NULL").select("encounter_key", "drug", "first_dose_instant", "first_level_instant")
    located = assigned(location_event, p).where("unit_name IS NOT NULL").select("encounter_key", "event_ts", "unit_name")
    units = (
        measured.select("encounter_key", "first_dose_instant")
        .distinct()
        .join(located, "encounter_key")
        .where("event_ts <= first_dose_instant")
        .groupBy("encounter_key", "first_dose_instant", "event_ts")
        .agg(F.min("unit_name").alias("unit_name"))
        .groupBy("encounter_key", "first_dose_instant")
        .agg(F.max_by("unit_name", "event_ts").alias("unit_name"))
    )
    return measured.join(units, ["encounter_key", "first_dose_instant"], "left").selectExpr(
        f"{bare('unit_name')} AS unit",
        "CAST(trunc(first_dose_instant, 'MM') AS DATE) AS month",
        "timestampdiff(MICROSECOND, first_dose_instant, first_level_instant) / 3600000000D AS hours",
    )


def month_summaries(waits: DataFrame) -> DataFrame:
    """One small summary per unit and month: the number of waits and a sketch of their distribution."""
    return waits.groupBy("unit", "month").agg(F.count("*").alias("waits"), F.kll_sketch_agg_double("hours", SKETCH_SIZE).alias("sketch"))


def wait_percentiles(summaries: DataFrame) -> DataFrame:
    """Median and 90th percentile per unit and month, and per unit and year, from stored summaries alone."""
    periods = "inline(array(struct('month' AS period, month AS period_start), struct('year' AS period, CAST(trunc(month, 'YEAR') AS DATE) AS period_start)))"
    return (
        summaries.selectExpr("unit", "waits", "sketch", periods)
        .groupBy("unit", "period", "period_start")
        .agg(F.sum("waits").alias("waits"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
        .select(
            "unit", "period", "period_start", "waits",
            *(F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(n) for q, n in ((0.5, "p50_hours"), (0.9, "p90_hours"))),
        )
    )
