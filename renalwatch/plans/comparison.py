"""Exposed stays compared with similar unexposed ones, paired by their chance of exposure."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from renalwatch.config import DEFAULT, Params
from renalwatch.functions.columns import col
from renalwatch.operators.logistic import fit, log_odds
from renalwatch.operators.matching import match_within
from renalwatch.plans.exposure import lookback_start, since
from renalwatch.plans.outcomes import readmission_flags
from renalwatch.plans.surveillance import assigned

KEY = "encounter_key"
#: What may make an exposure likelier: first creatinine, earlier stays, year and class of the stay.
TERMS = ("ln_first_scr", "ln_earlier_stays", "year_from_2020", "inpatient")
#: Partners differ by at most so many standard deviations of the log odds.
CALIPER = 0.2


def comparable_stays(encounter: DataFrame, creatinine: DataFrame, episodes: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Stays of the lookback with a positive creatinine: ``exposed`` (0 or 1) and the terms of the model."""
    first_scr = creatinine.where("scr_mgdl > 0").groupBy(KEY).agg(F.min(F.struct("scr_day", "scr_mgdl"))["scr_mgdl"].alias("first_scr"))
    # Stays without a patient are each on their own, so that they don't share one window.
    patient = Window.partitionBy("patient_key", col(f"CASE WHEN patient_key IS NULL THEN {KEY} END")).orderBy("admission_ts")
    return (
        assigned(encounter, p)
        .withColumn("earlier_stays", F.rank().over(patient) - 1)
        .where(since("admission_ts", lookback_start(p)))
        .join(first_scr, KEY)
        .join(episodes.selectExpr(KEY, "1 AS hit").distinct(), KEY, "left")
        .selectExpr(
            KEY,
            "coalesce(hit, 0) AS exposed",
            "ln(first_scr) AS ln_first_scr",
            "ln(1D + earlier_stays) AS ln_earlier_stays",
            "CAST(year(admission_ts) - 2020 AS DOUBLE) AS year_from_2020",
            "CASE WHEN encounter_class = 'Inpatient' THEN 1D ELSE 0D END AS inpatient",
        )
    )


def matched_stays(stays: DataFrame) -> DataFrame:
    """``stays`` with the chance of exposure, ``score``, and the partner's ``match_key``.

    ``stays`` should be a stored table, since the model passes over it several
    times. Without exposed or unexposed stays there is no score and no partner.
    """
    if stays.select("exposed").distinct().count() < 2:
        return stays.withColumns({"score": F.lit(None).cast("double"), "match_key": F.lit(None).cast("long")})
    scored = stays.withColumn("log_odds", col(log_odds(list(TERMS), fit(stays, list(TERMS), "exposed").tolist())))
    spread = scored.agg(F.stddev_pop("log_odds")).first()[0]
    groups = scored.selectExpr(KEY, "exposed = 1 AS is_exposed", "log_odds")
    partners = match_within(groups, KEY, "is_exposed", "log_odds", CALIPER * spread).withColumnRenamed("match", "match_key")
    return scored.withColumn("score", col("1 / (1 + exp(-log_odds))")).drop("log_odds").join(partners, KEY, "left")


def balance(matched: DataFrame) -> DataFrame:
    """Per term and stage ('before' or 'after' matching): the mean of both groups and their standardised difference."""
    values = ", ".join(f"struct('{t}' AS term, {t} AS value)" for t in TERMS)
    stages = "CASE WHEN match_key IS NULL THEN array('before') ELSE array('before', 'after') END"
    sides = {"exposed": "exposed = 1", "unexposed": "exposed = 0"}
    return (
        matched.withColumn("stage", col(f"explode({stages})"))
        .selectExpr("exposed", "stage", f"inline(array({values}))")
        .groupBy("term", "stage")
        .agg(
            *(col(f"avg(CASE WHEN {s} THEN value END) AS {n}_mean") for n, s in sides.items()),
            *(col(f"var_pop(CASE WHEN {s} THEN value END) AS {n}_var") for n, s in sides.items()),
        )
        .selectExpr(
            "term", "stage", "exposed_mean", "unexposed_mean",
            "(exposed_mean - unexposed_mean) / nullif(sqrt((exposed_var + unexposed_var) / 2), 0D) AS standardised_difference",
        )
    )


def matched_outcomes(matched: DataFrame, encounter: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Length of stay and 30-day readmission of the matched stays, exposed and not.

    Days count from admission to discharge date; open stays leave the mean.
    """
    stays = encounter.selectExpr(KEY, "datediff(to_date(discharge_ts), to_date(admission_ts)) AS los_days")
    return (
        matched.where("match_key IS NOT NULL")
        .join(stays, KEY)
        .join(readmission_flags(encounter, p).select(KEY, "readmitted_30d"), KEY)
        .groupBy(col("exposed = 1 AS exposed"))
        .agg(
            F.count("*").alias("stays"),
            F.avg("los_days").alias("avg_los_days"),
            F.sum("readmitted_30d").alias("readmissions_30d"),
            F.avg("readmitted_30d").alias("readmission_rate"),
        )
    )
