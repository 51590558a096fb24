"""Structured Streaming upkeep of the encounter-day summary and injury alerts.

Doses (and lab results) are read as file streams. Each micro-batch is
reduced to encounter-day partials and written under its batch id, which the
stream's checkpoint ties to the offsets it consumed: a restarted query
replays at most the batch in flight and overwrites the same folder, so no
row is lost or counted twice. There is no watermark: a late dose, however
late, lands in its own day's partials, and the day-grain state is combined
when read. The exposure rule then runs over the combined days, so a late
day also changes the rule for the later rows of its encounter.

Lab results are stored the same way, as each encounter-day's lowest and
highest creatinine, which is all the injury rule reads.

Alerts go one step further: after each batch, the injury rule is rerun for
the encounters that batch touched, from all partials stored so far, and the
new row (or its absence) is appended under the batch id. The current alert
of an encounter is its row from the latest batch that touched it. Alert
partials are stored in order of encounter hash buckets, so a batch skips
what is stored for other buckets than those of the encounters it touched.

A batch takes files up to a size, not one file, and leaves one folder per
kind of partials. Each batch looks through the folders of all earlier ones,
so their number must follow the volume of the input, not its number of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from renalwatch.config import DEFAULT, Params
from renalwatch.plans import exposure, injury
from renalwatch.sources.reader import conform
from renalwatch.sources.schemas import struct
from renalwatch.streaming.state import digest, source_files, state_folder

KEY = "encounter_key"

# Version of the stored partials and of the rules behind them, to be raised with either; part of every stream folder name so a
# changed layout never resumes from folders written by an older one.
LAYOUT = "5"
# Input files of one table taken together in a batch; a larger file comes alone.
BATCH_BYTES = 1 << 30

DOSE_PARTIALS = T.StructType([
    T.StructField(KEY, T.LongType()),
    T.StructField("cal_day", T.DateType()),
    T.StructField("ntx_names", T.ArrayType(T.StringType())),
    T.StructField("vanc_iv", T.BooleanType()),
    T.StructField("ag_iv", T.BooleanType()),
])

LAB_PARTIALS = T.StructType([
    T.StructField(KEY, T.LongType()),
    T.StructField("scr_day", T.DateType()),
    T.StructField("day_min", T.DoubleType()),
    T.StructField("day_max", T.DoubleType()),
])


def stream_root(
    spark: SparkSession, base: str, query: str, source_dir: str, facts: tuple[str, ...], dimensions: tuple[str, ...], p: Params
) -> str:
    """The state folder of a query, its input files and its parameters.

    A rerun over the same or more fact files resumes; a changed fact file,
    dimension, parameter or layout starts afresh.
    """
    made_by = digest(LAYOUT, source_dir, p, source_files(spark, source_dir, *dimensions))
    return state_folder(spark, f"{base.rstrip('/')}/streams/{query}/{made_by}", source_files(spark, source_dir, *facts))


def read_stream(spark: SparkSession, landing_dir: str, table: str) -> DataFrame:
    """A file stream of one source table: the Parquet files in ``landing_dir``
    named ``<table>*.parquet``, taken oldest first, up to ``BATCH_BYTES`` at a
    time, conformed on read. Where
    ``<table>.parquet`` is a folder, the files in it are the stream."""
    pattern = f"{table}*.parquet"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{landing_dir.rstrip('/')}/{table}.parquet")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path) and fs.getFileStatus(path).isDirectory():
        landing_dir, pattern = path.toString(), "*.parquet"
    schema = spark.read.option("pathGlobFilter", pattern).parquet(landing_dir).schema
    raw = (
        spark.readStream.schema(schema)
        .option("pathGlobFilter", pattern)
        .option("maxBytesPerTrigger", BATCH_BYTES)
        .parquet(landing_dir)
    )
    return conform(raw, table)


def dose_partials(doses: DataFrame, medication: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Encounter-day partials of doses since the lookback start: the set of
    counted nephrotoxin names and the two IV flags."""
    flagged = exposure.flagged_doses(doses.where(exposure.since("admin_ts", exposure.lookback_start(p))), medication, p)
    return flagged.groupBy(KEY, "cal_day").agg(
        F.array_sort(F.collect_set(F.when(F.col("counts_ntx"), F.col("med_name")))).alias("ntx_names"),
        F.bool_or("vanc_iv").alias("vanc_iv"),
        F.bool_or("ag_iv").alias("ag_iv"),
    )


def combine_dose_partials(partials: DataFrame) -> DataFrame:
    """The daily summary from partials of any number of batches."""
    return partials.groupBy(KEY, "cal_day").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("ntx_names")))).cast("long").alias("ntmx_count"),
        F.bool_or("vanc_iv").alias("vanc_iv_day"),
        F.bool_or("ag_iv").alias("ag_iv_day"),
    )


# Encounter hash buckets of the stored alert partials.
BUCKETS = 64
BUCKET = f"pmod(xxhash64({KEY}), {BUCKETS})"


def _write_batch(df: DataFrame, path: str, batch_id: int, bucketed: bool = False) -> None:
    if bucketed:
        df = df.selectExpr("*", f"CAST({BUCKET} AS INT) AS bucket").repartition("bucket").sortWithinPartitions("bucket")
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def _read_buckets(spark: SparkSession, path: str, schema: T.StructType, buckets: list[int]) -> DataFrame:
    """Stored partials of the given buckets only (files are sorted by bucket, so
    stretches without any of them are skipped)."""
    full = T.StructType([*schema.fields, T.StructField("bucket", T.IntegerType())])
    try:
        df = spark.read.schema(full).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise
    return df.where(F.col("bucket").isin(buckets)).select(*schema.fieldNames())


def _read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def daily_summary_stream(spark: SparkSession, landing_dir: str, medication: DataFrame, root: str,
                         p: Params = DEFAULT) -> DataFrame:
    """Run the dose stream to the end of its input and return ``exposure_days``."""
    medication = conform(medication, "medication")
    partial_dir = f"{root}/partials/doses"

    def batch(df: DataFrame, batch_id: int) -> None:
        _write_batch(dose_partials(df, medication, p), partial_dir, batch_id)

    stream = read_stream(spark, landing_dir, "med_admin")
    q = (stream.writeStream.foreachBatch(batch).option("checkpointLocation", f"{root}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    partials = _read_batches(spark, partial_dir, DOSE_PARTIALS)
    return exposure.exposure_days(combine_dose_partials(partials), p)


def _aki_rows(dose_parts: DataFrame, lab_parts: DataFrame, p: Params) -> DataFrame:
    episodes = exposure.exposure_episodes(exposure.exposure_runs(exposure.exposure_days(combine_dose_partials(dose_parts), p)), p)
    return injury.aki_from_days(episodes, injury.combine_creatinine_days(lab_parts), p)


ALERTS = T.StructType([
    T.StructField(KEY, T.LongType()),
    T.StructField("first_naki_day", T.DateType()),
    T.StructField("peak_scr_mgdl", T.DoubleType()),
    T.StructField("kdigo_delta_type", T.StringType()),
    T.StructField("injured", T.BooleanType()),
    T.StructField("batch_id", T.LongType()),
])


def aki_alert_stream(spark: SparkSession, landing_dir: str, medication: DataFrame,
                     lab_component: DataFrame, root: str, p: Params = DEFAULT) -> DataFrame:
    """Run the dose and lab streams to the end of their input and return the
    current injury row of every injured encounter."""
    medication = conform(medication, "medication")
    lab_component = conform(lab_component, "lab_component")
    dose_dir, lab_dir, alert_dir = f"{root}/partials/doses", f"{root}/partials/labs", f"{root}/alerts"

    doses = read_stream(spark, landing_dir, "med_admin").select(
        F.lit("dose").alias("kind"), KEY, "medication_key", F.col("admin_ts").alias("ts"),
        F.lit(None).cast("long").alias("lab_component_key"), F.lit(None).cast("string").alias("numeric_value"),
        F.lit(None).cast("string").alias("unit"),
    )
    labs = read_stream(spark, landing_dir, "lab_result").select(
        F.lit("lab").alias("kind"), KEY, F.lit(None).cast("long").alias("medication_key"),
        F.col("result_ts").alias("ts"), "lab_component_key", "numeric_value", "unit",
    )

    def batch(df: DataFrame, batch_id: int) -> None:
        d = df.where(F.col("kind") == "dose").select(KEY, "medication_key", F.col("ts").alias("admin_ts"))
        lab = df.where(F.col("kind") == "lab").select(
            KEY, "lab_component_key", F.col("ts").alias("result_ts"), "numeric_value",
            F.lit(None).cast("string").alias("value"), "unit",
        )
        _write_batch(dose_partials(d, medication, p), dose_dir, batch_id, bucketed=True)
        scr = injury.creatinine_results(lab, lab_component, p)
        _write_batch(injury.creatinine_days(scr), lab_dir, batch_id, bucketed=True)
        touched = df.select(KEY).distinct()
        buckets = [r[0] for r in touched.selectExpr(f"{BUCKET} AS b").distinct().collect()]
        dose_parts = _read_buckets(spark, dose_dir, DOSE_PARTIALS, buckets).join(touched, KEY, "left_semi")
        lab_parts = _read_buckets(spark, lab_dir, LAB_PARTIALS, buckets).join(touched, KEY, "left_semi")
        rows = _aki_rows(dose_parts, lab_parts, p).withColumn("injured", F.lit(True))
        current = touched.join(rows, KEY, "left").select(
            KEY, "first_naki_day", "peak_scr_mgdl", "kdigo_delta_type",
            F.coalesce("injured", F.lit(False)).alias("injured"), F.lit(batch_id).cast("long").alias("batch_id"),
        )
        _write_batch(current.drop("batch_id"), alert_dir, batch_id)

    q = (doses.unionByName(labs).writeStream.foreachBatch(batch)
         .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return current_alerts(spark, alert_dir)


def current_alerts(spark: SparkSession, alert_dir: str) -> DataFrame:
    """The latest alert row of each encounter, for encounters now injured."""
    alerts = _read_batches(spark, alert_dir, ALERTS)
    latest = alerts.groupBy(KEY).agg(F.max_by(F.struct("first_naki_day", "peak_scr_mgdl", "kdigo_delta_type", "injured"),
                                             "batch_id").alias("a"))
    return latest.where("a.injured").select(
        KEY, F.col("a.first_naki_day").alias("first_naki_day"), F.col("a.peak_scr_mgdl").alias("peak_scr_mgdl"),
        F.col("a.kdigo_delta_type").alias("kdigo_delta_type"),
    )
