"""Keeping the stored exposure episodes and kidney injuries current as rows arrive.

Doses and lab results arrive in batches, late rows included. Each merge
stores the batch as encounter-day partials (the day's nephrotoxin names and
IV flags, the day's lowest and highest creatinine) in order of encounter
hash buckets, recomputes episodes and injuries for every encounter the batch
touches from the partials of all batches so far, reading back only the
touched buckets, and publishes a new version of both tables with the
untouched encounters carried over. Both rules are local to an encounter and
read nothing finer than these day rows, so the merged tables equal the rules
run over everything that has arrived.

Storing a batch overwrites that batch's folder, so replaying a batch changes
nothing; a version is read only once committed, so a merge stopped halfway
is simply run again on restart, and ``next_batch`` tells where to resume.
"""

from __future__ import annotations

import re
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from renalwatch.config import DEFAULT, Params
from renalwatch.plans import exposure, injury
from renalwatch.sources.reader import conform, declared_names
from renalwatch.sources.schemas import struct
from renalwatch.streaming.continuous import (
    BUCKET, DOSE_PARTIALS, LAB_PARTIALS, combine_dose_partials, dose_partials,
)

KEY = "encounter_key"
# Version of the stored layout, for callers that name store folders by it.
LAYOUT = "4"
# A committed state version: its sequence number and the batch it merged.
_VERSION = re.compile(r"^v=(\d{8})-batch=(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def committed_children(spark: SparkSession, path: str, pattern: re.Pattern) -> list[tuple]:
    """(numbers..., folder) for each committed child folder whose name matches."""
    fs, base, jvm = _fs(spark, path)
    if not fs.exists(base):
        return []
    out = []
    for st in fs.listStatus(base):
        m = pattern.match(st.getPath().getName())
        if st.isDirectory() and m and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append((*map(int, m.groups()), st.getPath().toString()))
    return sorted(out)


def recompute(doses: DataFrame, labs: DataFrame, medication: DataFrame, lab_component: DataFrame, p: Params):
    """Episodes and injuries from raw doses and labs (whole encounters)."""
    episodes = exposure.episodes_from_doses(doses, medication, p)
    scr = injury.creatinine_results(labs, lab_component, p)
    return episodes, injury.aki_from_sources(episodes, scr, p)


class InjuryStore:
    """Stored ``exposure_episodes`` and ``aki_events`` under ``root``."""

    def __init__(self, spark: SparkSession, root: str, medication: DataFrame, lab_component: DataFrame,
                 p: Params = DEFAULT):
        self.spark, self.root, self.p = spark, root.rstrip("/"), p
        self.medication = conform(medication, "medication")
        self.lab_component = conform(lab_component, "lab_component")

    # -- layout ---------------------------------------------------------
    def _arrived(self, table: str) -> str:
        return f"{self.root}/arrived/{table}"

    def _versions(self) -> list[tuple[int, str]]:
        return committed_children(self.spark, f"{self.root}/state", _VERSION)

    def _read_arrived(self, table: str, schema, buckets: list[int]) -> DataFrame:
        """Stored partials of committed batches, of the given buckets only (files
        are sorted by bucket, so stretches without any of them are skipped)."""
        batches = committed_children(self.spark, self._arrived(table), re.compile(r"^batch=(\d+)$"))
        full = T.StructType([*schema.fields, T.StructField("bucket", T.IntegerType())])
        if not batches:
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.schema(full).parquet(*[b[-1] for b in batches])
        return df.where(F.col("bucket").isin(buckets)).select(*schema.fieldNames())

    def _store(self, table: str, partials: DataFrame, schema, batch_id: int) -> DataFrame:
        """Write one batch's partials in order of encounter buckets and read them back."""
        path = f"{self._arrived(table)}/batch={batch_id}"
        # Static overwrite replaces the whole batch folder and leaves the
        # _SUCCESS marker that tells a committed batch from a broken one.
        # Every merge looks through all earlier batches, so the number of their
        # folders and files must follow their volume, not the number of buckets.
        bucketed = partials.selectExpr("*", f"CAST({BUCKET} AS INT) AS bucket").repartition("bucket").sortWithinPartitions("bucket")
        bucketed.write.option("partitionOverwriteMode", "static").mode("overwrite").parquet(path)
        full = T.StructType([*schema.fields, T.StructField("bucket", T.IntegerType())])
        return self.spark.read.schema(full).parquet(path)

    def merged_batches(self) -> set[int]:
        return {v[1] for v in self._versions()}

    def next_batch(self) -> int:
        done = self.merged_batches()
        return max(done) + 1 if done else 1

    def episodes(self) -> DataFrame:
        return self._current("exposure_episodes")

    def aki_events(self) -> DataFrame:
        return self._current("aki_events")

    def _empty(self, name: str) -> DataFrame:
        if not hasattr(self, "_empties"):
            ep, aki = recompute(
                self.spark.createDataFrame([], struct("med_admin")),
                self.spark.createDataFrame([], struct("lab_result")),
                self.medication, self.lab_component, self.p,
            )
            self._empties = {"exposure_episodes": ep, "aki_events": aki}
        return self._empties[name]

    def _current(self, name: str) -> DataFrame:
        v = self._versions()
        empty = self._empty(name)
        if not v:
            return empty
        return self.spark.read.schema(empty.schema).parquet(f"{v[-1][-1]}/{name}")

    # -- merge ----------------------------------------------------------
    def merge(self, batch_id: int, doses: DataFrame, labs: DataFrame) -> None:
        """Merge one batch of dose and lab rows (any columns the sources accept)."""
        doses = conform(doses, "med_admin")
        labs = conform(labs, "lab_result")
        scr = injury.creatinine_results(labs, self.lab_component, self.p)
        stored_doses = self._store("med_admin", dose_partials(doses, self.medication, self.p), DOSE_PARTIALS, batch_id)
        stored_labs = self._store("lab_result", injury.creatinine_days(scr), LAB_PARTIALS, batch_id)
        # Rows that leave no partial (unknown product, no creatinine, before
        # the lookback) cannot change an encounter, so they touch nothing.
        touched = stored_doses.select(KEY).unionByName(stored_labs.select(KEY)).distinct()
        # At most BUCKETS small integers reach the driver.
        buckets = [r[0] for r in stored_doses.select("bucket").union(stored_labs.select("bucket")).distinct().collect()]

        all_doses = self._read_arrived("med_admin", DOSE_PARTIALS, buckets).join(touched, KEY, "left_semi")
        all_labs = self._read_arrived("lab_result", LAB_PARTIALS, buckets).join(touched, KEY, "left_semi")

        versions = self._versions()
        number = versions[-1][0] + 1 if versions else 1
        target = f"{self.root}/state/v={number:08d}-batch={batch_id}"
        new_ep = exposure.exposure_episodes(
            exposure.exposure_runs(exposure.exposure_days(combine_dose_partials(all_doses), self.p)), self.p
        )
        kept_ep = self.episodes().join(touched, KEY, "left_anti")
        kept_ep.unionByName(new_ep).write.mode("overwrite").parquet(f"{target}/exposure_episodes")
        # The touched encounters' episodes are read back rather than recomputed.
        written_ep = self.spark.read.schema(new_ep.schema).parquet(f"{target}/exposure_episodes")
        touched_ep = written_ep.join(touched, KEY, "left_semi")
        new_aki = injury.aki_from_days(touched_ep, injury.combine_creatinine_days(all_labs), self.p)
        kept_aki = self.aki_events().join(touched, KEY, "left_anti")
        kept_aki.unionByName(new_aki).write.mode("overwrite").parquet(f"{target}/aki_events")
        # The version folder counts as committed once its marker exists.
        fs, _, jvm = _fs(self.spark, target)
        fs.create(jvm.org.apache.hadoop.fs.Path(target, "_SUCCESS"), True).close()


def merge_batches(store: InjuryStore, doses: DataFrame, labs: DataFrame, batch_col: str = "batch_id") -> DataFrame:
    """Merge every batch of ``doses`` and ``labs`` (tagged by ``batch_col``) in
    order, resuming after the last merged batch, and return the stored injuries.

    Picking one batch may take reading all rows, so those of the batches to
    merge are first dealt to a folder per batch, which is removed at the end.
    """
    landing = f"{store.root}/landing/{uuid4().hex}"
    fs, folder, jvm = _fs(store.spark, landing)
    merged = F.coalesce(F.col(batch_col).isin(store.merged_batches()), F.lit(False))
    ids, landed = set(), []
    try:
        for table, rows in (("med_admin", doses), ("lab_result", labs)):
            path = f"{landing}/{table}"
            arrived = rows.where(~merged).select(*declared_names(rows, table), batch_col)
            arrived.write.partitionBy(batch_col).parquet(path)
            landed.append(store.spark.read.schema(arrived.schema).parquet(path))
            names = [s.getPath().getName() for s in fs.listStatus(jvm.org.apache.hadoop.fs.Path(path)) if s.isDirectory()]
            ids |= {int(n.removeprefix(f"{batch_col}=")) for n in names}
        for b in sorted(ids):
            store.merge(b, *(rows.where(F.col(batch_col) == b).drop(batch_col) for rows in landed))
    finally:
        fs.delete(folder, True)
    return store.aki_events()
