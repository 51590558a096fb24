"""Streams and merged batches end equal to the batch relations."""

import os
import re

import pytest
from golden import MED_ADMIN, LAB_RESULT, sources
from renalwatch import Params, Relations
from renalwatch.sources.schemas import struct
from renalwatch.streaming import continuous
from renalwatch.streaming.incremental import InjuryStore, merge_batches
from pyspark.sql import functions as F


@pytest.fixture(autouse=True)
def one_file_per_batch(monkeypatch):
    monkeypatch.setattr(continuous, "BATCH_BYTES", 1)


def rows(df):
    return sorted(map(repr, (tuple(r) for r in df.collect())))


def land(spark, folder, table, chunks):
    os.makedirs(folder, exist_ok=True)
    for i, chunk in enumerate(chunks):
        spark.createDataFrame(chunk, struct(table)).coalesce(1).write.parquet(f"{folder}/_tmp_{table}_{i}")
        part = next(f for f in os.listdir(f"{folder}/_tmp_{table}_{i}") if f.endswith(".parquet"))
        os.rename(f"{folder}/_tmp_{table}_{i}/{part}", f"{folder}/{table}-{i:03d}.parquet")


def test_daily_summary_stream_with_late_rows(spark, scratch):
    # Late arrival: the dose of the 2nd lands in the last file, after the 3rd and 4th.
    late = [r for r in MED_ADMIN if r[2].day == 2]
    first = [r for r in MED_ADMIN if r[2].day != 2]
    landing = f"{scratch}/landing"
    land(spark, landing, "med_admin", [first[:5], first[5:], late])
    src = sources(spark)
    got = continuous.daily_summary_stream(spark, landing, src.medication, f"{scratch}/state", Params())
    assert rows(got) == rows(Relations(src, Params()).exposure_days)
    again = continuous.daily_summary_stream(spark, landing, src.medication, f"{scratch}/state", Params())
    assert rows(again) == rows(got)


def test_alert_stream(spark, scratch):
    landing = f"{scratch}/landing"
    land(spark, landing, "med_admin", [MED_ADMIN[:4], MED_ADMIN[4:]])
    land(spark, landing, "lab_result", [LAB_RESULT[:3], LAB_RESULT[3:]])
    src = sources(spark)
    got = continuous.aki_alert_stream(spark, landing, src.medication, src.lab_component, f"{scratch}/state", Params())
    assert rows(got) == rows(Relations(src, Params()).aki_events)


def test_incremental_merge_replay_and_resume(spark, scratch):
    src = sources(spark)
    doses = src.med_admin.withColumn("batch_id", F.when(F.dayofmonth("admin_ts") <= 3, 1).otherwise(2))
    labs = src.lab_result.withColumn("batch_id", F.when(F.dayofmonth("result_ts") <= 3, 2).otherwise(1))
    store = InjuryStore(spark, scratch, src.medication, src.lab_component, Params())
    store.merge(1, doses.where("batch_id = 1").drop("batch_id"), labs.where("batch_id = 1").drop("batch_id"))
    assert store.next_batch() == 2
    got = merge_batches(store, doses, labs)
    want = rows(Relations(src, Params()).aki_events)
    assert rows(got) == want
    store.merge(1, doses.where("batch_id = 1").drop("batch_id"), labs.where("batch_id = 1").drop("batch_id"))
    assert rows(store.aki_events()) == want
    assert rows(store.episodes()) == rows(Relations(src, Params()).exposure_episodes)


def test_each_batch_reads_only_its_own_rows(spark, scratch, monkeypatch):
    src = sources(spark)
    tagged = {}
    for table, day in (("med_admin", "admin_ts"), ("lab_result", "result_ts")):
        src.table(table).withColumn("batch_id", F.when(F.dayofmonth(day) <= 3, 1).otherwise(2)).write.parquet(f"{scratch}/source/{table}")
        tagged[table] = spark.read.parquet(f"{scratch}/source/{table}")
    read, merge = {}, InjuryStore.merge

    def seen(store, batch_id, doses, labs):
        read[batch_id] = [t._jdf.queryExecution().executedPlan().toString() for t in (doses, labs)]
        merge(store, batch_id, doses, labs)

    monkeypatch.setattr(InjuryStore, "merge", seen)
    store = InjuryStore(spark, f"{scratch}/state", src.medication, src.lab_component, Params())
    got = merge_batches(store, tagged["med_admin"], tagged["lab_result"])
    assert rows(got) == rows(Relations(src, Params()).aki_events)
    for batch_id in (1, 2):
        assert all(re.search(rf"PartitionFilters: \[[^]]*\(batch_id#\d+ = {batch_id}\)", plan) for plan in read[batch_id])
    assert os.listdir(f"{scratch}/state/landing") == []
    for table in tagged:
        folders = [f for f, _, files in os.walk(f"{scratch}/state/arrived/{table}") if any(n.endswith(".parquet") for n in files)]
        assert sorted(folders) == [f"{scratch}/state/arrived/{table}/batch={b}" for b in (1, 2)]


def test_merge_of_nothing_and_of_rows_without_a_batch(spark, scratch):
    src = sources(spark)
    store = InjuryStore(spark, scratch, src.medication, src.lab_component, Params())
    doses, labs = (t.withColumn("batch_id", F.lit(1)) for t in (src.med_admin, src.lab_result))
    assert merge_batches(store, doses.where("false"), labs.where("false")).count() == 0 and store.next_batch() == 1
    with pytest.raises((TypeError, ValueError)):
        merge_batches(store, doses, labs.withColumn("batch_id", F.expr("if(encounter_key = 1, 1, null)")))
    assert store.next_batch() == 1


def test_alert_stream_combines_one_day_across_batches(spark, scratch):
    # Made-up extra results on days that already have one, landing last and
    # one file per row, so a day's lowest and highest values come from
    # different micro-batches.
    import datetime as dt

    extra = [(1, 0, dt.datetime(2024, 1, 4, 18), "1.30", None, "mg/dL"),
             (1, 0, dt.datetime(2024, 1, 1, 18), "0.40", None, "mg/dL")]
    labs = LAB_RESULT + extra
    landing = f"{scratch}/landing"
    land(spark, landing, "med_admin", [MED_ADMIN])
    land(spark, landing, "lab_result", [[r] for r in labs])
    src = sources(spark, lab_result=labs)
    got = continuous.aki_alert_stream(spark, landing, src.medication, src.lab_component, f"{scratch}/state", Params())
    want = rows(Relations(src, Params()).aki_events)
    assert rows(got) == want and len(want) > 0


def test_small_files_share_a_batch_and_its_folder(spark, scratch, monkeypatch):
    monkeypatch.setattr(continuous, "BATCH_BYTES", 1 << 30)
    landing, state = f"{scratch}/landing", f"{scratch}/state"
    land(spark, landing, "med_admin", [[r] for r in MED_ADMIN])
    land(spark, landing, "lab_result", [[r] for r in LAB_RESULT])
    src = sources(spark)
    got = continuous.aki_alert_stream(spark, landing, src.medication, src.lab_component, state, Params())
    assert rows(got) == rows(Relations(src, Params()).aki_events)
    for stored in ("alerts", "partials/doses", "partials/labs"):
        folders = [f for f, _, files in os.walk(f"{state}/{stored}") if any(n.endswith(".parquet") for n in files)]
        assert folders == [f"{state}/{stored}/batch_id=0"]


def test_stream_of_folder_tables_follows_changed_files(spark, scratch, monkeypatch):
    from golden import sources
    from renalwatch import jobs

    monkeypatch.setattr(jobs, "work_dir", lambda _: f"{scratch}/state")
    tables = sources(spark)
    data = f"{scratch}/data"
    for name in ("med_admin", "medication"):
        tables.table(name).repartition(2).write.parquet(f"{data}/{name}.parquet")

    def same() -> bool:
        got, want = jobs.streaming_daily_drug_summary(spark, data), jobs.exposure_days(spark, data)
        return sorted(map(str, got.collect())) == sorted(map(str, want.collect())) and want.count() > 0

    assert same() and same()
    tables.med_admin.where("encounter_key = 2").write.mode("overwrite").parquet(f"{data}/med_admin.parquet")
    assert same()
