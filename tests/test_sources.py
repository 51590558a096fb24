"""Declared schemas, alternate spellings and refusal of unusable columns."""

import datetime as dt

import pytest

from conftest import data_dir
from renalwatch import jobs
from renalwatch.sources.reader import Sources, SourceSchemaError, conform, rows_read
from renalwatch.sources.schemas import TABLES, struct


def test_alternate_spellings_read_alike(spark):
    a = spark.createDataFrame([(1, 2, dt.datetime(2024, 1, 1, 8))], "EncounterKey long, MedicationKey long, AdminInstant timestamp_ntz")
    b = spark.createDataFrame([(1, 2, dt.datetime(2024, 1, 1, 8))], "encounter_key long, medication_key long, admin_ts timestamp_ntz")
    assert conform(a, "med_admin").collect() == conform(b, "med_admin").collect()
    assert conform(a, "med_admin").columns == ["encounter_key", "medication_key", "admin_ts"]
    m = spark.createDataFrame([(1, "X", None)], "medication_key int, medication_name string, route string")
    assert conform(m, "medication").schema.simpleString() == "struct<medication_key:bigint,name:string,route:string>"


def test_missing_and_uncastable_columns_fail_by_name(spark):
    with pytest.raises(SourceSchemaError, match="med_admin: missing column admin_ts"):
        conform(spark.createDataFrame([(1, 2)], "encounter_key long, medication_key long"), "med_admin")
    bad = spark.createDataFrame([([1], 2, dt.datetime(2024, 1, 1))], "encounter_key array<int>, medication_key long, admin_ts timestamp_ntz")
    with pytest.raises(SourceSchemaError, match="med_admin.encounter_key"):
        conform(bad, "med_admin")


def test_values_are_cast_to_the_declared_types(spark):
    # Made up: an extract that holds keys and instants as text and results as numbers.
    text = spark.createDataFrame([("12", 3.0, "2024-01-02 08:00:00"), (None, None, None)], "encounter_key string, medication_key double, admin_ts string")
    assert [tuple(r) for r in conform(text, "med_admin").collect()] == [(12, 3, dt.datetime(2024, 1, 2, 8)), (None, None, None)]
    labs = "1 AS encounter_key, 1 AS lab_component_key, DATE '2024-01-01' AS result_ts, {} AS numeric_value, 7 AS value, 'x' AS unit"
    for number, want in (("1.10BD", "1.10"), ("1.5D", "1.5"), ("2.5E8D", "250000000.000000000000"), ("12", "12")):
        assert conform(spark.range(1).selectExpr(*labs.format(number).split(", ")), "lab_result").first()["numeric_value"] == want


@pytest.mark.parametrize("key", ["'x'", "1.5D", "1e30D"])
def test_values_that_do_not_fit_fail_by_name(spark, key):
    tables = {t: spark.createDataFrame([], struct(t)) for t in TABLES}
    tables["med_admin"] = spark.range(3).selectExpr(f"{key} AS encounter_key", "id AS medication_key", "TIMESTAMP_NTZ '2024-01-01' AS admin_ts")
    with pytest.raises(Exception, match="med_admin.encounter_key: a value does not fit bigint"):
        rows_read(Sources.of(spark, **tables)).collect()


def test_load_sources_counts_every_row(spark):
    got = dict(tuple(r) for r in jobs.load_sources(spark, data_dir("odd")).collect())
    assert len(got) == 10
    raw = spark.read.parquet(f"{data_dir('odd')}/med_admin.parquet").count()
    assert got["med_admin"] == raw
