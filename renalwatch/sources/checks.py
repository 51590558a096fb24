"""Pre-build validation of the raw sources: repeats, orphans, gaps, parse failures.

Each check counts failing rows (repeats included) and changes nothing.

No check joins raw fact rows to a dimension. A key check reads only its key
column, counts rows per distinct key (combined map-side, so a catch-all key
holding a large share of the facts becomes one row per task) and matches
those counts against the dimension. Repeated rows are found by a 128-bit
digest of all their columns, so no long text is shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from renalwatch.config import DEFAULT, Params
from renalwatch.plans.injury import creatinine_results
from renalwatch.sources.reader import Sources


def _present(dim: DataFrame, key: str, dim_key: str, flag: str) -> DataFrame:
    return dim.select(F.col(dim_key).alias(key)).distinct().withColumn(flag, F.lit(True))


def _count(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _rows(table: str, checks: dict[str, Column], df: DataFrame) -> DataFrame:
    agg = df.agg(*[c.alias(name) for name, c in checks.items()])
    stack = ", ".join(f"'{name}', `{name}`" for name in checks)
    return agg.select(
        F.lit(table).alias("table_name"),
        F.expr(f"stack({len(checks)}, {stack}) as (check_name, failing_rows)"),
    )


WEIGHT = "__rows"


def repeated_rows(df: DataFrame) -> DataFrame:
    """Rows minus distinct rows, over every column of the raw table."""
    # A hash skips NULLs, so it also takes where they are.
    values = [v for c in df.columns for v in (F.col(f"`{c}`"), F.col(f"`{c}`").isNull())]
    digest = [F.xxhash64(F.lit(seed), *values).alias(f"__digest{seed}") for seed in (0, 1)]
    groups = df.select(*digest).groupBy("__digest0", "__digest1").agg(F.count(F.lit(1)).alias(WEIGHT))
    return groups.agg(F.coalesce(F.sum(F.col(WEIGHT) - 1), F.lit(0)).cast("long").alias("repeated_rows"))


def _weighted(cond: Column) -> Column:
    return F.coalesce(F.sum(F.when(cond, F.col(WEIGHT))), F.lit(0))


def _unknown_keys(rows: DataFrame, key: str, present: DataFrame) -> DataFrame:
    """Rows per distinct ``key`` value, marked when ``present`` holds it."""
    per_key = rows.groupBy(key).agg(F.count(F.lit(1)).alias(WEIGHT))
    return per_key.join(present, key, "left")


def source_checks(sources: Sources, p: Params = DEFAULT) -> DataFrame:
    """Thirteen (table_name, check_name, failing_rows) rows.

    Repeated rows are counted over every column of the table as read; the
    other checks use the declared columns.
    """
    s = sources
    enc = _present(s.encounter, "encounter_key", "encounter_key", "__enc")
    parts = []

    def repeated(table: str) -> None:
        parts.append(repeated_rows(s.raw(table)).select(
            F.lit(table).alias("table_name"), F.lit("repeated_rows").alias("check_name"),
            F.col("repeated_rows").alias("failing_rows"),
        ))

    def unknown(table: str, name: str, key: str, present: DataFrame, flag: str) -> None:
        per_key = _unknown_keys(s.table(table), key, present)
        parts.append(_rows(table, {name: _weighted(F.col(flag).isNull())}, per_key))

    repeated("med_admin")
    unknown("med_admin", "unknown_medication", "medication_key",
            _present(s.medication, "medication_key", "medication_key", "__med"), "__med")
    unknown("med_admin", "unknown_encounter", "encounter_key", enc, "__enc")

    repeated("lab_result")
    unknown("lab_result", "unknown_component", "lab_component_key",
            _present(s.lab_component, "lab_component_key", "lab_component_key", "__comp"), "__comp")
    unknown("lab_result", "unknown_encounter", "encounter_key", enc, "__enc")
    parts.append(_rows("lab_result", {
        "unparsed_creatinine": _count(F.col("scr_mgdl").isNull()),
    }, creatinine_results(s.lab_result, s.lab_component, p)))

    repeated("location_event")
    unknown("location_event", "unknown_encounter", "encounter_key", enc, "__enc")

    note = s.note.join(enc, "encounter_key", "left").join(
        _present(s.date_dim, "last_edited_date_key", "date_key", "__date"), "last_edited_date_key", "left"
    )
    parts.append(_rows("note", {
        "unknown_encounter": _count(F.col("__enc").isNull()),
        "missing_date": _count(F.col("__date").isNull()),
    }, note))

    text = s.note_text.join(_present(s.note, "clinical_note_key", "clinical_note_key", "__note"), "clinical_note_key", "left")
    parts.append(_rows("note_text", {"orphan_text": _count(F.col("__note").isNull())}, text))

    per_provider = s.provider.groupBy("durable_key").agg(_count(F.col("is_current") == 1).alias("n_current"))
    parts.append(_rows("provider", {"current_not_one": _count(F.col("n_current") != 1)}, per_provider))

    return reduce(DataFrame.unionByName, parts).select(
        "table_name", "check_name", F.col("failing_rows").cast("long").alias("failing_rows")
    )
