"""Reading the hospital source tables under their declared schemas."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType, StructField

from renalwatch.sources.schemas import SOURCES, TABLES, Column, castable, narrowing


class SourceSchemaError(ValueError):
    """A source table lacks a declared column or holds it in an unusable type."""


def _normal(name: str) -> str:
    return name.replace("_", "").lower()


def _found(df: DataFrame, table: str) -> list[tuple[Column, StructField | None]]:
    """Every declared column with the field of ``df`` that holds it."""
    present = {_normal(f.name): f for f in df.schema.fields}
    return [(c, next((present[_normal(s)] for s in c.spellings if _normal(s) in present), None)) for c in SOURCES[table]]


def declared_names(df: DataFrame, table: str) -> list[str]:
    """The names, in backticks, under which ``df`` holds the declared columns of ``table``."""
    return [f"`{f.name}`" for _, f in _found(df, table) if f is not None]


def _checked_cast(field: StructField, target: DataType, table: str) -> str:
    """SQL: the value cast to the declared type; one that doesn't fit fails the job."""
    name, kind = f"`{field.name}`", target.simpleString()
    if isinstance(target, StringType):
        # Without an exponent, which is no plain number.
        return f"CASE WHEN contains(CAST({name} AS STRING), 'E') THEN CAST(CAST({name} AS DECIMAL(38, 12)) AS STRING) ELSE CAST({name} AS STRING) END"
    value = f"try_cast({name} AS {kind})"
    fits = f"{value} = {name}" if isinstance(field.dataType, NumericType) else f"{value} IS NOT NULL"
    error = f"raise_error('{table}.{field.name}: a value does not fit {kind}')"
    return f"CASE WHEN {name} IS NULL OR coalesce({fits}, false) THEN {value} ELSE {error} END"


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns of ``table`` from ``df``, renamed and cast.

    A declared column may appear under any of its spellings, in snake_case or
    CamelCase, and in any type that can be cast: numbers and instants as text,
    say. A missing column, or one of another kind, is an error here; a value
    that doesn't fit the declared type fails the job that reads it. Both name
    the table and column. Nothing is filtered or repaired; rows pass through
    as they are.
    """
    out = []
    for col, field in _found(df, table):
        kind = col.dtype.simpleString()
        if field is None and col.optional:
            out.append(f"CAST(NULL AS {kind}) AS `{col.name}`")
        elif field is None:
            raise SourceSchemaError(
                f"{table}: missing column {col.name} (accepted spellings: {', '.join(col.spellings)})"
            )
        elif narrowing(field.dataType, col.dtype):
            out.append(f"{_checked_cast(field, col.dtype, table)} AS `{col.name}`")
        elif not castable(field.dataType, col.dtype):
            raise SourceSchemaError(f"{table}.{field.name}: cannot cast {field.dataType.simpleString()} to {kind}")
        elif field.dataType == col.dtype and field.name == col.name:
            out.append(f"`{col.name}`")
        else:
            out.append(f"CAST(`{field.name}` AS {kind}) AS `{col.name}`")
    return df.selectExpr(*out)


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read ``<root>/<table>.parquet`` and conform it to the declared schema."""
    return conform(spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet"), table)


class Sources:
    """The ten source tables of one warehouse extract, read lazily.

    ``Sources.at(spark, root)`` reads Parquet files named after the tables;
    ``Sources.of(**frames)`` wraps DataFrames the caller already holds (for
    example catalog tables or test rows), conforming each one.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, frames: dict | None = None):
        self.spark = spark
        self.root = root
        self._raw = dict(frames or {})
        self._frames = {k: conform(v, k) for k, v in self._raw.items()}

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> "Sources":
        return cls(spark, root=root)

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> "Sources":
        return cls(spark, frames=frames)

    def table(self, name: str) -> DataFrame:
        if name not in SOURCES:
            raise KeyError(name)
        if name not in self._frames:
            if self.root is None:
                raise SourceSchemaError(f"no frame and no root given for table {name}")
            self._frames[name] = conform(self.raw(name), name)
        return self._frames[name]

    def raw(self, name: str) -> DataFrame:
        """The table as read, with every column it holds."""
        if name not in self._raw:
            if self.root is None:
                raise SourceSchemaError(f"no frame and no root given for table {name}")
            self._raw[name] = self.spark.read.parquet(f"{self.root.rstrip('/')}/{name}.parquet")
        return self._raw[name]

    def replace(self, **frames: DataFrame) -> "Sources":
        """A copy with some tables swapped for other frames (conformed)."""
        out = Sources(self.spark, root=self.root)
        out._raw = dict(self._raw)
        out._frames = dict(self._frames)
        out._raw.update(frames)
        out._frames.update({k: conform(v, k) for k, v in frames.items()})
        return out

    @cached_property
    def med_admin(self) -> DataFrame:
        return self.table("med_admin")

    @cached_property
    def medication(self) -> DataFrame:
        return self.table("medication")

    @cached_property
    def lab_result(self) -> DataFrame:
        return self.table("lab_result")

    @cached_property
    def lab_component(self) -> DataFrame:
        return self.table("lab_component")

    @cached_property
    def location_event(self) -> DataFrame:
        return self.table("location_event")

    @cached_property
    def encounter(self) -> DataFrame:
        return self.table("encounter")

    @cached_property
    def note(self) -> DataFrame:
        return self.table("note")

    @cached_property
    def note_text(self) -> DataFrame:
        return self.table("note_text")

    @cached_property
    def date_dim(self) -> DataFrame:
        return self.table("date_dim")

    @cached_property
    def provider(self) -> DataFrame:
        return self.table("provider")

    @property
    def med_order(self) -> DataFrame:
        return self.table("med_order")

    @property
    def urine_output(self) -> DataFrame:
        return self.table("urine_output")


def rows_read(sources: Sources) -> DataFrame:
    """One row per source table with the number of rows read (repeats included).

    Columns whose values have to be checked are read too, so that one that
    doesn't fit fails the count.
    """
    frames = []
    for table in TABLES:
        checked = [c.name for c, f in _found(sources.raw(table), table) if f is not None and narrowing(f.dataType, c.dtype)]
        rows = F.greatest(F.count(F.lit(1)), F.lit(0), *map(F.count, checked))
        frames.append(sources.table(table).groupBy().agg(rows.alias("rows_read")).select(F.lit(table).alias("table_name"), "rows_read"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
