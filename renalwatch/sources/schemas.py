"""Declared schemas of the hospital source tables.

Warehouses hand these tables over with drifting column names, so each column
lists the spellings it is accepted under; the first spelling is the canonical
one used throughout the library.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    aliases: tuple[str, ...] = ()
    #: Serves single reports only; NULL where an extract lacks it.
    optional: bool = False

    @property
    def spellings(self) -> tuple[str, ...]:
        return (self.name, *self.aliases)


BIGINT = T.LongType()
INT = T.IntegerType()
STRING = T.StringType()
DATE = T.DateType()
INSTANT = T.TimestampNTZType()

SOURCES: dict[str, tuple[Column, ...]] = {
    "med_admin": (
        Column("encounter_key", BIGINT),
        Column("medication_key", BIGINT),
        Column("admin_ts", INSTANT, ("admin_instant", "administration_instant")),
    ),
    "medication": (
        Column("medication_key", BIGINT),
        Column("name", STRING, ("medication_name",)),
        Column("route", STRING),
    ),
    "lab_result": (
        Column("encounter_key", BIGINT),
        Column("lab_component_key", BIGINT),
        Column("result_ts", INSTANT, ("result_instant",)),
        Column("numeric_value", STRING),
        Column("value", STRING),
        Column("unit", STRING),
    ),
    "lab_component": (
        Column("lab_component_key", BIGINT),
        Column("name", STRING, ("lab_component_name",)),
    ),
    "location_event": (
        Column("encounter_key", BIGINT),
        Column("event_ts", INSTANT, ("event_instant",)),
        Column("unit_name", STRING),
    ),
    "encounter": (
        Column("encounter_key", BIGINT),
        Column("patient_key", BIGINT),
        Column("admission_ts", INSTANT, ("admission_instant",)),
        Column("discharge_ts", INSTANT, ("discharge_instant",)),
        Column("encounter_class", STRING, optional=True),
    ),
    "note": (
        Column("clinical_note_key", BIGINT),
        Column("encounter_key", BIGINT),
        Column("last_edited_date_key", BIGINT),
        Column("author_durable_key", BIGINT, ("authoring_provider_durable_key",)),
        Column("service", STRING),
    ),
    "note_text": (
        Column("clinical_note_key", BIGINT),
        Column("note_text", STRING),
    ),
    "date_dim": (
        Column("date_key", BIGINT),
        Column("date_value", DATE),
    ),
    "provider": (
        Column("durable_key", BIGINT),
        Column("is_current", INT),
        Column("provider_type_name", STRING),
    ),
    "med_order": (
        Column("encounter_key", BIGINT),
        Column("medication_key", BIGINT),
        Column("start_ts", INSTANT, ("start_instant",)),
        Column("stop_ts", INSTANT, ("stop_instant",)),
        Column("interval_hours", INT),
        Column("order_key", BIGINT, optional=True),
    ),
    "urine_output": (
        Column("encounter_key", BIGINT),
        Column("charted_ts", INSTANT, ("charted_instant",)),
        Column("volume_ml", INT),
        Column("weight_g", INT),
    ),
}

# Orders and urine charts serve single reports; an extract may lack them.
OPTIONAL = ("med_order", "urine_output")
TABLES: tuple[str, ...] = tuple(t for t in SOURCES if t not in OPTIONAL)

# Source types from which every value can be cast to the declared type.
_SAFE_FROM: dict[type, tuple[type, ...]] = {
    T.LongType: (T.LongType, T.IntegerType, T.ShortType, T.ByteType),
    T.IntegerType: (T.IntegerType, T.ShortType, T.ByteType, T.BooleanType),
    T.StringType: (T.StringType, T.VarcharType, T.CharType, T.IntegralType, T.DecimalType, T.DateType, T.TimestampNTZType),
    T.DateType: (T.DateType,),
    T.TimestampNTZType: (T.TimestampNTZType, T.TimestampType, T.DateType),
}
# Source types of which some values can be cast, so that each is checked.
_CHECKED_FROM: dict[type, tuple[type, ...]] = {
    T.LongType: (T.NumericType, T.StringType),
    T.IntegerType: (T.NumericType, T.StringType),
    T.StringType: (T.FractionalType,),
    T.DateType: (T.StringType, T.TimestampType, T.TimestampNTZType),
    T.TimestampNTZType: (T.StringType,),
}


def castable(source: T.DataType, target: T.DataType) -> bool:
    """Whether every value can be cast."""
    if isinstance(source, T.DecimalType) and isinstance(target, (T.LongType, T.IntegerType)):
        return source.scale == 0 and source.precision <= (18 if isinstance(target, T.LongType) else 9)
    return isinstance(source, _SAFE_FROM[type(target)])


def narrowing(source: T.DataType, target: T.DataType) -> bool:
    """Whether a cast is sound for some values only, so that each has to be checked."""
    return not castable(source, target) and isinstance(source, _CHECKED_FROM[type(target)])


def struct(table: str) -> T.StructType:
    """The declared columns that every extract must have."""
    return T.StructType([T.StructField(c.name, c.dtype, True) for c in SOURCES[table] if not c.optional])
