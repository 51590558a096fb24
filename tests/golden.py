"""Small hand-built source tables for tests.

All rows are made up for the tests: three encounters of two patients in
January 2024, with doses at 08:00 and labs at 06:00.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from renalwatch.sources.reader import Sources
from renalwatch.sources.schemas import struct


def jan(day: int, hour: int = 0, minute: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, day, hour, minute)


def d(day: int) -> dt.date:
    return dt.date(2024, 1, day)


MEDICATION = [
    (0, "Vancomycin 1 g", "IV"),
    (1, "Piperacillin-Tazobactam", "IV"),
    (2, "Gentamicin", "Intravenous"),
    (3, "Acyclovir", "IV"),
    (4, "Ketorolac", "iv"),
    (5, "Acetaminophen", "Oral"),
]

LAB_COMPONENT = [(0, "Creatinine"), (1, "MRSA PCR Nares"), (2, "Blood Culture")]

ENCOUNTER = [
    (1, 100, jan(1, 0, 30), jan(7, 12)),
    (2, 200, jan(9, 23, 59), jan(14, 0, 1)),
    (3, 100, jan(20, 7), jan(22, 12)),
]

MED_ADMIN = (
    [(1, 0, jan(x, 8)) for x in (1, 2, 3, 4)]
    + [(1, 1, jan(3, 8))]
    + [(2, m, jan(x, 8)) for x in (10, 12) for m in (2, 3, 4)]
    + [(2, 5, jan(11, 8)), (3, 5, jan(20, 8))]
)

LAB_RESULT = [
    (1, 0, jan(1, 6), "0.50", None, "mg/dL"),
    (1, 0, jan(3, 6), "0.60", None, "mg/dL"),
    (1, 0, jan(4, 6), "1.10", None, "mg/dL"),
    (1, 0, jan(5, 6), "0.80", None, "mg/dL"),
    (1, 1, jan(1, 6), None, "Not Detected", None),
    (1, 2, jan(3, 6), None, "No growth", None),
    (2, 0, jan(10, 6), "35.36", None, "umol/L"),
    (2, 0, jan(12, 6), "0.45", None, "mg/dL"),
]

LOCATION_EVENT = [(1, jan(4, 10), "PICU")]

NOTE = [
    (1, 1, 20240104, 1, "NEPHROLOGY"),
    (2, 1, 20240104, 1, "Pediatric Nephrology"),
]

NOTE_TEXT = [(1, "a" * 500), (2, "b" * 500)]

DATE_DIM = [
    (int((dt.date(2023, 12, 1) + dt.timedelta(days=i)).strftime("%Y%m%d")), dt.date(2023, 12, 1) + dt.timedelta(days=i))
    for i in range(90)
]

PROVIDER = [(1, 1, "Physician"), (1, 0, "Resident")]

ROWS = {
    "med_admin": MED_ADMIN, "medication": MEDICATION, "lab_result": LAB_RESULT, "lab_component": LAB_COMPONENT,
    "location_event": LOCATION_EVENT, "encounter": ENCOUNTER, "note": NOTE, "note_text": NOTE_TEXT,
    "date_dim": DATE_DIM, "provider": PROVIDER,
}


def sources(spark: SparkSession, **overrides) -> Sources:
    """The golden tables, with any table replaced by the given rows."""
    rows = {**ROWS, **overrides}
    return Sources.of(spark, **{t: spark.createDataFrame(r, struct(t)) for t, r in rows.items()})
