"""Days on which a series of creatinine values moved to a lasting new level."""

from __future__ import annotations

from bisect import insort

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from renalwatch.config import DEFAULT, Params
from renalwatch.functions.columns import col
from renalwatch.plans.surveillance import assigned

KEY = "encounter_key"
#: What a segment costs beside the distances to its median, and its fewest values.
SEGMENT_COST, LEAST_VALUES = 0.5, 2
#: Totals this close count as equal.
_EQUAL = 1e-9


def _median(ordered: list[float]) -> float:
    half = len(ordered) // 2
    return ordered[half] if len(ordered) % 2 else (ordered[half - 1] + ordered[half]) / 2


def levels(values: list[float]) -> list[dict]:
    """Cut a series into the segments of least cost; returns each one's start and median.

    The cost is the distance of each value to its segment's median, plus
    ``SEGMENT_COST`` a segment. Among equal totals the fewest segments count,
    then the earliest starts. ``best`` holds, from the last value backwards,
    the cost and number of segments from there on and where the next one starts.
    """
    n = len(values)
    best: list[tuple[float, int, int]] = [(float("inf"), 0, n)] * n + [(0.0, 0, n)]
    for start in range(n - min(LEAST_VALUES, n), -1, -1):
        ordered: list[float] = []
        spread, ways = SEGMENT_COST, []
        for end in range(start + 1, n + 1):
            value = values[end - 1]
            if ordered:
                half = len(ordered) // 2
                low, high = ordered[half - 1 + len(ordered) % 2], ordered[half]
                spread += max(low - value, value - high, 0.0)
            insort(ordered, value)
            if len(ordered) >= min(LEAST_VALUES, n):
                ways.append((spread + best[end][0], best[end][1] + 1, end))
        least = min(ways)[0]
        if least < float("inf"):
            _, segments, end = min((w for w in ways if w[0] <= least + _EQUAL), key=lambda w: w[1:])
            best[start] = least, segments, end
    out, start = [], 0
    while start < n:
        end = best[start][2]
        out.append({"start": start, "level": _median(sorted(values[start:end]))})
        start = end
    return out


@F.arrow_udf(ArrayType(StructType([StructField("start", IntegerType()), StructField("level", DoubleType())])))
def _levels(series: pa.Array) -> pa.Array:
    kind = pa.list_(pa.struct([("start", pa.int32()), ("level", pa.float64())]))
    return pa.array([levels(s) for s in series.to_pylist()], kind)


def creatinine_turning_points(creatinine: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Each lasting change of an encounter's creatinine: its first day and the level before and after.

    A series holds the lowest positive value of each day with one, compared as
    logarithms, so that a rise by half counts alike at every level; days
    without a value don't exist. Labs are reduced to a row per encounter and
    day before a series is put together.
    """
    series = (
        assigned(creatinine, p)
        .where("scr_mgdl > 0")
        .groupBy(KEY, "scr_day")
        .agg(F.min("scr_mgdl").alias("scr"))
        .groupBy(KEY)
        .agg(col("array_sort(collect_list(struct(scr_day, ln(scr) AS value))) AS series"))
        # A change takes two segments.
        .where(f"size(series) >= {2 * LEAST_VALUES}")
    )
    return (
        series.withColumn("levels", _levels("series.value"))
        .selectExpr(KEY, "series", "levels", "explode(levels) AS found")
        .where("found.start > 0")
        .selectExpr(
            KEY,
            "series[found.start].scr_day AS turn_day",
            "exp(element_at(filter(levels, l -> l.start < found.start), -1).level) AS level_before",
            "exp(found.level) AS level_after",
        )
    )
