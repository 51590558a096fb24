"""Generic time-series operators: streaks, islands, day calendars, interval joins.

They carry no clinical meaning. Every per-entity window here runs over rows
already reduced to one row per entity and day, so the rows of one window
partition are bounded by the calendar span, not by the volume of raw facts:
a catch-all entity holding a large share of raw rows still yields at most one
row per day.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def streak(flag: Column, rows: int, window) -> Column:
    """True when ``flag`` holds on this row and the ``rows - 1`` rows before it.

    Rows are counted in ``window`` order, so gaps in the ordering key neither
    break nor extend a streak. With fewer earlier rows the result is false.
    """
    hits = F.sum(F.when(flag, 1).otherwise(0)).over(window.rowsBetween(-(rows - 1), 0))
    return hits == rows


def island_id(qualifies: Column, window) -> tuple[Column, Column]:
    """Gaps and islands: ``(gap_flag, grp)`` for each row in ``window`` order.

    ``gap_flag`` is 0 on qualifying rows and 1 elsewhere; ``grp`` is the running
    sum of ``gap_flag``, so consecutive qualifying rows share one ``grp`` and
    only a non-qualifying row starts a new island.
    """
    gap = F.when(qualifies, 0).otherwise(1)
    grp = F.sum(gap).over(window.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return gap, grp


def day_calendar(df: DataFrame, lo: str | Column, hi: str | Column, out: str = "day") -> DataFrame:
    """One row per input row and per date in ``[lo, hi]``, both ends included.

    Only the needed dates are generated. An interval with ``hi < lo`` yields no
    rows (``sequence`` would otherwise count down).
    """
    if isinstance(lo, str) and isinstance(hi, str):
        return df.selectExpr("*", f"explode(CASE WHEN {hi} >= {lo} THEN sequence({lo}, {hi}, INTERVAL 1 DAY) END) AS {out}")
    lo_c = F.col(lo) if isinstance(lo, str) else lo
    hi_c = F.col(hi) if isinstance(hi, str) else hi
    days = F.when(hi_c >= lo_c, F.sequence(lo_c, hi_c, F.expr("INTERVAL 1 DAY")))
    return df.select("*", F.explode(days).alias(out))


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    key: str,
    point_day: str,
    lo: str | Column,
    hi: str | Column,
    how: str = "inner",
) -> DataFrame:
    """Pair each point with every interval of the same ``key`` that holds its day.

    The intervals are expanded into their days and joined on ``(key, day)``,
    an equi-join that spreads one hot key over its days instead of pairing all
    of its points with all of its intervals in one task. The expansion is
    linear in the total length of the intervals. The ``point_day`` column of
    the result is the shared day.
    """
    if point_day in intervals.columns:
        raise ValueError(f"intervals already hold a column named {point_day}")
    cal = day_calendar(intervals, lo, hi, out=point_day)
    return points.join(cal, [key, point_day], how)


def next_at_or_after(
    events: DataFrame,
    anchors: DataFrame,
    key: str,
    day: str,
    anchor_day: str,
    out: str,
) -> DataFrame:
    """For each event row, the smallest anchor day on or after its day (same key).

    Events and anchors are swept together in one descending pass per key; the
    running minimum over a descending range frame is incremental, and it
    includes anchors on the event's own day. Anchors must be at most one row
    per key and day; events too, which callers ensure by reducing to day grain.
    """
    ev = events.selectExpr("*", f"CAST(NULL AS DATE) AS {out}", "true AS __event")
    an = anchors.selectExpr(key, f"{anchor_day} AS {day}", f"{anchor_day} AS {out}", "false AS __event")
    both = ev.unionByName(an, allowMissingColumns=True)
    w = (
        Window.partitionBy(key)
        .orderBy(F.col(day).desc())
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    swept = both.select(*[c for c in both.columns if c != out], F.min(out).over(w).alias(out))
    return swept.where("__event").drop("__event")


def first_by_order(order: Sequence[Column], value: Column) -> Column:
    """The ``value`` of the row that sorts first by ``order`` (an aggregate).

    Built as the minimum of a struct, so it combines map-side like any
    ``min`` and gives a deterministic pick on ties.
    """
    return F.min(F.struct(*order, value.alias("__v")))["__v"]


def carry_forward(
    points: DataFrame,
    events: DataFrame,
    key: str,
    day: str,
    order: str,
    value: str,
    out: str,
) -> DataFrame:
    """For each point row, the ``value`` of the latest event of the same key on
    or before the point's day (an as-of lookup at day grain), else NULL.

    Events are first reduced to one row per key and day, holding the value of
    the day's last event by ``order`` (ties to the largest value), so a key
    with many events per day adds one row per day. Points must be at most one
    row per key and day. Both then meet in one pass per key: a running
    ``last(value, ignorenulls)`` over day order, in which a day's event row
    sorts before the point of that day. Events with a NULL value are skipped.
    """
    daily = (
        events.where(f"{value} IS NOT NULL")
        .groupBy(key, day)
        .agg(F.max(F.struct(order, value))[value].alias("__value"))
        .selectExpr(key, day, "__value", "0 AS __point")
    )
    both = points.selectExpr("*", "CAST(NULL AS STRING) AS __value", "1 AS __point").unionByName(
        daily, allowMissingColumns=True
    )
    w = Window.partitionBy(key).orderBy(day, "__point").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    swept = both.select("*", F.last("__value", ignorenulls=True).over(w).alias(out))
    return swept.where("__point = 1").drop("__value", "__point")
