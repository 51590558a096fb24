"""Whether ordered doses were given on time: due times matched one to one with doses."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from renalwatch.config import DEFAULT, Params
from renalwatch.functions.columns import col
from renalwatch.plans.exposure import nephrotoxin_products
from renalwatch.plans.surveillance import assigned, running_orders

KEY = "encounter_key"


def paired_times(due: np.ndarray, reach: np.ndarray, given: np.ndarray) -> np.ndarray:
    """For each due time the place of the dose that serves it, or -1.

    Both lists are in order. A pair costs the time between its two, a due time
    without a dose its ``reach``, and the total is the least possible. Of equal
    pairings, the first due time that differs takes the earlier dose.

    A dose further away than the longest reach never serves, so each due time
    is compared with the doses around it only. ``cost`` is the least cost of
    this due time and those after it, by the first dose still free.
    """
    far = reach.max(initial=0)
    low, high = np.searchsorted(given, due - far), np.searchsorted(given, due + far, side="right")
    costs, taking = [np.zeros(1, np.int64)], []
    next_low = len(given)
    for i in range(len(due) - 1, -1, -1):
        free = np.arange(low[i], high[i] + 1)
        without = costs[-1][np.clip(free - next_low, 0, len(costs[-1]) - 1)]
        taken = np.abs(given[low[i] : high[i]] - due[i]) + without[1:]
        earliest = np.append(np.minimum.accumulate(taken[::-1])[::-1], np.iinfo(np.int64).max)
        costs.append(np.minimum(reach[i] + without, earliest))
        taking.append(taken)
        next_low = low[i]
    out, free = np.full(len(due), -1), 0
    for i, (cost, taken) in enumerate(zip(costs[:0:-1], taking[::-1])):
        at = max(free - low[i], 0)
        (best,) = np.nonzero(taken[at:] == cost[at])
        if len(best):
            out[i] = low[i] + at + best[0]
            free = out[i] + 1
    return out


@F.arrow_udf(ArrayType(IntegerType()))
def _served(due: pa.Array, reach: pa.Array, given: pa.Array) -> pa.Array:
    def lists(values: pa.Array) -> Iterator[np.ndarray]:
        return (np.array(v.as_py() or [], np.int64) for v in values)

    return pa.array([paired_times(*v).tolist() for v in zip(lists(due), lists(reach), lists(given))], pa.list_(pa.int32()))


def _micros(instant: str) -> str:
    return f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', {instant})"


def served_by(due: str, given: str) -> Column:
    """Places (from 0, or -1) in ``given`` for an array ``due`` of structs of ``due_ts`` and ``interval_hours``."""
    return _served(
        col(f"transform({due}, d -> {_micros('d.due_ts')})"),
        col(f"transform({due}, d -> d.interval_hours * 1800000000L)"),
        col(f"transform({given}, g -> {_micros('g')})"),
    )


def dose_timing(
    med_admin: DataFrame, medication: DataFrame, med_order: DataFrame, encounter: DataFrame, p: Params = DEFAULT
) -> DataFrame:
    """Every due time of an ordered nephrotoxic dose with the dose that served it and how late it was.

    Within an encounter and drug, a dose serves one due time at most, of
    whichever order. Pairs are chosen so that the time between due and given
    is least in total; a due time stays open rather than take a dose more than
    half an interval away. ``minutes_late`` is negative for an early dose. The
    due times and doses of one encounter and drug are matched in one piece,
    which the length of a stay bounds.
    """
    drugs = nephrotoxin_products(medication, p)
    doses = assigned(med_admin, p)
    due = (
        running_orders(doses, drugs, med_order, encounter, p)
        .where("interval_hours > 0")
        .selectExpr(
            KEY, "drug", "order_key", "interval_hours",
            "explode(sequence(start_ts, end_ts - INTERVAL '0.000001' SECOND, make_dt_interval(0, interval_hours))) AS due_ts",
        )
        .groupBy(KEY, "drug")
        .agg(col("array_sort(collect_list(struct(due_ts, order_key, interval_hours))) AS due"))
    )
    given = doses.join(drugs, "medication_key").groupBy(KEY, "drug").agg(col("array_sort(collect_set(admin_ts)) AS given"))
    return (
        due.join(given, [KEY, "drug"], "left")
        .withColumn("given", col("coalesce(given, CAST(array() AS ARRAY<TIMESTAMP_NTZ>))"))
        .withColumn("served", served_by("due", "given"))
        .selectExpr(KEY, "drug", "given", "inline(arrays_zip(due, served))")
        .selectExpr(KEY, "due.order_key", "drug", "due.due_ts", "CASE WHEN served >= 0 THEN given[served] END AS dose_ts")
        .selectExpr("*", "timestampdiff(MICROSECOND, due_ts, dose_ts) / 60000000D AS minutes_late")
    )
