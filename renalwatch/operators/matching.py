"""One-to-one matching of two groups by the distance of a number."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Cells per caliper: pairs in between are matched up to one cell short of it.
CELLS = 100
#: Rows of a group that are numbered in one task.
PART_ROWS = 1_000_000


def numbered(rows: DataFrame, keys: list[str], id_col: str, out: str) -> DataFrame:
    """Number the rows of each group from 0; a group of any size is spread over many tasks."""
    parts = rows.count() // PART_ROWS + 1
    dealt = rows.withColumn("_part", F.expr(f"pmod(xxhash64({id_col}), {parts})"))
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy(*keys, "_part").agg(F.count("*").alias("_rows")).select(
        *keys, "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")
    )
    within = F.row_number().over(Window.partitionBy(*keys, "_part").orderBy(id_col)) - 1
    return dealt.withColumn("_within", within).join(starts, [*keys, "_part"]).withColumn(out, F.expr("_start + _within")).drop("_part", "_within", "_start")


def paired_counts(cells: np.ndarray, first: np.ndarray, second: np.ndarray) -> dict[tuple[bool, int], list[tuple[int, int]]]:
    """Which rows of which cell are paired, nearest cells first, from the rows of both groups per cell.

    Returns, for each group and cell, the places at which runs of pairs end
    and what to add to a place there to get the number of its pair. Rows are
    left over only where the other group has none within reach.
    """
    left = {True: first.copy(), False: second.copy()}
    used = {side: np.zeros(len(cells), np.int64) for side in left}
    runs: dict[tuple[bool, int], list[tuple[int, int]]] = {}
    pairs = 0
    for apart in sorted(range(1 - CELLS, CELLS), key=abs):
        at = np.searchsorted(cells, cells + apart)
        (own,) = np.nonzero((at < len(cells)) & (cells[np.minimum(at, len(cells) - 1)] == cells + apart))
        other = at[own]
        taken = np.minimum(left[True][own], left[False][other])
        for side, place in ((True, own), (False, other)):
            starts = pairs + np.cumsum(taken) - taken
            for i in np.nonzero(taken)[0]:
                begin = int(used[side][place[i]])
                runs.setdefault((side, int(cells[place[i]])), []).append((begin + int(taken[i]), int(starts[i]) - begin))
            left[side][place] -= taken
            used[side][place] += taken
        pairs += int(taken.sum())
    return runs


def match_within(rows: DataFrame, id_col: str, group: str, value: str, caliper: float) -> DataFrame:
    """Pair rows of the two groups whose values differ by at most ``caliper``; returns ``id_col`` and ``match``.

    ``group`` is a boolean column. No two rows are left over, one of each
    group, that differ by less than 98 hundredths of the caliper. Values are
    counted in cells of a hundredth of the caliper. Only these counts reach
    the driver: their number follows from the range of the values, not from
    the number of rows.
    """
    # A distance of n cells stands for less than n + 1 hundredths.
    width = caliper / CELLS if caliper > 0 else 1.0
    placed = rows.select(id_col, group, F.floor(F.col(value) / width).cast("long").alias("cell"))
    counts = placed.groupBy("cell").agg(F.count_if(group).alias("first"), F.count_if(~F.col(group)).alias("second")).orderBy("cell").collect()
    cells, first, second = (np.array([c[k] for c in counts], np.int64) for k in ("cell", "first", "second"))
    runs = [(side, cell, found) for (side, cell), found in paired_counts(cells, first, second).items()]
    table = rows.sparkSession.createDataFrame(runs, f"{group} boolean, cell long, runs array<struct<until: long, shift: long>>")
    paired = (
        numbered(placed, [group, "cell"], id_col, "place")
        .join(table, [group, "cell"])
        .withColumn("run", F.expr("try_element_at(filter(runs, r -> place < r.until), 1)"))
        .where("run IS NOT NULL")
        .select(id_col, group, F.expr("place + run.shift AS pair"))
    )
    both = paired.groupBy("pair").agg(
        F.max(F.when(F.col(group), F.col(id_col))).alias("a"), F.max(F.when(~F.col(group), F.col(id_col))).alias("b")
    )
    return both.selectExpr(f"inline(array(struct(a AS {id_col}, b AS match), struct(b AS {id_col}, a AS match)))")
