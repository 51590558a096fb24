"""Comparing a set of query vectors with all vectors of a table, block by block."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A block holds so many numbers, whatever the width of its vectors.
BLOCK_NUMBERS = 1 << 22
#: A small table is still cut into blocks of so many rows, to use all cores.
SMALL_BLOCK = 4096


def usable(vectors: DataFrame, id_col: str, vector_col: str, *others: str) -> DataFrame:
    """Columns ``id``, ``vector``, ``width`` and ``others`` of the rows that can be compared.

    Rows with a NULL id or vector, or a NULL or non-finite component, are left out.
    """
    finite = "forall(vector, x -> x is not null and abs(x) < double('infinity'))"
    return (
        vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), *others)
        .where(f"id is not null and vector is not null and {finite}")
        .withColumn("width", F.size("vector"))
    )


def integers(vectors: pa.ChunkedArray | pa.Array, width: int, scale: int) -> np.ndarray:
    """Vectors as rows of whole numbers: each component times ``scale``, rounded down."""
    flat = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    numbers = flat.flatten().to_numpy(zero_copy_only=False).astype(float)
    return np.floor(scale * numbers).reshape(len(flat), width)


def one_per_id(table: pa.Table, order: list[str]) -> pa.Table:
    """Of rows that share an id, the one that comes first by ``order``; rows of an id are always in one block."""
    ids = table["id"].to_numpy()
    if len(np.unique(ids)) == len(ids):
        return table
    rows = table.select(["id", *order]).to_pylist()
    first = sorted(range(len(ids)), key=lambda i: tuple(rows[i].values()))
    _, at = np.unique(ids[first], return_index=True)
    return table.take(pa.array(np.array(first)[at]))


def compare_blocks(
    queries: DataFrame, rows: DataFrame, compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``compare`` to every block of queries with every block of rows of the same width.

    Both sides have ``id`` and ``width``. Blocks have a bounded size, so
    each task holds two blocks however large the tables are, and only what
    ``compare`` returns leaves it.
    """
    spark = rows.sparkSession

    def blocks(df: DataFrame, smallest: int) -> int:
        n, width = df.agg(F.count("*"), F.coalesce(F.max("width"), F.lit(1))).first()
        most = max(BLOCK_NUMBERS // max(width, 1), 1)
        return max(-(-n // most), min(-(-n // smallest), spark.sparkContext.defaultParallelism), 1)

    parts = {"query_block": blocks(queries, BLOCK_NUMBERS), "row_block": blocks(rows, SMALL_BLOCK)}
    keys = ["width", *parts]

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        own_block = F.expr(f"cast(pmod(xxhash64(id, 11), {parts[own]}) as int)").alias(own)
        every = F.explode(F.sequence(F.lit(0), F.lit(parts[other] - 1))).alias(other)
        # New names for the same columns, or Spark mixes up both sides where they come from one table.
        return df.select(*(F.col(c).alias(c) for c in df.columns), own_block, every)

    left = dealt(queries, "query_block", "row_block").groupBy(*keys)
    return left.cogroup(dealt(rows, "row_block", "query_block").groupBy(*keys)).applyInArrow(compare, schema)


def ranked(scored: DataFrame, keys: list[str], id_col: str, score_col: str, k: int) -> DataFrame:
    """The ``k`` rows of each key with the highest score, ties to the smaller id, with their ``rank`` from 1."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score_col), id_col)
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def best_rows(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` best rows of each query within one block, ties to the smaller id."""
    order = np.lexsort((ids, -scores, query))
    place = np.arange(len(order)) - np.searchsorted(query[order], query[order])
    return order[place < k]
