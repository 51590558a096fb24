"""Exact search for the vectors with the highest inner products, over postings in order of impact."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from renalwatch.llm.vector_blocks import best_rows, compare_blocks, integers, one_per_id, ranked, usable

#: Impacts fall into so many levels, each half as high as the one before; the last takes the rest.
LEVELS = 7
#: Scores that a task holds at once.
_SCORES = 1 << 20


class ImpactIndex:
    """The components of a block of rows as postings, cut into segments of equal quantised impact.

    Segments come in descending impact. ``rest`` tells how long the part of
    each row is that the segments up to then leave out, so what is still to
    come can add no more than that length times the query's (Cauchy-Schwarz).
    """

    def __init__(self, rows: np.ndarray) -> None:
        self.rows = rows
        impact = np.abs(rows)
        high = impact.max(initial=1.0)
        level = np.full(rows.shape, LEVELS - 1, np.int8)
        for n in range(LEVELS - 2, -1, -1):
            level[impact > high / 2 ** (n + 1)] = n
        self.segments, self.rest = [], []
        for n in range(LEVELS):
            self.segments.append(np.where(level == n, rows, 0.0))
            left_out = np.where(level > n, rows, 0.0)
            self.rest.append(np.sqrt(np.einsum("ij,ij->i", left_out, left_out)))

    def possible(self, queries: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(query, row) pairs that may be among the ``k`` best of their query.

        Scores grow segment by segment. A row is out once its score can no
        longer reach the k-th highest of the scores that are certain; the
        search ends early only when few rows are left to be scored exactly.
        ``own`` marks pairs that don't count.
        """
        length = np.sqrt(np.einsum("ij,ij->i", queries, queries))
        score = np.zeros((len(queries), len(self.rows)))
        for segment, rest in zip(self.segments, self.rest):
            score += queries @ segment.T
            reach = np.outer(length, rest) * (1 + 1e-9) + 1e-9 * np.abs(score)
            highest = np.where(own, -np.inf, score + reach)
            if len(self.rows) <= k:
                break
            certain = np.where(own, -np.inf, score - reach)
            bar = np.partition(certain, -k, axis=1)[:, -k]
            highest[highest < bar[:, None]] = -np.inf
            if np.count_nonzero(highest > -np.inf) <= 8 * k * len(queries):
                break
        return np.nonzero(highest > -np.inf)


def _search(queries: pa.Table, rows: pa.Table, k: int, scale: int) -> Iterator[pa.Table]:
    queries, rows = one_per_id(queries, ["vector"]), one_per_id(rows, ["vector"])
    width = rows["width"][0].as_py()
    sought, found = (integers(t["vector"], width, scale) for t in (queries, rows))
    query_id, row_id = queries["id"].to_numpy(), rows["id"].to_numpy()
    index = ImpactIndex(found)
    step = max(_SCORES // len(rows), 1)
    for at in range(0, len(queries), step):
        part = slice(at, at + step)
        query, row = index.possible(sought[part], query_id[part][:, None] == row_id, k)
        score = np.empty(len(query), np.int64)
        for some in range(0, len(query), _SCORES // 8):
            pairs = slice(some, some + _SCORES // 8)
            score[pairs] = np.einsum(
                "ij,ij->i", sought[part][query[pairs]].astype(np.int64), found[row[pairs]].astype(np.int64)
            )
        best = best_rows(query, row_id[row], score, k)
        yield pa.table({"query_id": query_id[part][query[best]], "vec_id": row_id[row[best]], "score": score[best]})


def top_k(
    vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product with each row of ``queries``.

    Components are multiplied by ``scale`` and rounded down, and products of
    these whole numbers are exact as long as they fit a long. Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the
    smaller id, and fewer rows are returned where there are fewer. A query
    never finds rows of its own id. Rows with a NULL id or vector, or a NULL
    or non-finite component, take no part; vectors of different lengths never
    meet; of rows that share an id the smallest vector counts. An empty table
    on either side gives no rows. Other columns are ignored.
    """

    def compare(asked: pa.Table, rows: pa.Table) -> pa.Table:
        empty = pa.table({n: pa.array([], pa.int64()) for n in ("query_id", "vec_id", "score")})
        return pa.concat_tables([empty, *_search(asked, rows, k, scale)] if len(asked) and len(rows) else [empty])

    found = compare_blocks(
        usable(queries, id_col, vector_col), usable(vectors, id_col, vector_col), compare, "query_id long, vec_id long, score long"
    )
    return ranked(found, ["query_id"], "vec_id", "score", k).select("query_id", "rank", "vec_id", "score")
