"""Near-duplicate embeddings, by comparing all of them or those that meet in a subspace."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from renalwatch.llm.groups import connected_components, joined_per_key, paired_parts
from renalwatch.llm.lineage import stored

#: Vectors, and numbers in them, of one part of a cell, so that a task compares at most two parts.
PART_ROWS, PART_NUMBERS = 20_000, 1 << 21
#: Rows compared at once and candidate pairs checked at once within a task.
_CHUNK, _PAIRS = 512, 50_000
#: Rows of a cell where vectors point in all directions.
CELL_ROWS = 256


class AllPairs:
    """Every vector is compared with every other, so that no link is missed.

    Single precision leaves out what is clearly too far apart. Its error on a
    product of unit vectors is at most their width times the rounding of one
    number, so whatever comes that close to the threshold is checked in double precision.
    """

    def __init__(self, width: int, threshold: float) -> None:
        self.threshold = threshold
        self.surely = threshold - (width + 8) * float(np.finfo(np.float32).eps)

    def unit(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        return scaled / np.sqrt(np.einsum("ij,ij->i", scaled, scaled))[:, None]

    def pairs(self, block: int, vectors: np.ndarray, home: np.ndarray, left: np.ndarray, right: np.ndarray) -> Iterator:
        """Linked pairs of rows, one from ``left`` and one from ``right``."""
        unit = self.unit(vectors)
        ours, theirs = unit[left].astype(np.float32), unit[right].astype(np.float32)
        for start in range(0, len(left), _CHUNK):
            rows = left[start : start + _CHUNK]
            skipped = start if left is right else 0
            products = ours[start : start + _CHUNK] @ theirs[skipped:].T
            if left is right:
                products[np.tril_indices(len(rows), 0, products.shape[1])] = -2
            (some,) = np.nonzero(products.max(axis=1, initial=-2) >= self.surely)
            first, second = np.nonzero(products[some] >= self.surely)
            for at in range(0, len(first), _PAIRS):
                a, b = rows[some[first[at : at + _PAIRS]]], right[skipped + second[at : at + _PAIRS]]
                found = np.einsum("ij,ij->i", unit[a], unit[b]) >= self.threshold
                yield a[found], b[found]


class Subspaces(AllPairs):
    """Rotated unit vectors cut into blocks of coordinates, each with its share of the squared distance.

    Unit vectors with a cosine of at least ``threshold`` are at most
    ``2 - 2 * threshold`` apart, squared. That budget is dealt to the blocks
    in proportion to their width, so such a pair keeps to it in at least
    one block. A rotation by a fixed random matrix spreads differences evenly.
    """

    def __init__(self, width: int, blocks: int, threshold: float) -> None:
        self.threshold = threshold
        cuts = np.linspace(0, width, min(blocks, width) + 1).astype(int)
        self.starts, self.ends = cuts[:-1], cuts[1:]
        self.budget = (2 - 2 * threshold) * (self.ends - self.starts) / width + 1e-12
        self.rotation, _ = np.linalg.qr(np.random.default_rng(5).standard_normal((width, width)))

    def cells(self, vectors: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, bool]]:
        """(block, rows, their cells, at home): cells are slabs of the block's first coordinate.

        A vector that lies within reach of the slab below also visits that one.
        """
        rotated = self.unit(vectors) @ self.rotation
        for block, start in enumerate(self.starts):
            reach = np.sqrt(self.budget[block])
            place = rotated[:, start] / (2 * reach)
            cell = np.floor(place).astype(np.int64)
            yield block, np.arange(len(place)), cell, True
            (near,) = np.nonzero(place - cell <= 0.5 + 1e-9)
            yield block, near, cell[near] - 1, False

    def pairs(self, block: int, vectors: np.ndarray, home: np.ndarray, left: np.ndarray, right: np.ndarray) -> Iterator:
        """Linked pairs of rows, one from ``left`` and one from ``right``, that no earlier block finds."""
        unit = self.unit(vectors)
        rotated = unit @ self.rotation
        part = rotated[:, self.starts[block] : self.ends[block]].astype(np.float32)
        square = np.einsum("ij,ij->i", part, part)
        same = left is right
        for start in range(0, len(left), _CHUNK):
            rows = left[start : start + _CHUNK]
            others = right[start:] if same else right
            near = square[rows][:, None] + square[others] - 2 * (part[rows] @ part[others].T) <= self.budget[block] + 1e-5
            near &= home[rows][:, None] | home[others]
            if same:
                near &= np.arange(len(rows))[:, None] < np.arange(len(others))
            first, second = np.nonzero(near)
            for at in range(0, len(first), _PAIRS):
                a, b = rows[first[at : at + _PAIRS]], others[second[at : at + _PAIRS]]
                apart = np.add.reduceat((rotated[a] - rotated[b]) ** 2, self.starts, axis=1) <= self.budget
                found = apart[:, block] & ~apart[:, :block].any(axis=1)
                found &= np.einsum("ij,ij->i", unit[a], unit[b]) >= self.threshold
                yield a[found], b[found]


class Orthants(Subspaces):
    """The same blocks, each cut into the ranges above and below zero of all its coordinates.

    Two vectors meet in a block where their signs agree, which leaves out
    nearly all other pairs. Close vectors agree in a block with a known
    chance, so there are as many blocks, over several rotations, as it takes
    to miss no more than the share ``missed`` of the pairs at the threshold itself, and
    fewer of closer ones. Larger tables get wider blocks, so that a cell keeps about ``CELL_ROWS`` rows.
    """

    def __init__(self, width: int, rows: int, threshold: float, missed: float) -> None:
        self.threshold = threshold
        self.bits = int(np.clip(np.log2(max(rows, 1) / CELL_ROWS), 4, min(width, 30))) if width > 4 else width
        agree = (1 - np.arccos(np.clip(threshold, -1, 1)) / np.pi) ** self.bits
        self.blocks = int(np.ceil(np.log(missed) / np.log1p(-agree))) if agree < 1 else 1
        random = np.random.default_rng(5)
        turns = -(-self.blocks // max(width // self.bits, 1))
        used = width // self.bits * self.bits
        rotations = [np.linalg.qr(random.standard_normal((width, width)))[0][:, :used] for _ in range(turns)]
        self.rotation = np.concatenate(rotations, axis=1)[:, : self.blocks * self.bits]

    def codes(self, unit: np.ndarray) -> np.ndarray:
        """The cell of each vector in each block."""
        signs = (unit @ self.rotation >= 0).reshape(len(unit), self.blocks, self.bits)
        return signs @ (1 << np.arange(self.bits, dtype=np.int64))

    def cells(self, vectors: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, bool]]:
        codes = self.codes(self.unit(vectors))
        for block in range(self.blocks):
            yield block, np.arange(len(codes)), codes[:, block], True

    def pairs(self, block: int, vectors: np.ndarray, home: np.ndarray, left: np.ndarray, right: np.ndarray) -> Iterator:
        unit = self.unit(vectors)
        codes = self.codes(unit)[:, :block]
        for start in range(0, len(left), _CHUNK):
            rows = left[start : start + _CHUNK]
            others = right[start:] if left is right else right
            near = unit[rows] @ unit[others].T >= self.threshold - 1e-9
            if left is right:
                near &= np.arange(len(rows))[:, None] < np.arange(len(others))
            first, second = np.nonzero(near)
            for at in range(0, len(first), _PAIRS):
                a, b = rows[first[at : at + _PAIRS]], others[second[at : at + _PAIRS]]
                found = ~(codes[a] == codes[b]).any(axis=1)
                found &= np.einsum("ij,ij->i", unit[a], unit[b]) >= self.threshold
                yield a[found], b[found]


def _placed(rows: DataFrame, ways: Callable[[int], Subspaces]) -> DataFrame:
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = batch.column("width").to_numpy()
            for width in np.unique(widths):
                own = batch.filter(pa.array(widths == width))
                vectors = own.column("vector").flatten().to_numpy().reshape(-1, width).astype(float)
                for block, at, cell, home in ways(int(width)).cells(vectors):
                    taken = own.take(pa.array(at))
                    n = len(at)
                    columns = [pa.array(np.full(n, block, np.int32)), pa.array(cell), pa.array(np.full(n, home))]
                    yield pa.RecordBatch.from_arrays([*taken.columns, *columns], [*batch.schema.names, "block", "cell", "home"])

    return rows.mapInArrow(place, f"{rows._jdf.schema().toDDL()}, block int, cell long, home boolean")


def _joined(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels of rows once ``a`` and ``b`` are linked: each is the smallest row of its group."""
    while len(a):
        one, other = label[a], label[b]
        apart = one != other
        a, b, one, other = a[apart], b[apart], one[apart], other[apart]
        leads_to = np.arange(len(label))
        np.minimum.at(leads_to, np.maximum(one, other), np.minimum(one, other))
        while (leads_to[leads_to] != leads_to).any():
            leads_to = leads_to[leads_to]
        label = leads_to[label]
    return label


def _links(placed: DataFrame, ways: Callable[[int], AllPairs]) -> DataFrame:
    """Per task and vector: rows linked to it, and a vector that stands for all it is linked with there."""

    def compare(group: pa.Table) -> pa.Table:
        width, block = group["width"][0].as_py(), group["block"][0].as_py()
        vectors = group["vector"].combine_chunks().flatten().to_numpy().reshape(-1, width).astype(float)
        ids, copies, home = (group[c].to_numpy() for c in ("id", "copies", "home"))
        part = group["part"].to_numpy()
        (left,) = np.nonzero(part == group["left_part"][0].as_py())
        (right,) = np.nonzero(part == group["right_part"][0].as_py())
        if group["left_part"][0] == group["right_part"][0]:
            right = left
        links, label = np.zeros(len(ids), dtype=np.int64), np.arange(len(ids))
        for a, b in ways(width).pairs(block, vectors, home, left, right):
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            label = _joined(label, a, b)
        linked = links > 0
        return pa.table({"id": ids[linked], "links": links[linked], "near": ids[label[linked]]})

    # Dealt anew, since all pairs of parts of a cell may still be in one task.
    keys = ["width", "block", "cell", "left_part", "right_part"]
    return placed.repartition(*keys).groupBy(*keys).applyInArrow(compare, "id long, links long, near long")


def near_duplicates(
    vectors: DataFrame,
    threshold: float = 0.95,
    blocks: int | None = None,
    missed: float = 0.0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Links and groups of vectors with a cosine of at least ``threshold``, in double precision.

    Returns one row per input row: the id, ``n_links`` (other rows linked
    directly), ``component_id`` (smallest id reachable over links, the
    row's own included) and ``kept`` (whether the id is that one). Vectors
    that are NULL, empty, zero or hold NULL or non-finite components, and
    vectors of different lengths, are not linked. Other columns are ignored.

    Equal vectors are compared as one row with its number of copies. By
    default every link is found, since all vectors are compared
    (``AllPairs``), part by part; the cost grows with the square of the
    table. So it does with a number of ``blocks``, each joined by ranges of
    its first coordinate (``Subspaces``). For a table too large for that,
    ``missed`` allows that share of the pairs just at the threshold to be
    missed, and vectors only meet in the ranges of ``Orthants``. Each pair
    in reach is checked on the whole vectors. A pair counts in the first block
    that finds it, so tasks return counts and one link per vector instead
    of pairs, however many close copies a group has.
    """
    valid = (
        "size(vector) > 0 and exists(vector, x -> x != 0) and "
        "forall(vector, x -> x is not null and abs(x) < double('infinity'))"
    )
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")).withColumn(
        "valid", F.expr(f"coalesce({valid}, false)")
    )
    distinct = stored(
        rows.where("valid").groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    ).select("id", "vector", "copies", F.size("vector").alias("width"))
    count = distinct.count()
    made: dict[int, AllPairs] = {}  # kept by each task, since many cells are small

    def ways(width: int) -> AllPairs:
        if width not in made:
            if blocks:
                made[width] = Subspaces(width, blocks, threshold)
            else:
                made[width] = Orthants(width, count, threshold, missed) if missed else AllPairs(width, threshold)
        return made[width]

    most = PART_ROWS
    if blocks or missed:
        placed = _placed(distinct, ways)
    else:
        placed = distinct.selectExpr("*", "0 AS block", "0L AS cell", "true AS home")
        # A small table is still cut into parts whose pairs keep all cores busy.
        cores = vectors.sparkSession.sparkContext.defaultParallelism
        most = min(most, max(-(-count // math.ceil(math.sqrt(2 * cores))), _CHUNK))
    limit = f"least({most}, greatest({PART_NUMBERS} div width, 1))"
    links = stored(_links(paired_parts(placed, ["width", "block", "cell"], "id", limit), ways))
    components = connected_components(links.select("id", "near"))
    per_vector = (
        distinct.join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .join(components.withColumnRenamed("node", "id"), "id", "left")
        .select("vector", F.coalesce("component", "id").alias("component_id"), F.expr("coalesce(links, 0) + copies - 1").alias("n_links"))
    )
    linked = joined_per_key(rows.where("valid"), per_vector, "vector").select("id", "n_links", "component_id")
    alone = rows.where("not valid").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.unionByName(alone).select(
        F.col("id").alias(id_col), "n_links", "component_id", F.expr("id <=> component_id").alias("kept")
    )
