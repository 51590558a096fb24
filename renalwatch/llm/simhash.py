"""Near-duplicate documents by SimHash fingerprints, searched with BK-trees."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from renalwatch.llm.groups import connected_components, paired_parts
from renalwatch.llm.lineage import stored

BITS = 64
#: Fingerprints in one BK-tree; fuller shards are cut into several trees.
TREE_SIZE = 256


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of one text over word shingles, repeats included.

    A to Z are lower-cased and words are cut at ASCII white space. A bit is
    set if it is set in more than half of the shingles' XXH64 values (seed
    42). A text with fewer words than a shingle is one shingle; NULL and
    wordless texts have fingerprint zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in shingles], dtype="<u8")
    total = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), 4096):
        piece = hashes[start : start + 4096].view(np.uint8).reshape(-1, 8)
        total += np.unpackbits(piece, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * total > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(text: Column, shingle_words: int) -> Column:
    """Fingerprint of each text as a signed 64-bit integer."""

    @F.arrow_udf("long")
    def of_batch(texts: pa.Array) -> pa.Array:
        found = np.array([fingerprint(t.as_py(), shingle_words) for t in texts], dtype=np.uint64)
        return pa.array(found.view(np.int64))

    return of_batch(text)


class BKTree:
    """Integers under Hamming distance: each child hangs on the edge of its distance to the parent."""

    def __init__(self) -> None:
        self.root: tuple[int, dict] | None = None

    def add(self, value: int) -> None:
        if self.root is None:
            self.root = (value, {})
            return
        node = self.root
        while True:
            distance = (node[0] ^ value).bit_count()
            if distance == 0:
                return
            child = node[1].get(distance)
            if child is None:
                node[1][distance] = (value, {})
                return
            node = child

    def within(self, value: int, radius: int) -> list[int]:
        """Members at most ``radius`` bits away; by the triangle inequality only edges that near can lead there."""
        found, todo = [], [self.root] if self.root else []
        while todo:
            member, children = todo.pop()
            distance = (member ^ value).bit_count()
            if distance <= radius:
                found.append(member)
            for edge, child in children.items():
                if -radius <= edge - distance <= radius:
                    todo.append(child)
        return found


def _linked(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links of each shard's trees as (member, a member it is joined to).

    Rows come sorted by shard and part. The left part fills the tree and the
    right part asks it; in a shard of one part each row asks, then enters.
    Links within a shard are reduced to one per member, so that a group of
    close copies gives as many rows as members, not as pairs.
    """
    shard, tree, parent = None, BKTree(), {}

    def top(x: int) -> int:
        while (up := parent.get(x, x)) != x:
            parent[x] = parent.get(up, up)
            x = up
        return x

    def joined() -> Iterator[tuple[int, int]]:
        return ((x, top(x)) for x in parent if top(x) != x)

    def batch(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
        values = np.array(pairs, dtype=np.uint64).reshape(-1, 2).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(values[:, 0]), pa.array(values[:, 1])], ["a", "b"])

    for rows in batches:
        out: list[tuple[int, int]] = []
        left, right, part = (rows.column(c).to_pylist() for c in ("left_part", "right_part", "part"))
        values = rows.column("fingerprint").to_numpy().view(np.uint64).tolist()
        for key in zip(zip(rows.column("blocks").to_pylist(), rows.column("shard").to_pylist(), left, right), part, values):
            (this, own, value) = key
            if this != shard:
                out += joined()
                shard, tree, parent = this, BKTree(), {}
            if own == this[3]:
                for near in tree.within(value, radius):
                    parent[top(value)] = top(near)
            if own == this[2]:
                tree.add(value)
        yield batch(out)
    yield batch(list(joined()))


def fingerprint_links(prints: DataFrame, radius: int = 3, blocks: int = 4) -> DataFrame:
    """Links (``a``, ``b``) that join all distinct fingerprints within ``radius`` bits.

    The bits are cut into ``blocks`` blocks. Two fingerprints at most
    ``radius`` bits apart agree in at least ``blocks - radius`` of them, so
    each fingerprint enters one shard for every such choice of blocks and
    no pair is missed. More blocks mean more, smaller shards, for very large
    corpora. Each shard is searched through BK-trees of bounded size.
    """
    if blocks <= radius:
        raise ValueError("blocks must exceed the radius")
    edge = [BITS * i // blocks for i in range(blocks + 1)]
    masks = []
    for chosen in combinations(range(blocks), blocks - radius):
        mask = sum(((1 << edge[i + 1]) - (1 << edge[i])) for i in chosen)
        masks.append(mask - (1 << BITS) if mask >> (BITS - 1) else mask)
    shards = prints.select(
        "fingerprint",
        F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")) for m in masks))).alias(
            "blocks", "shard"
        ),
    )
    order = ["blocks", "shard", "left_part", "right_part"]
    return (
        paired_parts(shards, ["blocks", "shard"], "fingerprint", TREE_SIZE)
        .repartition(*order)
        .sortWithinPartitions(*order, "part")
        .mapInArrow(lambda batches: _linked(batches, radius), "a long, b long")
    )


def near_duplicates(
    docs: DataFrame, shingle_words: int = 5, radius: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Groups of documents whose fingerprints are linked by at most ``radius`` differing bits.

    Returns one row per input row: the id, ``fingerprint`` (long) and
    ``component_id``, the smallest id that can be reached over links, the
    row's own included. Other columns are ignored. Texts without words share
    fingerprint zero and are linked like any others. A NULL id joins its
    group but never names it, unless the whole group has none.
    """
    prints = stored(docs.select(F.col(id_col), fingerprints(F.col(text_col), shingle_words).alias("fingerprint")))
    distinct = prints.groupBy("fingerprint").agg(F.min(id_col).alias("first_id"))
    joined = connected_components(fingerprint_links(distinct, radius))
    grouped = distinct.join(joined, distinct["fingerprint"] == joined["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    names = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(names, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")
