"""Matching rows within groups of any size, and joining the links into components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from renalwatch.llm.lineage import stored


def joined_per_key(rows: DataFrame, per_key: DataFrame, keys: list[str] | str) -> DataFrame:
    """Join figures computed per key back to rows of which one key may hold a large share.

    Spark splits a hot key only where both sides come straight from a
    shuffle, and an aggregate on the same key saves that shuffle. Dealing
    the (few) aggregated rows anew brings it back.
    """
    return rows.join(per_key.hint("rebalance"), keys)


def paired_parts(rows: DataFrame, keys: list[str], split_by: str, limit: int | str) -> DataFrame:
    """Deal the rows of each key to tasks in which every two rows of a key meet once.

    A key's rows are cut by a hash of ``split_by`` into parts of about
    ``limit`` rows (a number, or an expression over the keys). Columns ``left_part`` and ``right_part`` name a pair of
    parts and ``part`` the row's own, so grouping by the keys and the pair
    bounds what a task holds however many rows share a key. Keys with a
    single row are left out: nothing can match there.
    """
    sizes = rows.groupBy(*keys).agg(F.count("*").alias("group_rows")).where("group_rows > 1")
    parts = joined_per_key(rows, sizes, keys).withColumn("parts", F.expr(f"cast(ceil(group_rows / {limit}) as int)"))
    return (
        parts.withColumn("part", F.expr(f"cast(pmod(xxhash64({split_by}, 7), parts) as int)"))
        .withColumn("other", F.expr("explode(sequence(0, parts - 1))"))
        .withColumn("left_part", F.least("part", "other"))
        .withColumn("right_part", F.greatest("part", "other"))
        .drop("group_rows", "parts", "other")
    )


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``links`` has two columns of node ids, in any direction, repeats and
    self-links allowed; NULLs link nothing. Returns ``node`` and
    ``component``; nodes without a link to another node do not appear.

    Alternates two steps until nothing changes: every larger neighbour of a
    node is linked to the node's smallest neighbour, then every smaller one
    is. Long chains shrink by a factor per round, a hub's links are only
    ever joined (Spark splits such a join), and only counts reach the driver.
    """
    a, b = links.columns
    edges = stored(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .distinct()
    )
    seen = _digest(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        lowest = both.groupBy(F.col("high").alias("low")).agg(F.min("low").alias("least"))
        larger = joined_per_key(edges, lowest, "low").select("high", F.least("low", "least").alias("low")).distinct()
        lowest = larger.groupBy("high").agg(F.min("low").alias("least"))
        smaller = (
            joined_per_key(larger, lowest, "high")
            .select(F.expr("if(low = least, high, low)").alias("high"), F.col("least").alias("low"))
            .distinct()
        )
        edges = stored(smaller)
        now = _digest(edges)
        if now == seen:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
        seen = now


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(high, low))")).first())
