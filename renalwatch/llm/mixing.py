"""Mixing document sources to target weights with a hypergeometric splitting tree."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from renalwatch.llm.lineage import stored

#: Blocks that each source is cut into and taken by.
BLOCKS = 256
#: The output has 2^LEVELS shards.
LEVELS = 5
#: Words are runs of anything but ASCII white space.
WORD = r"[^\\x20\\x09-\\x0D]+"


def source_targets(sizes: DataFrame, weights: DataFrame, share: float, most_copies: int) -> DataFrame:
    """Words to take of each source: ``share`` of all words, dealt by weight.

    ``sizes`` has ``source`` and ``source_size``, ``weights`` has ``source``
    and ``weight``; sources without a weight get nothing. No source gives
    more than ``most_copies`` times its size; what is over goes to the others
    by weight. Sources are filled up in the order in which they reach that
    limit as the level rises, which finds the final level in one pass over
    the (few) sources.
    """
    rising = Window.orderBy("full_at", "source")
    before = rising.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    weighed = weights.select(F.col("source").alias("weighed"), "weight")
    return (
        sizes.join(weighed, sizes["source"].eqNullSafe(weighed["weighed"]), "left")
        .withColumn("weight", F.expr("cast(coalesce(weight, 0) as double)"))
        .withColumn("most", F.expr(f"cast({most_copies} * source_size as double)"))
        .withColumn("full_at", F.expr("if(weight > 0, most / weight, double('infinity'))"))
        .withColumn("left_words", share * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
        .withColumn("left_weight", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("level", F.expr("if(weight > 0, left_words / left_weight, 0.0)"))
        .withColumn("full", F.expr("weight > 0 and full_at <= level"))
        .withColumn("level", F.max(F.expr("if(full, 0.0, level)")).over(everything))
        .select("source", "source_size", F.expr("if(full, most, level * weight)").alias("target"))
    )


def _dealt(draws: DataFrame, seed: int) -> DataFrame:
    """Deal drawn blocks to shards by halving them level by level.

    In each node of the tree a random half of the blocks goes left, so the
    counts of each source there follow the multivariate hypergeometric
    distribution, and every source's quota is kept exactly.
    """
    draws = draws.withColumn("shard", F.lit(0))
    for level in range(LEVELS):
        node = Window.partitionBy("shard")
        place = F.row_number().over(node.orderBy(F.xxhash64(F.lit(seed + level), "source", "block", "copy"), "source", "block", "copy"))
        draws = draws.withColumn("shard", F.col("shard") * 2 + (2 * place > F.count("*").over(node)).cast("int"))
    return draws


def draw(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    most_copies: int = 2,
    seed: int = 11,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Decide how often each document enters a mix of sources, and in which shards.

    Adds to each row ``size`` (words; 0 for NULL), ``source_size`` and
    ``target`` (words of its source, and how many of them the mix takes),
    ``shards`` (one entry for each time it is taken, at most ``most_copies``)
    and ``taken`` (words taken, repeats counted), replacing columns of these
    names. NULL is a source of its own. The same rows and seed give the same
    mix.

    A hash of the id cuts each source into blocks in random order. Every
    block that still fits the target is taken, then the one block that fills
    the gap best. The splitting tree deals them to the shards; it
    works on blocks, whose number depends on the sources only, not on the
    documents.
    """
    made = ["size", "source_size", "target", "shards", "taken"]
    sized = docs.drop(*(c for c in made if c not in (id_col, text_col, source_col))).withColumns(
        {
            "size": F.expr(f"cast(coalesce(regexp_count(`{text_col}`, '{WORD}'), 0) as long)"),
            "_source": F.expr(f"coalesce(concat('=', `{source_col}`), '')"),
            "_block": F.pmod(F.xxhash64(F.lit(seed), id_col), F.lit(BLOCKS)).cast("int"),
        }
    )
    blocks = stored(
        sized.groupBy("_source", F.col(source_col).alias("source"), F.col("_block").alias("block")).agg(F.sum("size").alias("words"))
    )
    targets = source_targets(blocks.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most_copies)
    targets = targets.withColumn("_source", F.expr("coalesce(concat('=', source), '')")).drop("source")
    quota = (
        blocks.groupBy("_source", "source")
        .agg(F.sort_array(F.collect_list(F.struct("block", "words"))).alias("blocks"))
        .join(targets, "_source")
        .withColumn("rounds", F.expr("if(source_size > 0, floor(target / source_size), 0)"))
        .withColumn(
            "filled",
            F.expr(
                """aggregate(blocks,
                named_struct('gap', cast(target - rounds * source_size as double), 'taken', cast(array() as array<int>)),
                (done, b) -> if(done.gap > 0 and b.words <= done.gap,
                    named_struct('gap', done.gap - b.words, 'taken', concat(done.taken, array(b.block))), done))"""
            ),
        )
        .withColumn("others", F.expr("filter(blocks, b -> not array_contains(filled.taken, b.block))"))
        .withColumn("others", F.expr("transform(others, b -> struct(abs(b.words - filled.gap) as off, b.block as block))"))
        .withColumn("best", F.expr("array_min(filter(others, b -> b.off < filled.gap)).block"))
        .select("*", F.expr("inline(blocks)"))
        .withColumn("more", F.expr("array_contains(filled.taken, block) or block <=> best"))
        .withColumn("copies", F.expr(f"cast(least(rounds + cast(more as int), {most_copies}) as int)"))
    )
    quota = stored(quota.select("_source", "source", "block", "source_size", "target", "copies"))
    draws = quota.where("copies > 0").withColumn("copy", F.expr("explode(sequence(1, copies))"))
    shards = _dealt(draws.select("_source", "source", "block", "copy"), seed).groupBy("_source", "block").agg(
        F.sort_array(F.collect_list("shard")).alias("shards")
    )
    plan = quota.join(shards, ["_source", "block"], "left").select(
        "_source", F.col("block").alias("_block"), "source_size", "target", F.expr("coalesce(shards, array())").alias("shards")
    )
    return (
        sized.join(plan, ["_source", "_block"])
        .withColumn("taken", F.expr("size * size(shards)"))
        .drop("_source", "_block")
    )


def mix(docs: DataFrame, weights: DataFrame, share: float = 1.0, seed: int = 11, id_col: str = "doc_id", **options) -> DataFrame:
    """The mixed documents: one row for each time one is taken, with its columns and ``shard``.

    Rows of a shard lie together in partitions and in random order there.
    Takes the options of ``draw``.
    """
    taken = draw(docs, weights, share, seed=seed, id_col=id_col, **options)
    rows = taken.select(*(taken[c] for c in docs.columns if c != "shard"), F.posexplode("shards").alias("_copy", "shard"))
    at = F.xxhash64(F.lit(seed), F.lit("order"), id_col, "_copy")
    return (
        rows.withColumns({"_at": at, "_slice": F.pmod(at, F.lit(16))})
        .repartition("shard", "_slice")
        .sortWithinPartitions("shard", "_at")
        .drop("_copy", "_at", "_slice")
    )


def repeating_weights(docs: DataFrame, weights: tuple[int, ...], source_col: str = "source") -> DataFrame:
    """Weights for the sources in code point order, NULL last, starting over when they run out."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = docs.select(F.col(source_col).alias("source")).distinct()
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))
