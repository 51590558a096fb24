"""Exact duplicate documents, found behind a Bloom filter of repeated hashes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from renalwatch.llm.groups import joined_per_key
from renalwatch.llm.lineage import stored

#: Bits of the filter per document, and the most it may have: 2^30 bits are 128 MB to broadcast.
BITS_PER_ROW = 16
MOST_BITS = 1 << 30
_BUCKET = 32768  # bits in one of Spark's bitmaps


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Mark each document with the copy of its text that stays: the one with the largest id.

    Adds ``text_sha256``, ``keep_id``, ``group_size`` (rows with this text)
    and ``kept``, replacing columns of these names; all rows and other
    columns stay. NULL texts count as empty. Rows that repeat an id with
    the same text are the same document and share its mark.

    The first pass counts how often each bit of a Bloom filter is hit. A
    text that occurs twice hits both its bits twice, so in the second pass
    every row with a bit hit once is unique and passes straight through;
    only the other rows are shuffled to be compared. The filter is bounded:
    past ``MOST_BITS / BITS_PER_ROW`` rows more unique rows take the longer
    way, and the result stays the same.
    """
    bits = 1 << 15
    rows = docs.count()
    while bits < MOST_BITS and bits < BITS_PER_ROW * rows:
        bits *= 2
    text = F.coalesce(F.col(text_col), F.lit(""))
    hashed = docs.withColumn("text_sha256", F.sha2(text, 256)).withColumn("_hash", F.xxhash64(text))
    for n in (0, 1):
        hashed = hashed.withColumn(f"_bit{n}", F.expr(f"(shiftrightunsigned(_hash, {32 * n}) & {bits - 1}L) + 1"))

    hits = hashed.select(F.explode(F.array("_bit0", "_bit1")).alias("bit")).groupBy("bit").count().where("count > 1")
    filter_ = stored(
        hits.groupBy(F.expr("bitmap_bucket_number(bit)").alias("_bucket")).agg(
            F.expr("bitmap_construct_agg(bitmap_bit_position(bit))").alias("_bitmap")
        )
    )
    for n in (0, 1):
        part = F.broadcast(filter_.select(F.col("_bucket").alias(f"_bucket{n}"), F.col("_bitmap").alias(f"_bitmap{n}")))
        hashed = hashed.join(part, F.expr(f"bitmap_bucket_number(_bit{n}) = _bucket{n}"), "left")
    hit_twice = " and ".join(
        f"""coalesce(getbit(cast(conv(hex(substring(_bitmap{n}, cast((_bit{n} - 1) % {_BUCKET} div 8 as int) + 1, 1)),
        16, 10) as int), cast((_bit{n} - 1) % 8 as int)), 0) = 1"""
        for n in (0, 1)
    )
    tested = hashed.withColumn("_repeated", F.expr(hit_twice)).drop(
        *(f"_{c}{n}" for c in ("bit", "bucket", "bitmap") for n in (0, 1)), "_hash"
    ).drop("keep_id", "group_size")
    repeated = tested.where("_repeated")
    groups = repeated.groupBy("text_sha256").agg(F.max(id_col).alias("keep_id"), F.count("*").alias("group_size"))
    single = tested.where("not _repeated").withColumns({"keep_id": F.col(id_col), "group_size": F.lit(1).cast("long")})
    return (
        joined_per_key(repeated, groups, "text_sha256")
        .unionByName(single)
        .withColumn("kept", F.col(id_col).eqNullSafe(F.col("keep_id")))
        .drop("_repeated")
    )
