"""The operators applied to the tables of one folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from renalwatch.llm import personal_data as pii
from renalwatch.llm import (
    bpe,
    chat,
    embedding_dedup,
    exact_dedup,
    language,
    licenses,
    mixing,
    simhash,
    toxicity,
)
from renalwatch.llm.top_k import top_k

#: Sources weigh so much in turn, and the mix has half as many words again as the corpus.
SOURCE_WEIGHTS, MIX_SHARE = (5, 2, 1), 1.5
#: From this score on a document counts as toxic.
TOXIC = 0.3


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def held_out() -> Column:
    """Whether a document is kept from learning, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    docs = read(spark, folder, "documents").select("doc_id", bpe.encoded(F.col("text"), vocabulary()).alias("ids"))
    return docs.select("doc_id", "ids", bpe.decoded(F.col("ids"), vocabulary()).alias("decoded")).select(
        "doc_id",
        F.expr("cast(length(ids) div 4 as long)").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from those not held out."""
    docs = read(spark, folder, "documents")
    model = language.learn(docs.where(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), language.language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a weighted mix of the sources takes."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "source")
    weights = mixing.repeating_weights(docs, SOURCE_WEIGHTS)
    return mixing.draw(docs, weights, MIX_SHARE).select("doc_id", "size", "source_size", "target", "taken", "shards")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document, over three-word shingles."""
    groups = simhash.near_duplicates(read(spark, folder, "documents"), shingle_words=3, radius=3)
    return groups.select("doc_id", F.expr("lower(lpad(hex(fingerprint), 16, '0'))").alias("fingerprint"), "component_id")


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Digests of formatted conversations, read back from the formatted text and its loss mask."""
    read_back = chat.formatted(conversations).withColumns({"turns": chat.parsed(), "trained": chat.trained_texts()})
    return read_back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.expr("sha2(array_join(transform(turns, t -> concat(t.role, '\\n', t.text, '\\n')), ''), 256)").alias("turns_sha256"),
        F.expr("cast(length(array_join(trained, '')) as long)").alias("loss_chars"),
        F.expr("sha2(array_join(trained, ''), 256)").alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the copy of its text that stays."""
    marked = exact_dedup.mark_copies(read(spark, folder, "documents").select("doc_id", "text"))
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from labelled ones not held out."""
    docs = read(spark, folder, "documents")
    labels = read(spark, folder, "labels").where(~held_out() & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    sample = toxicity.sample_labels(labels)
    # The sample has a fixed number of rows, so that no text is shuffled to meet its label.
    weights = toxicity.learn(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity.toxicity(F.col("text"), weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every embedding with a cosine of 0.95 or more."""
    return embedding_dedup.near_duplicates(read(spark, folder, "embeddings"), 0.95)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest inner products of every hundredth embedding with all others."""
    vectors = read(spark, folder, "embeddings")
    return top_k(vectors, vectors.where("vec_id % 100 = 0"), k=10, scale=1024)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    def listed(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat(s.kind, ':', s.start, ':', s.end)), ',')"

    found = pii.find(read(spark, folder, "documents"))
    counts = {f"n_{k}": F.expr(f"cast(size(filter(known, s -> s.kind = '{k}')) as long)") for k in pii.KINDS}
    return found.select(
        "doc_id",
        *(c.alias(n) for n, c in counts.items()),
        F.expr("cast(size(filter(found, s -> s.kind = 'secret')) as long)").alias("n_secret"),
        F.expr(f"sha2({listed('known')}, 256)").alias("base_sha256"),
        F.expr(listed("array_sort(concat(known, found))")).alias("spans"),
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named in the documents, with the best match of each."""
    return licenses.find(read(spark, folder, "documents"))
