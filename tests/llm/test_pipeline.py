"""The corpus pipeline on made-up documents."""

from collections import Counter

import numpy as np

import corpus_pipeline
from renalwatch.llm import bpe, queries

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_kept_documents_come_out_as_their_tokens(spark, tmp_path):
    rng = np.random.default_rng(6)
    # Two made-up languages with letters of their own.
    words = {lang: ["".join(rng.choice(list(letters), 5)) for _ in range(400)] for lang, letters in {"aa": "aeklmt", "bb": "boprsz"}.items()}
    texts = [(" ".join(rng.choice(words[lang], 60)), lang) for lang in words for _ in range(30)]
    copies = texts[:5]
    rows = [(i, t, lang, "web", len(t)) for i, (t, lang) in enumerate([*texts, *copies])]
    rows += [(900, None, "aa", "web", 0), (901, "", None, "web", 0), (902, "12 34", "bb", "web", 5)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path))
    found = found.withColumn("text", bpe.decoded(found["ids"], queries.vocabulary())).collect()
    times = Counter(r["doc_id"] for r in found)
    assert set(times) == set(range(5, 65)) and max(times.values()) <= 2
    assert all(r["text"] == rows[r["doc_id"]][1] for r in found)
