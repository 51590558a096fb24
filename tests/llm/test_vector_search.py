"""Exact search and hard negatives against a comparison of all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from renalwatch.llm import hard_negatives, vector_blocks
from renalwatch.llm.top_k import ImpactIndex, top_k

SCHEMA = "vec_id long, label int, embedding array<float>, score string, rank string, id string"


@pytest.fixture(scope="module")
def rows():
    """Made up: clusters, copies, ties, negative vectors, and rows that take no part."""
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((6, 20))
    vectors = [(centres[i % 6] + rng.standard_normal(20) * (0.1 + i % 3)) / 5 for i in range(300)]
    vectors[40:80] = [vectors[0]] * 40
    vectors[81] = -vectors[0]
    out = [(i, int(i % 4), [float(np.float32(x)) for x in v]) for i, v in enumerate(vectors)]
    out[30] = (30, None, out[30][2])
    odd = [None, [None] * 20, [float("nan")] * 20, [float("inf")] * 20, [], [0.5, 0.5], [0.0] * 20]
    return out + [(400 + 10 * i, 1, v) for i, v in enumerate(odd)] + [(None, 1, out[0][2])]


@pytest.fixture(scope="module")
def table(spark, rows):
    return spark.createDataFrame([(*r, "clash", "clash", "clash") for r in rows], SCHEMA)


@pytest.fixture(autouse=True)
def small_blocks(monkeypatch):
    monkeypatch.setattr(vector_blocks, "BLOCK_NUMBERS", 20 * 70)  # so that both sides are cut into several blocks


def whole(rows, scale):
    """Usable rows by id: label and whole numbers."""
    fine = [r for r in rows if r[0] is not None and r[2] is not None and all(x is not None and np.isfinite(x) for x in r[2])]
    return {i: (label, [int(np.floor(scale * x)) for x in v]) for i, label, v in fine}


def in_order(vectors, query):
    """(score, id) of all other rows of the same length, best first."""
    own = vectors[query][1]
    scores = [(sum(a * b for a, b in zip(own, v)), i) for i, (_, v) in vectors.items() if i != query and len(v) == len(own)]
    return sorted(scores, key=lambda s: (-s[0], s[1]))


def test_top_k_equals_all_pairs(table, rows):
    got = {tuple(r) for r in top_k(table, table.where("vec_id % 10 = 0"), k=7).collect()}
    vectors = whole(rows, 1024)
    assert got == {
        (q, n, i, score) for q in vectors if q % 10 == 0 for n, (score, i) in enumerate(in_order(vectors, q)[:7], 1)
    }


def test_top_k_of_repeated_ids_and_empty_tables(spark, table):
    rows = [(1, 0, [1.0, 0.0]), (1, 0, [0.0, 1.0]), (2, 0, [1.0, 1.0]), (2, 0, [3.0, 3.0])]
    twice = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    assert sorted(map(tuple, top_k(twice, twice, k=5, scale=1).collect())) == [(1, 1, 2, 1), (2, 1, 1, 1)]
    assert top_k(table.limit(0), table).count() == top_k(table, table.limit(0)).count() == 0


def test_impact_index_ends_early_only_on_proof():
    rng = np.random.default_rng(5)
    rows = np.floor(1024 * rng.standard_normal((2000, 32)) / 6)
    queries = rows[:40]
    query, row = ImpactIndex(rows).possible(queries, np.eye(40, 2000, dtype=bool), 10)
    scores = queries @ rows.T
    np.fill_diagonal(scores, -np.inf)
    best = {(q, r) for q in range(40) for r in np.argsort(-scores[q])[:10]}
    assert best <= set(zip(query, row)) and len(query) < 40 * 200


def test_code_intervals_hold_the_score(spark):
    rng = np.random.default_rng(7)
    for width in (3, 64, 100):
        vectors = np.floor(256 * rng.standard_normal((50, width)))
        table = spark.createDataFrame([(i, 0, (v / 256).tolist()) for i, v in enumerate(vectors)], "id long, label int, embedding array<double>")
        coded = hard_negatives._coded(vector_blocks.usable(table, "id", "embedding", "label"), 256).toArrow()
        block = hard_negatives.CodedBlock(coded, 256)
        score, off = hard_negatives.estimates(block, slice(0, 50), block)
        true = block.whole @ block.whole.T
        assert (np.abs(true - score) <= off).all() and off.mean() < np.abs(true.diagonal()).mean() / 2


@pytest.mark.parametrize("share", [80, 30])
def test_hard_negatives_equal_all_pairs(table, rows, share):
    got = {tuple(r) for r in hard_negatives.hard_negatives(table, "id % 10 = 0", share=share).collect()}
    vectors = {i: v for i, v in whole(rows, 256).items() if v[0] is not None}
    want = set()
    for a in (i for i in vectors if i % 10 == 0):
        others = in_order(vectors, a)
        for high, p in [s for s in others if vectors[s[1]][0] == vectors[a][0]][:5]:
            fit = [s for s in others if vectors[s[1]][0] != vectors[a][0] and share * high <= 100 * s[0] <= 100 * high]
            want |= {(a, p, n, i, high, score) for n, (score, i) in enumerate(fit[:5], 1)}
    assert got == want and want


def test_hard_negatives_of_empty_and_single_label_tables(table):
    assert hard_negatives.hard_negatives(table.limit(0), "true").count() == 0
    assert hard_negatives.hard_negatives(table.withColumn("label", F.lit(1)), "id < 50").count() == 0
