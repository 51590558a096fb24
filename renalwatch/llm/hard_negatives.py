"""Hard negatives for contrastive training, found over one-bit codes of rotated vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from renalwatch.llm.lineage import stored
from renalwatch.llm.vector_blocks import best_rows, compare_blocks, integers, one_per_id, ranked, usable

#: One-bit codes per vector: each stands for what the codes before it leave over.
CODES = 5
#: Scores that a task holds at once.
_SCORES = 1 << 19


def _rotation(width: int) -> np.ndarray:
    """A fixed random rotation; vectors are filled up with zeros to whole 64-bit words."""
    words = -(-width // 64) or 1
    return np.linalg.qr(np.random.default_rng(13).standard_normal((64 * words, 64 * words)))[0][:width]


def codes(vectors: np.ndarray) -> dict[str, np.ndarray]:
    """Signs of the rotated vectors as bits, the alignment of each code, and the lengths of both parts.

    A code is the unit vector of the signs. ``align`` is its inner product
    with what it stands for; ``coded`` and ``rest`` are the lengths of what
    all codes of a vector give together and of what they miss.
    """
    whole = vectors @ _rotation(vectors.shape[1])
    left, bits, align = whole.copy(), [], []
    for _ in range(CODES):
        up = left >= 0
        along = np.abs(left).sum(axis=1) / whole.shape[1]
        left -= np.where(up, along[:, None], -along[:, None])
        bits.append(np.packbits(up, axis=1))
        align.append(along * np.sqrt(whole.shape[1]))
    return {
        "bits": np.concatenate(bits, axis=1),
        "align": np.stack(align, axis=1),
        "coded": np.sqrt(np.einsum("ij,ij->i", whole - left, whole - left)),
        "rest": np.sqrt(np.einsum("ij,ij->i", left, left)),
    }


def _coded(rows: DataFrame, scale: int) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = batch.column("width").to_numpy()
            for width in np.unique(widths):
                own = batch.filter(pa.array(widths == width))
                made = codes(integers(own.column("vector"), int(width), scale))
                bits = pa.array([b.tobytes() for b in made["bits"]], pa.binary())
                numbers = [pa.array(made["coded"]), pa.array(made["rest"])]
                arrays = [*own.columns, bits, pa.array(list(made["align"]), pa.list_(pa.float64())), *numbers]
                yield pa.RecordBatch.from_arrays(arrays, [*own.schema.names, "bits", "align", "coded", "rest"])

    return rows.mapInArrow(encode, f"{rows._jdf.schema().toDDL()}, bits binary, align array<double>, coded double, rest double")


class CodedBlock:
    """Codes and whole numbers of a block of rows."""

    def __init__(self, rows: pa.Table, scale: int) -> None:
        n = len(rows)
        self.ids, self.labels = rows["id"].to_numpy(), np.array(rows["label"].to_pylist())
        self.bits = np.frombuffer(b"".join(rows["bits"].to_pylist()), np.uint64).reshape(n, CODES, -1)
        self.align = rows["align"].combine_chunks().flatten().to_numpy().reshape(n, CODES)
        self.coded, self.rest = rows["coded"].to_numpy(), rows["rest"].to_numpy()
        self.whole = integers(rows["vector"], rows["width"][0].as_py(), scale).astype(np.int64)


def estimates(a: CodedBlock, at: slice, b: CodedBlock) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products of some rows of ``a`` with all of ``b``, and how far off each may be.

    Two codes agree in a share of their bits, which gives their inner
    product. What the codes miss adds at most the product of the lengths
    involved (Cauchy-Schwarz), so the interval always holds the true score.
    """
    width = 64 * a.bits.shape[2]
    score = np.outer(a.align[at].sum(axis=1), b.align.sum(axis=1))
    for i in range(CODES):
        for j in range(CODES):
            apart = np.zeros(score.shape, np.uint16 if width < 1 << 16 else np.uint32)
            for word in range(a.bits.shape[2]):
                apart += np.bitwise_count(a.bits[at, i, word][:, None] ^ b.bits[:, j, word])
            score -= np.outer(a.align[at, i] * (2 / width), b.align[:, j]) * apart
    off = np.outer(a.rest[at], b.coded + b.rest) + np.outer(a.coded[at], b.rest)
    return score, off + 1e-9 * np.outer(a.coded[at] + a.rest[at], b.coded + b.rest)


def _exact(a: CodedBlock, b: CodedBlock, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    score = np.empty(len(first), np.int64)
    for at in range(0, len(first), _SCORES // 8):
        some = slice(at, at + _SCORES // 8)
        score[some] = np.einsum("ij,ij->i", a.whole[first[some]], b.whole[second[some]])
    return score


def _slices(anchors: int, rows: int) -> Iterator[slice]:
    step = max(_SCORES // rows, 1)
    return (slice(at, min(at + step, anchors)) for at in range(0, anchors, step))


def _positives(a: CodedBlock, b: CodedBlock, k: int) -> Iterator[pa.Table]:
    """The best rows of the anchor's own label within one block."""
    for at in _slices(len(a.ids), len(b.ids)):
        score, off = estimates(a, at, b)
        fits = (a.labels[at][:, None] == b.labels) & (a.ids[at][:, None] != b.ids)
        if len(b.ids) > k:
            bar = np.partition(np.where(fits, score - off, -np.inf), -k, axis=1)[:, -k]
            fits &= score + off >= bar[:, None]
        anchor, row = np.nonzero(fits)
        anchor += at.start
        exact = _exact(a, b, anchor, row)
        best = best_rows(anchor, b.ids[row], exact, k)
        yield pa.table({"anchor_id": a.ids[anchor[best]], "positive_id": b.ids[row[best]], "positive_score": exact[best]})


def _negatives(a: CodedBlock, positives: list[list[dict]], b: CodedBlock, k: int, share: int) -> Iterator[pa.Table]:
    """The best rows of other labels within reach of each positive, within one block."""
    most = max(map(len, positives))
    # A positive below zero has no negatives: its share would lie above it.
    high = np.array([[p["score"] for p in ps] + [-1] * (most - len(ps)) for ps in positives])
    ids = np.array([[p["id"] for p in ps] + [0] * (most - len(ps)) for ps in positives])
    low = np.where(high >= 0, -(-share * high // 100), np.iinfo(np.int64).max)
    for at in _slices(len(a.ids), len(b.ids)):
        score, off = estimates(a, at, b)
        fits = a.labels[at][:, None] != b.labels
        fits &= (score + off >= low[at].min(axis=1)[:, None]) & (score - off <= high[at].max(axis=1)[:, None])
        anchor, row = np.nonzero(fits)
        anchor += at.start
        exact = _exact(a, b, anchor, row)
        for n in range(most):
            (fit,) = np.nonzero((exact >= low[anchor, n]) & (exact <= high[anchor, n]))
            best = fit[best_rows(anchor[fit], b.ids[row[fit]], exact[fit], k)]
            yield pa.table(
                {
                    "anchor_id": a.ids[anchor[best]],
                    "positive_id": ids[anchor[best], n],
                    "negative_id": b.ids[row[best]],
                    "positive_score": high[anchor[best], n],
                    "negative_score": exact[best],
                }
            )


def _schema(names: list[str]) -> tuple[str, pa.Table]:
    return ", ".join(f"{n} long" for n in names), pa.table({n: pa.array([], pa.int64()) for n in names})


def hard_negatives(
    vectors: DataFrame,
    anchors: str,
    positives: int = 5,
    negatives: int = 5,
    share: int = 80,
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Rows of other labels that score nearly as high with an anchor as its own positives do.

    ``anchors`` is an SQL condition on ``id``. Components are multiplied by
    ``scale`` and rounded down, and the score of two rows is the inner product
    of these whole numbers, exact as long as it fits a long. The positives
    of an anchor are its best rows of the same label. For each, the best
    rows of other labels count that score at least ``share`` per cent of the
    positive's score and no more than that. Ties go to the smaller id.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. Rows with a NULL id, label or
    vector, or a NULL or non-finite component, take no part; vectors of
    different lengths never meet; of rows that share an id the one with the
    smallest label, then vector, counts. An empty table gives no rows.
    """
    labelled = vectors.where(F.col(label_col).isNotNull()).withColumn("label", F.col(label_col))
    rows = stored(_coded(usable(labelled, id_col, vector_col, "label"), scale))
    asking = rows.where(anchors)
    first = ["label", "vector"]

    pair_schema, no_pair = _schema(["anchor_id", "positive_id", "positive_score"])

    def find_positives(asked: pa.Table, found: pa.Table) -> pa.Table:
        if not len(asked) or not len(found):
            return no_pair
        a, b = (CodedBlock(one_per_id(t, first), scale) for t in (asked, found))
        return pa.concat_tables([no_pair, *_positives(a, b, positives)])

    scored = compare_blocks(asking, rows, find_positives, pair_schema)
    of_anchor = (
        ranked(scored, ["anchor_id"], "positive_id", "positive_score", positives)
        .groupBy(F.col("anchor_id").alias("id"))
        .agg(F.expr("collect_list(struct(positive_id as id, positive_score as score)) as positives"))
    )
    triple_schema, no_triple = _schema(["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    def find_negatives(asked: pa.Table, found: pa.Table) -> pa.Table:
        if not len(asked) or not len(found):
            return no_triple
        asked = one_per_id(asked, first)
        a, b = CodedBlock(asked, scale), CodedBlock(one_per_id(found, first), scale)
        return pa.concat_tables([no_triple, *_negatives(a, asked["positives"].to_pylist(), b, negatives, share)])

    with_positives = stored(asking.join(of_anchor, "id"))
    found = compare_blocks(with_positives, rows, find_negatives, triple_schema)
    return ranked(found, ["anchor_id", "positive_id"], "negative_id", "negative_score", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
