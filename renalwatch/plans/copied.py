"""Passages that clinical notes repeat from earlier notes of the same patient."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from renalwatch.config import DEFAULT, Params
from renalwatch.functions.columns import col, words
from renalwatch.plans.surveillance import assigned

#: Fewest words of a passage.
PASSAGE = 20
#: Notes that a task compares: of many patients, or of one who has more.
NOTES_PER_TASK = 2000


def copied_passages(hashes: list[np.ndarray], order: np.ndarray, side: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """Passages of each text that an earlier one holds too: (text, first word, end, longest passage, its source).

    ``hashes`` has, for each text, a hash of every ``PASSAGE`` words in a row.
    Texts of a smaller ``order`` are earlier; if ``side`` has two values, only
    texts of different sides are compared. Hashes that follow each other in
    both texts make up one longer passage; the longest of a text and its source
    (of equal ones the latest) stand in each of its rows.
    """
    sizes = np.array([len(h) for h in hashes])
    text = np.repeat(np.arange(len(hashes)), sizes)
    place = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    whole = np.concatenate(hashes)
    by_hash = np.argsort(whole, kind="stable")
    in_order = whole[by_hash]
    two_sides = side.min() != side.max()
    out = []
    for own, mine in enumerate(hashes):
        low, high = np.searchsorted(in_order, mine), np.searchsorted(in_order, mine, side="right")
        (shared,) = np.nonzero(high - low > 1)
        if not len(shared):
            continue
        low, found = low[shared], (high - low)[shared]
        at = np.repeat(shared, found)
        same = by_hash[np.repeat(low - np.cumsum(found) + found, found) + np.arange(found.sum())]
        fits = order[text[same]] < order[own]
        if two_sides:
            fits &= side[text[same]] != side[own]
        at, same = at[fits], same[fits]
        if not len(at):
            continue
        source, shift = text[same], place[same] - at
        sort = np.lexsort((at, shift, source))
        at, source, shift = at[sort], source[sort], shift[sort]
        begins = np.r_[True, (np.diff(at) != 1) | (np.diff(shift) != 0) | (np.diff(source) != 0)]
        (starts,) = np.nonzero(begins)
        length = np.diff(np.r_[starts, len(at)]) + PASSAGE - 1
        longest = np.lexsort((order[source[starts]], length))[-1]
        covered = np.unique(at)
        cuts = np.nonzero(np.diff(covered) > 1)[0]
        for first, last in zip(covered[np.r_[0, cuts + 1]], covered[np.r_[cuts, len(covered) - 1]]):
            out.append((own, int(first), int(last) + PASSAGE, int(length[longest]), int(source[starts[longest]])))
    return out


def _compare(group: pa.Table) -> pa.Table:
    rows = group.select(["note_date", "clinical_note_key", "text_id", "part"]).to_pylist()
    hashes = [np.array(h, np.int64) for h in group["hashes"].to_pylist()]
    stands = [(r["note_date"], r["clinical_note_key"]) for r in rows]
    rank = {s: i for i, s in enumerate(sorted(set(stands)))}
    found = copied_passages(hashes, np.array([rank[s] for s in stands]), np.array([r["part"] for r in rows]))
    columns = {
        "clinical_note_key": [rows[t]["clinical_note_key"] for t, *_ in found],
        "text_id": [rows[t]["text_id"] for t, *_ in found],
        "first_word": [f[1] for f in found],
        "end_word": [f[2] for f in found],
        "longest_words": [f[3] for f in found],
        "source_date": [rows[f[4]]["note_date"] for f in found],
        "source_note_key": [rows[f[4]]["clinical_note_key"] for f in found],
    }
    return pa.table({n: pa.array(v, pa.date32() if n == "source_date" else pa.int64()) for n, v in columns.items()})


def _dealt(notes: DataFrame) -> DataFrame:
    """Notes dealt to tasks in which every two notes of a patient meet.

    Patients share tasks. One with very many notes has them cut into parts,
    and each two parts meet in a task of their own.
    """
    tasks = notes.count() // NOTES_PER_TASK + 1
    many = notes.groupBy("patient").count().where(f"count > {NOTES_PER_TASK}").selectExpr(
        "patient", f"CAST(ceil(count * 2 / {NOTES_PER_TASK}) AS INT) AS parts"
    )
    return (
        notes.join(many, "patient", "left")
        .withColumn("parts", col("coalesce(parts, 1)"))
        .withColumn("task", col(f"pmod(patient, {tasks})"))
        .withColumn("part", col("CAST(pmod(xxhash64(clinical_note_key), parts) AS INT)"))
        .withColumn("other", col("explode(sequence(0, parts - 1))"))
        .withColumns({"left_part": F.least("part", "other"), "right_part": F.greatest("part", "other")})
    )


def copied_forward_notes(
    note: DataFrame, note_text: DataFrame, date_dim: DataFrame, encounter: DataFrame, p: Params = DEFAULT
) -> DataFrame:
    """Notes that repeat passages of the same patient's earlier notes, with the main source and the share copied.

    A passage is ``PASSAGE`` or more words in a row that an earlier note has in
    a row too; case, punctuation and line breaks don't matter. The source is
    the earlier note with the longest passage, of equal ones the latest. A stay
    without a known patient is compared with itself only. Texts travel as
    hashes of their word sequences, and only passages leave a task.
    """
    dated = (
        assigned(note, p)
        .join(date_dim.select(F.col("date_key").alias("last_edited_date_key"), F.col("date_value").alias("note_date")), "last_edited_date_key")
        .join(encounter.select("encounter_key", "patient_key"), "encounter_key", "left")
        .selectExpr("clinical_note_key", "note_date", "xxhash64(patient_key IS NULL, coalesce(patient_key, encounter_key)) AS patient")
    )
    texts = note_text.where("note_text IS NOT NULL").distinct().selectExpr(
        "clinical_note_key", "xxhash64(note_text) AS text_id", f"{words('lower(note_text)')} AS words"
    )
    hashes = f"transform(sequence(1, size(words) - {PASSAGE - 1}), i -> xxhash64(patient, slice(words, i, {PASSAGE})))"
    found = (
        _dealt(dated)
        .join(texts.where(f"size(words) >= {PASSAGE}"), "clinical_note_key")
        .selectExpr("task", "left_part", "right_part", "part", "clinical_note_key", "note_date", "text_id", f"{hashes} AS hashes")
        .groupBy("task", "left_part", "right_part")
        .applyInArrow(
            _compare,
            "clinical_note_key long, text_id long, first_word long, end_word long, longest_words long, source_date date, source_note_key long",
        )
    )
    # Tasks may find overlapping passages of one text; each word counts once.
    before = Window.partitionBy("clinical_note_key", "text_id").orderBy("first_word", "end_word").rowsBetween(Window.unboundedPreceding, -1)
    copied = (
        found.withColumn("done", F.coalesce(F.max("end_word").over(before), F.lit(0)))
        .groupBy("clinical_note_key")
        .agg(
            col("sum(greatest(end_word - greatest(first_word, done), 0)) AS copied"),
            col("max(struct(longest_words, source_date, source_note_key)) AS main"),
        )
    )
    lengths = texts.groupBy("clinical_note_key").agg(col("sum(size(words)) AS all_words"))
    return copied.join(lengths, "clinical_note_key").selectExpr(
        "clinical_note_key", "main.source_note_key", "main.longest_words", "copied / all_words AS copied_share"
    )
