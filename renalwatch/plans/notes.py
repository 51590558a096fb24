"""What clinical notes say about kidney injury, beside what the labs show."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from renalwatch.config import DEFAULT, Params
from renalwatch.functions.columns import col, contains_any, in_list, words
from renalwatch.plans.surveillance import assigned

KEY = "encounter_key"
#: Names of acute kidney injury, as whole words.
INJURY_WORD = "aki"
INJURY_PHRASES = ("acute kidney injury", "acute renal failure", "acute renal injury")
#: A mention is ruled out by one of these among the six words before it, or by 'ruled out' soon after it.
DENIALS = ("no", "not", "without", "denies", "negative", "family", "mother", "father")
WORDS_BEFORE, WORDS_AFTER = 6, 3


def injury_mentions(notes: DataFrame) -> DataFrame:
    """Mentions of kidney injury per encounter: ``affirmed`` and ``ruled_out``.

    ``notes`` has ``encounter_key`` and ``note_text``. A mention and the words
    that rule it out stand in one sentence, which ends at ``. ! ? ;`` or a line
    break. Sentences without any of the names leave before their words are
    looked at.
    """
    # A mention ends with its first word or, for a phrase, two words later.
    ends = f"i + if(words[i - 1] = '{INJURY_WORD}', 0, 2)"
    denied = f"exists(slice(words, greatest(i - {WORDS_BEFORE}, 1), least(i - 1, {WORDS_BEFORE})), w -> {in_list('w', DENIALS)})"
    cleared = f"exists(sequence({ends} + 1, {ends} + {WORDS_AFTER}), j -> array_join(slice(words, j, 2), ' ') = 'ruled out')"
    phrase = "array_join(slice(words, i, 3), ' ')"
    named = f"words[i - 1] = '{INJURY_WORD}' OR {in_list(phrase, INJURY_PHRASES)}"
    return (
        notes.select(KEY, F.explode(F.split(F.lower("note_text"), r"[.!?;\n\r]")).alias("sentence"))
        .where(contains_any("sentence", (INJURY_WORD, "acute")))
        .select(KEY, col(f"{words('sentence')} AS words"))
        .where("size(words) > 0")
        .selectExpr(KEY, "words", f"explode(filter(sequence(1, size(words)), i -> {named})) AS i")
        .selectExpr(KEY, f"{denied} OR {cleared} AS out")
        .groupBy(KEY)
        .agg(F.count_if(~F.col("out")).alias("affirmed"), F.count_if("out").alias("ruled_out"))
    )


def aki_named_in_notes(note: DataFrame, note_text: DataFrame, aki: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Encounters whose notes name kidney injury or whose labs show one, with the mentions of each kind.

    Shows injuries that no note names, and notes of an injury the labs don't
    show. A text stored twice for a note counts once.
    """
    texts = note_text.where(contains_any("lower(note_text)", (INJURY_WORD, "acute"))).distinct()
    mentions = injury_mentions(assigned(note, p).select(KEY, "clinical_note_key").join(texts, "clinical_note_key"))
    return mentions.join(assigned(aki, p).selectExpr(KEY, "true AS hurt"), KEY, "full").selectExpr(
        KEY, "coalesce(affirmed, 0L) AS affirmed", "coalesce(ruled_out, 0L) AS ruled_out", "coalesce(hurt, false) AS injured"
    )
