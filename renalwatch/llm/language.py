"""Language identification by cross-parsing entropy over suffix automata."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The bounded sample that a model learns from: texts of each language, and characters of each text.
SAMPLE_TEXTS, SAMPLE_CHARS = 50, 500
#: A task keeps the tables of so many languages (up to 13 MB each) and builds those of further ones when it needs them.
TABLES = 32
#: Symbols: 0 is anything but a letter, then the commonest letters; rarer letters share the last few.
COMMON, SHARED = 50, 12
_SYMBOLS = COMMON + SHARED + 2
_PAD = _SYMBOLS - 1
#: Texts are parsed in pieces of so many symbols side by side; a cut adds at most one phrase for each language.
PIECE = 512


class SuffixAutomaton:
    """All substrings of a sequence of symbols: a walk from state 0 exists exactly for these."""

    def __init__(self, symbols: list[int]) -> None:
        self.next: list[dict[int, int]] = [{}]
        self._link, self._length = [-1], [0]
        last = 0
        for symbol in symbols:
            last = self._extend(last, symbol)

    def _extend(self, last: int, symbol: int) -> int:
        new = self._state({}, self._length[last] + 1, 0)
        state = last
        while state >= 0 and symbol not in self.next[state]:
            self.next[state][symbol] = new
            state = self._link[state]
        if state >= 0:
            target = self.next[state][symbol]
            if self._length[target] != self._length[state] + 1:
                copy = self._state(dict(self.next[target]), self._length[state] + 1, self._link[target])
                self._link[target] = copy
                while state >= 0 and self.next[state].get(symbol) == target:
                    self.next[state][symbol] = copy
                    state = self._link[state]
                target = copy
            self._link[new] = target
        return new

    def _state(self, following: dict[int, int], length: int, link: int) -> int:
        self.next.append(following)
        self._length.append(length)
        self._link.append(link)
        return len(self.next) - 1


class CrossParser:
    """Counts the phrases of texts: each the longest match in one language's sample."""

    def __init__(self, symbols: list[int]) -> None:
        automaton = SuffixAutomaton(symbols)
        self.states = len(automaton.next)
        # A phrase names a place in the sample or, where nothing matches, a symbol; so tiny samples don't come cheap.
        self.weight = np.log2(len(symbols) + _SYMBOLS)
        edges = [(s, c, t) for s, following in enumerate(automaton.next) for c, t in following.items()]
        self.edges = np.array(edges, dtype=np.int32).reshape(-1, 3)

    def table(self) -> np.ndarray:
        """For state and symbol: twice the next row's offset, plus one if a new phrase begins."""
        start = np.zeros(_SYMBOLS, dtype=np.int64)
        from_start = self.edges[self.edges[:, 0] == 0]
        start[from_start[:, 1]] = from_start[:, 2]
        table = np.tile(start * _SYMBOLS * 2 + 1, (self.states, 1))
        table[self.edges[:, 0], self.edges[:, 1]] = self.edges[:, 2].astype(np.int64) * _SYMBOLS * 2
        table[0] |= 1
        table[:, _PAD] = np.arange(self.states) * _SYMBOLS * 2
        return table.astype(np.int32).ravel()


class LanguageModel:
    """One cross-parser per language, learned from ``samples`` (language to texts)."""

    def __init__(self, samples: dict[str, list[str]]) -> None:
        letters = Counter(c for texts in samples.values() for t in texts for c in t.lower() if c.isalpha())
        place = {c: i for i, (c, _) in enumerate(sorted(letters.items(), key=lambda x: (-x[1], x[0]))[:COMMON], 1)}
        self.symbol_of = np.zeros(0x110000, dtype=np.uint8)
        for code in range(0x110000):
            if (c := chr(code)).isalpha():
                self.symbol_of[code] = place.get(c.lower(), COMMON + 1 + code % SHARED)
        self.languages = sorted(samples)
        self.parsers = [
            CrossParser([s for t in samples[lang] for s in (*self.symbols(t).tolist(), 0)]) for lang in self.languages
        ]

    def symbols(self, text: str) -> np.ndarray:
        """Letters as symbols in lower case, each run of other characters as one 0."""
        found = self.symbol_of[np.frombuffer(text.encode("utf-32-le", "replace"), dtype="<u4")]
        keep = found != 0
        keep[1:] |= found[:-1] != 0
        return found[keep]

    def classify(self, texts: list[str], tables: list[np.ndarray]) -> tuple[list[str], list[float]]:
        codes = [self.symbols(t) for t in texts]
        pieces = np.array([-(-len(c) // PIECE) for c in codes])
        owner = np.repeat(np.arange(len(texts)), pieces)
        lanes = np.full((len(owner), PIECE), _PAD, dtype=np.uint8)
        flat, row = lanes.reshape(-1), 0
        for code, n in zip(codes, pieces.tolist()):
            flat[row * PIECE : row * PIECE + len(code)] = code
            row += n
        steps = np.ascontiguousarray(lanes.T)
        bits = np.empty((len(self.languages), len(texts)))
        for i, parser in enumerate(self.parsers):
            table = tables[i] if i < len(tables) else parser.table()
            state, phrases = np.zeros(len(owner), dtype=np.int32), np.zeros(len(owner), dtype=np.int32)
            for symbols in steps:
                found = table.take(state + symbols)
                phrases += found & 1
                state = found >> 1
            bits[i] = np.bincount(owner, phrases, len(texts)) * parser.weight
        best = bits.argmin(axis=0) if self.languages else np.zeros(len(texts), dtype=int)
        order = np.sort(bits, axis=0)
        languages, scores = [], []
        for i, code in enumerate(codes):
            if not self.languages or not code.any():
                languages.append("und")
                scores.append(0.0)
            else:
                languages.append(self.languages[best[i]])
                scores.append(float(1 - order[0, i] / order[1, i]) if len(order) > 1 else 1.0)
        return languages, scores


def learn(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from a bounded sample of rows with text and language.

    Takes ``SAMPLE_TEXTS`` different passages of texts of every language, chosen
    by their hash. A passage begins anywhere in its text, at a place that
    follows from the text's hash, so texts with the same opening differ. Copies
    count once, so a language that is mostly copies is learned from all it has.
    """
    place = f"cast(pmod(xxhash64(`{text_col}`), greatest(length(`{text_col}`) - {SAMPLE_CHARS}, 0) + 1) as int) + 1"
    rows = labelled.select(F.expr(f"substring(`{text_col}`, {place}, {SAMPLE_CHARS})").alias("text"), F.col(lang_col).alias("lang")).where(
        "text is not null and lang is not null"
    )
    rows = rows.withColumn("at", F.xxhash64("text"))
    counts = rows.select("lang", "at").distinct().groupBy("lang").agg(F.count("*").alias("texts"))
    # A hash threshold leaves a few hundred texts of each language, so that ranking them is cheap at any size.
    spread = 1 << 30
    below = counts.select("lang", F.expr(f"least({spread}, {spread * 8 * SAMPLE_TEXTS} div texts)").alias("below"))
    few = rows.join(F.broadcast(below), "lang").where(F.pmod("at", F.lit(spread)) < F.col("below")).select("lang", "at", "text").distinct()
    ranked = few.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("at", "text")))
    samples: dict[str, list[str]] = {}
    for row in ranked.where(F.col("place") <= SAMPLE_TEXTS).orderBy("lang", "place").collect():
        samples.setdefault(row["lang"], []).append(row["text"])
    return LanguageModel(samples)


def language(text: Column, model: LanguageModel) -> Column:
    """``struct<lang, score>``: the language whose sample parses the whole text into the fewest phrases.

    Phrase counts are weighted by the logarithm of the sample's length and symbols.
    ``score`` is the share of phrases saved against the next best language,
    from 0 to 1. Texts that are NULL or without letters get ``und`` and 0.
    """
    kept = TABLES

    @F.arrow_udf("lang string, score double")
    def of_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tables = [p.table() for p in model.parsers[:kept]]
        for texts in batches:
            languages, scores = [], []
            for start in range(0, len(texts), 512):
                found = model.classify([t or "" for t in texts.slice(start, 512).to_pylist()], tables)
                languages += found[0]
                scores += found[1]
            columns = [pa.array(languages, pa.string()), pa.array(scores, pa.float64())]
            yield pa.StructArray.from_arrays(columns, ["lang", "score"])

    return of_batches(text)
