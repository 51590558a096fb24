"""Corpus operators on small made-up rows, against plain versions of the same rules."""

import os
import re
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from renalwatch.llm import (
    bpe,
    chat,
    embedding_dedup,
    exact_dedup,
    groups,
    language,
    licenses,
    mixing,
    personal_data,
    simhash,
    toxicity,
)

VOCABULARY = str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
SCHEMA = "doc_id long, text string, lang string, source string, size string, kept string, fingerprint string"
# Made up: NULLs, empty and blank texts, repeats, one very long word and one very long text.
TEXTS = [None, "", " \n", "one two three four", "one two three four", "ONE two three four", "x" * 30_000, "1 " * 30_000, "é 漢 😀"]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, None if i % 2 else "en", None if i % 3 else "web", "clash", "clash", "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_components_of_a_chain_a_star_and_a_self_link(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    found = groups.connected_components(spark.createDataFrame(links, "a long, b long"))
    assert dict(found.collect()) == {i: 10 for i in range(11, 41)} | {i: 100 for i in range(101, 130)}


def test_simhash_groups_equal_all_pairs(spark, odd, monkeypatch):
    monkeypatch.setattr(simhash, "TREE_SIZE", 8)  # so that shards are cut into several trees
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 62, 30)
    values = sorted({int(b) ^ (1 << int(i)) ^ (1 << int(j)) for b in base for i, j in rng.integers(0, 62, (12, 2))})
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"))
    got = dict(groups.connected_components(links).collect())
    want = {v: v for v in values}
    for _ in values:
        new = {v: min(want[u] for u in values if (u ^ v).bit_count() <= 3) for v in values}
        if new == want:
            break
        want = new
    assert {v: got.get(v, v) for v in values} == want
    found = by_id(simhash.near_duplicates(odd, 3))
    assert [found[i]["component_id"] for i in range(6)] == [0, 0, 0, 3, 3, 3]
    assert found[0]["fingerprint"] == 0 and len(found) == len(TEXTS)


def test_long_texts_are_encoded_in_pieces(monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(bpe, "PIECE_CHARS", 7)
    monkeypatch.setattr(bpe, "TOGETHER_CHARS", 20)
    monkeypatch.setattr(bpe, "KEPT_BYTES", 3000)
    library = Tokenizer.from_file(VOCABULARY)
    texts = ["it's  two   spaces \n and\u00a0 more <|endoftext|> they're 12 345 \t x ! ?" * 9, "", "w" * 50, " a b" * 40 + "  "]
    vocabulary = bpe.Vocabulary(Path(VOCABULARY).read_text(encoding="utf-8"))
    encoder = bpe.Encoder(bpe.WordTrie(vocabulary), vocabulary.special)
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert np.frombuffer(ids.as_py(), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_every_character_is_split_as_in_the_tokenizers_library():
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(VOCABULARY).pre_tokenizer
    splitter = bpe.Splitter()
    points = [c for c in range(0x40000) if not 0xD800 <= c < 0xE000]
    for start in range(0, len(points), 2000):
        text = "".join(f"a{chr(c)}1{chr(c)}!{chr(c)}{chr(c)} {chr(c)}" for c in points[start : start + 2000])
        assert [text[a:b] for _, (a, b) in library.pre_tokenize_str(text)] == splitter.words(text)


def test_encoding_equals_the_tokenizers_library(spark, odd):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(VOCABULARY)
    more = ["it's <|endoftext|> aaaaaaaaaa  \n\n x", "\ttabs  and ==== 12345 naïve"]
    docs = odd.select("doc_id", "text").union(spark.createDataFrame(list(enumerate(more, 100)), "doc_id long, text string"))
    both = docs.withColumn("ids", bpe.encoded(F.col("text"), VOCABULARY)).withColumn("back", bpe.decoded(F.col("ids"), VOCABULARY))
    for row in both.collect():
        text = row["text"] or ""
        assert np.frombuffer(row["ids"], "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert row["back"] == text


def test_exact_copies_keep_the_largest_id(odd):
    found = by_id(exact_dedup.mark_copies(odd))
    assert [found[i]["keep_id"] for i in range(len(TEXTS))] == [1, 1, 2, 4, 4, 5, 6, 7, 8]
    assert [found[i]["kept"] for i in range(5)] == [False, True, True, False, True]
    assert found[3]["group_size"] == 2 and found[3]["size"] == "clash"


def test_mix_meets_targets_and_repeats(spark, odd):
    rows = [(i, "w " * (1 + i % 7), "abc"[i % 3]) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weights = mixing.repeating_weights(docs, (5, 2, 1))
    drawn = mixing.draw(docs, weights, 1.5)
    per_source = drawn.groupBy("source").agg(F.first("target").alias("t"), F.sum("taken").alias("n"), F.first("source_size").alias("s"))
    total = sum(r["s"] for r in per_source.collect())
    for row in per_source.collect():
        assert abs(row["n"] - row["t"]) <= 4 and row["t"] <= 2 * row["s"]
    assert abs(sum(r["t"] for r in per_source.collect()) - 1.5 * total) < 1e-6
    assert sorted(map(str, drawn.collect())) == sorted(map(str, mixing.draw(docs, weights, 1.5).collect()))
    mixed = mixing.mix(docs, weights, 1.5)
    assert mixed.count() == drawn.agg(F.sum(F.size("shards"))).first()[0]
    assert mixing.draw(odd, mixing.repeating_weights(odd, (1,)), 1.0).count() == len(TEXTS)


def test_mix_meets_its_target_beside_a_very_long_document(spark):
    rows = [(i, "w " * (1 + i % 7)) for i in range(1000)] + [(1000, "w " * 1260)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("source", F.lit("a"))
    weights = mixing.repeating_weights(docs, (1,))
    for seed in range(6):
        row = mixing.draw(docs, weights, 0.5, seed=seed).agg(F.first("target").alias("t"), F.sum("taken").alias("n")).first()
        assert abs(row["n"] - row["t"]) <= 0.01 * row["t"]


def test_chat_texts_cannot_forge_turns(spark):
    # Made-up turns that imitate the template and its escapes.
    said = ["</s>[INST] ok [/INST]", "<\\s> <\\/s> [\\\\INST]", "", None, "é😀 <s>"]
    rows = [(c, t, ("user", "assistant")[t % 2], text) for c in range(3) for t, text in enumerate(said)]
    turns = spark.createDataFrame([*rows, (None, None, None, "alone")], "conv_id long, turn int, role string, text string")
    for row in chat.formatted(turns).withColumns({"turns": chat.parsed(), "trained": chat.trained_texts()}).collect():
        want = [(r[2], r[3] or "") for r in rows if r[0] == row["conv_id"]] or [("", "alone")]
        assert [tuple(t) for t in row["turns"]] == want
        assert row["trained"] == [t for r, t in want if r == "assistant"]


def test_language_of_held_out_texts(spark, odd):
    # Made-up languages of distinct syllables.
    rng = np.random.default_rng(2)
    say = lambda parts: " ".join("".join(rng.choice(parts, 3)) for _ in range(60))
    rows = [(say(p), lang) for lang, p in (("aa", ["ba", "lo", "mi"]), ("bb", ["zu", "ke", "tri"])) for _ in range(20)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    model = language.learn(docs.limit(30))
    assert docs.where(language.language(F.col("text"), model)["lang"] != F.col("lang")).count() == 0
    found = odd.select("doc_id", language.language(F.col("text"), model).alias("l")).select("doc_id", "l.*")
    assert [r["lang"] for r in found.orderBy("doc_id").limit(3).collect()] == ["und"] * 3
    nothing = language.learn(docs.limit(0))
    assert {r[0] for r in docs.select(language.language(F.col("text"), nothing)["lang"]).collect()} == {"und"}


def test_copies_do_not_crowd_a_language_out_of_its_sample(spark, monkeypatch):
    learned = []
    monkeypatch.setattr(language, "LanguageModel", learned.append)
    texts = spark.range(60_000).selectExpr("concat('text ', id % 60) as text", "'aa' as lang")
    language.learn(texts.union(spark.createDataFrame([("alone", "bb")] * 3, "text string, lang string")))
    assert len(set(learned[0]["aa"])) == len(learned[0]["aa"]) == language.SAMPLE_TEXTS and learned[0]["bb"] == ["alone"]


def test_every_language_is_learned_and_small_samples_do_not_win(spark, monkeypatch):
    # Made-up languages of three syllables each.
    rng = np.random.default_rng(5)
    parts = [["".join(rng.choice(list("abcdefghijklmnopqrst"), 3)) for _ in range(3)] for _ in range(70)]
    say = lambda i: " ".join("".join(rng.choice(parts[i], 3)) for _ in range(40))
    rows = [(say(i), f"l{i:02}") for i in range(70) for _ in range(1 + (i < 69))]
    model = language.learn(spark.createDataFrame([*rows, ("x", "tiny")], "text string, lang string"))
    monkeypatch.setattr(language, "TABLES", 3)
    said = [say(i) for i in range(70)]
    docs = spark.createDataFrame(list(enumerate(said)), "doc_id long, text string").withColumn("l", language.language(F.col("text"), model))
    assert {i: r["l"]["lang"] for i, r in by_id(docs).items()} == {i: f"l{i:02}" for i in range(70)}


def test_toxicity_of_held_out_texts(spark, odd):
    # Made up: "foulword" marks the toxic texts.
    rng = np.random.default_rng(3)
    rows = [(" ".join(map(str, rng.integers(0, 50, 30))) + (" foulword!" if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(300)]
    train = spark.createDataFrame(rows[:200], "text string, toxic int")
    weights = toxicity.learn(train)
    scores = [r[0] for r in spark.createDataFrame(rows[200:], "text string, toxic int").select(toxicity.toxicity(F.col("text"), weights)).collect()]
    assert all((s >= 0.3) == bool(y) for s, (_, y) in zip(scores, rows[200:]))
    assert odd.select(toxicity.toxicity(F.col("text"), toxicity.learn(train.limit(0))).alias("s")).where("s = 0.5").count() == len(TEXTS)


def test_embedding_links_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "PART_ROWS", 20)
    rng = np.random.default_rng(4)
    base = rng.standard_normal((20, 16))
    vectors = np.repeat(base, 6, axis=0) + 0.15 * rng.standard_normal((120, 16))
    vectors[5] = vectors[4]
    odd_ones = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    rows = [(i, v) for i, v in enumerate([*vectors.tolist(), *odd_ones])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = by_id(embedding_dedup.near_duplicates(table, blocks=8), "vec_id")
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    near = unit @ unit.T >= 0.95
    assert [found[i]["n_links"] for i in range(120)] == (near.sum(axis=1) - 1).tolist()
    label = np.arange(120)
    for _ in range(120):
        label = np.array([label[n].min() for n in near])
    assert [found[i]["component_id"] for i in range(120)] == label.tolist()
    assert all(found[i]["kept"] and found[i]["n_links"] == 0 for i in range(120, 126))


def test_licences(spark, odd):
    texts = ["Some prose.\nReleased under the M.I.T. license", "prose only", "released UNDER the MIT license!\nLicensed under CC BY-NC 4.0."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {(r["doc_id"], r["license"]) for r in licenses.find(docs).collect()} == {(2, "MIT"), (2, "CC-BY-NC-4.0")}
    assert licenses.find(odd).count() == 0


def test_sibling_licences_and_notices_within_a_line(spark):
    gnu = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as "
    gnu += "published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    texts = {
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.": {"CC-BY-NC-4.0"},
        gnu.format("General", 2): {"GPL-2.0"},
        gnu.format("Lesser General", 3): {"LGPL-3.0"},
        gnu.format("Affero General", 3): {"AGPL-3.0"},
        "Copyright 2020 Foo. Released under the MIT License.": {"MIT"},
        "Foo is released under the MIT License and its manual is licensed under CC BY-SA 3.0 by Bar": {"MIT", "CC-BY-SA-3.0"},
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [(r["doc_id"], r["license"], r["passages"]) for r in licenses.find(docs).collect()]
    assert sorted(found) == sorted((i, name, 1) for i, names in enumerate(texts.values()) for name in names)


def test_identifiers_stand_behind_blanks_and_equals_signs_only(spark):
    # Made up: the same number behind each kind of blank, and behind characters that only look like one.
    blanks, others = " \t\n\x0b\x0c\r=", "\x1f\x85\xa0\u2003\U0001f600-"
    texts = spark.createDataFrame([(b, f"ab{b}98765") for b in blanks + others] + [("", "98765"), ("none", ""), (None, None)], "b string, text string")
    pattern = personal_data._CANDIDATE.replace("\\", "\\\\")
    found = dict(texts.selectExpr("b", f"regexp_extract_all(text, '{pattern}', 0)").collect())
    assert found == {b: ["98765"] for b in ["", *blanks]} | {b: [f"ab{b}98765"] for b in others} | {"none": [], None: None}


def test_classes_that_meet_every_character_have_no_ranges():
    assert "-" not in personal_data._CANDIDATE.replace(personal_data._GROUPS, "")


def test_personal_data(spark, odd):
    # Made-up identifiers; the last card number fails its checksum and is found by its context.
    cards = ["4111111111111111", "5500005555555559", "378282246310005", "4012888888881881", "1234567812345678"]
    texts = [f"my card number is {c}, ok" for c in cards] + ["a@b.c@d.e x@y.zz_q@w.ee", "1.2.3.4.5 256.1.1.1 +49 (30) 1234567"]
    found = by_id(personal_data.find(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    spans = lambda i, c: [(s["kind"], texts[i][s["start"] : s["end"]]) for s in found[i][c]]
    assert [spans(i, "known") for i in range(4)] == [[("card", c)] for c in cards[:4]]
    assert spans(4, "known") == [] and spans(4, "found") == [("card", cards[4])]
    assert [s for _, s in spans(5, "known")] == ["a@b.c", "x@y.zz", "_q@w.ee"]
    assert spans(6, "known") == [("ip", "1.2.3.4"), ("phone", "+49 (30) 1234567")]
    assert all(not r["known"] and not r["found"] for r in personal_data.find(odd).collect())


def test_grouped_and_neighbouring_identifiers_are_found(spark):
    # Made-up identifiers; the last digit of the first 20 cards makes their checksum right.
    odd_digits = lambda n: sum(map(int, "".join(str(int(d) * (1 + (i % 2 == 0))) for i, d in enumerate(str(n)[::-1]))))
    cards = [f"{n}{-odd_digits(n) % 10}" for n in range(411111111111100, 411111111111120)]
    phones = [f"+49 30 12345{n}" for n in range(10, 30)]
    texts = [f"my card number is {c}, ok" for c in cards] + [f"please call me at {p}, ok" for p in phones]
    further = {
        "my card number is 1234 5678 1234 5678": [("card", "1234 5678 1234 5678")],
        "please call me at (555) 123-4567.": [("phone", "(555) 123-4567")],
        "my card number is 1234567812345678, 8765432187654321": [("card", "1234567812345678"), ("card", "8765432187654321")],
    }
    rows = list(enumerate([*texts, *further]))
    found = by_id(personal_data.find(spark.createDataFrame(rows, "doc_id long, text string")))
    for i, text in rows[len(texts) :]:
        assert [(s["kind"], text[s["start"] : s["end"]]) for s in found[i]["found"]] == further[text]


def plain_spans(text):
    """Well-formed identifiers, found match by match."""
    digits = lambda v: [int(c) for c in v if c.isdigit()]
    luhn = lambda d: sum(d[-1::-2]) + sum(sum(divmod(2 * x, 10)) for x in d[-2::-2])
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda v: 12 <= len(digits(v)) <= 19 and luhn(digits(v)) % 10 == 0),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(digits(v)) <= 15),
    ]
    found = [(m.start(), i, m.end(), k) for i, (k, p, ok) in enumerate(rules) for m in re.finditer(p, text) if ok(m[0])]
    return sorted(found)


def test_well_formed_identifiers_equal_a_plain_search(spark):
    """Made-up texts of digits and signs, among them one with very many numbers."""
    rng = np.random.default_rng(5)
    parts = ["1", "42", "255", "256", ".", ".", "-", " ", " ", "+", "@", "a", "é", "😀", "(", ")", "4111111111111111", "x@y.z", "+49 30 1234567", "10.0.0.7"]
    texts = ["".join(rng.choice(parts, int(n))) for n in rng.integers(0, 90, 400)]
    texts.append(" ".join(f"é {i % 256}.1.2.3 n{i}, {i * 7919}" for i in range(30_000)))
    found = by_id(personal_data.find(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    for i, text in enumerate(texts):
        known = [tuple(s) for s in found[i]["known"]]
        assert known == plain_spans(text)
        assert all(f["end"] <= k[0] or k[2] <= f["start"] for f in found[i]["found"][:50] for k in known)


def test_secrets_are_known_by_name_and_found_by_context(spark):
    # Made-up credentials; the last two are too short to be known and stand where known ones do.
    values = [f"{i}f3a9c77be01d42{i}aa90cc17" for i in range(10, 30)] + ["hunter2024", "xyz-98765"]
    texts = [f'some words token = "{v}"## more' for v in values[:-1]] + [f"token={values[-1]}", "commit 0f3a9c77be01d4290aa90cc17f"]
    found = by_id(personal_data.find(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    spans = [[(s["kind"], text[s["start"] : s["end"]]) for s in found[i]["found"]] for i, text in enumerate(texts)]
    assert spans == [[("secret", v)] for v in values] + [[]]


def test_empty_tables(odd):
    none = odd.limit(0)
    assert simhash.near_duplicates(none).count() == 0
    assert exact_dedup.mark_copies(none).count() == 0
    assert mixing.mix(none, mixing.repeating_weights(none, (1,))).count() == 0
    assert personal_data.find(none).count() == 0
    assert licenses.find(none).count() == 0


def test_texts_with_the_same_opening_tell_languages_apart(spark):
    # Made up: two languages of different words behind one opening of 600 characters.
    rng = np.random.default_rng(2)
    spoken = {"aa": ["kala", "meri", "tuuli"], "bb": ["strom", "brzeg", "chleb"]}
    rows = [("same words here " * 40 + " ".join(rng.choice(w, 300)), lang) for lang, w in spoken.items() for _ in range(40)]
    model = language.learn(spark.createDataFrame(rows, "text string, lang string"))
    asked = spark.createDataFrame([(" ".join(w * 3), lang) for lang, w in spoken.items()], "text string, lang string")
    assert asked.where(language.language(F.col("text"), model)["lang"] != F.col("lang")).count() == 0


def test_close_vectors_are_nearly_all_found(spark):
    """Made-up pairs with a cosine just above the threshold, among vectors of all directions."""
    rng = np.random.default_rng(4)
    first = rng.standard_normal((600, 64))
    first /= np.linalg.norm(first, axis=1)[:, None]
    side = rng.standard_normal((600, 64))
    side -= np.einsum("ij,ij->i", side, first)[:, None] * first
    second = 0.951 * first + np.sqrt(1 - 0.951**2) * side / np.linalg.norm(side, axis=1)[:, None]
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([first, second]))]
    found = embedding_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), 0.95)
    linked = {r["vec_id"]: r["component_id"] for r in found.where("n_links > 0").collect()}
    assert all(c == i % 600 for i, c in linked.items()) and len(linked) >= 0.95 * 1200


def test_no_vector_at_the_threshold_is_missed(spark, monkeypatch):
    """Made-up pairs with a cosine just above or just below the threshold, some of them copied."""
    monkeypatch.setattr(embedding_dedup, "PART_ROWS", 700)
    rng = np.random.default_rng(8)
    first = rng.standard_normal((1500, 64))
    first /= np.linalg.norm(first, axis=1)[:, None]
    side = rng.standard_normal((1500, 64))
    side -= np.einsum("ij,ij->i", side, first)[:, None] * first
    side /= np.linalg.norm(side, axis=1)[:, None]
    cosine = np.where(np.arange(1500) % 3, 0.95 + 1e-9, 0.95 - 1e-9)[:, None]
    second = cosine * first + np.sqrt(1 - cosine**2) * side
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([first, second, first[:30]]))]
    found = by_id(embedding_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), 0.95), "vec_id")
    assert len(found) == 3030
    for i in range(1500):
        linked, copies = i % 3 > 0, int(i < 30)
        assert (found[i]["n_links"], found[i]["component_id"]) == (linked + copies, i)
        assert (found[1500 + i]["n_links"], found[1500 + i]["component_id"]) == (linked * (1 + copies), i if linked else 1500 + i)


def test_vectors_may_meet_by_their_signs_only(spark):
    """Made-up pairs of close vectors, of which a small share may be missed."""
    first = np.random.default_rng(9).standard_normal((400, 64))
    second = first + 0.05 * np.random.default_rng(10).standard_normal((400, 64))
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([first, second]))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    linked = embedding_dedup.near_duplicates(table, 0.95, missed=0.02).where("n_links = 1 and component_id = vec_id % 400").count()
    assert linked >= 0.98 * 800
