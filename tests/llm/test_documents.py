"""Document operators on small rows that the tests make up, odd rows among them."""

from __future__ import annotations

import os
import random
import re
import textwrap
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from threatlens.llm import (
    fingerprints, language, licenses, mixing, near_duplicates, packing, quality, token_counts, toxicity,
)
from threatlens.llm.documents import with_next_text
from threatlens.llm.pieces import pieces

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
COLUMNS = "doc_id long, text string, lang string, source string, words int, quality string"
STEMS = {"en": "the of and ing tion er th ea st on", "de": "der und ung ich sch ein ver keit ge lich"}


def prose(lang: str, n: int, seed: int) -> str:
    """Made-up words of a language's common syllables."""
    rng = random.Random(f"{lang}{seed}")
    stems = STEMS[lang].split()
    return " ".join("".join(rng.choices(stems, k=rng.choice((1, 2, 2, 3)))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, prose(lang, 120, k), lang, "s", 0, "q") for k in range(60) for lang in [("en", "de")[k % 2]]]
    rows += [
        (100, None, "en", None, None, None), (101, "", None, "s", 1, "q"), (102, "?! ... 42", "de", "s", 1, "q"),
        (103, rows[0][1], "en", "s", 1, "q"), (103, rows[0][1], "en", "s", 1, "q"), (None, rows[1][1], "de", "s", 1, "q"),
        (104, prose("en", 60000, 1), "en", "s", 1, "q"), (105, "one\x1ctwo <|endoftext|> Ünï x 日本 don't\n\n", None, "s", 1, "q"),
    ]
    return spark.createDataFrame(rows, COLUMNS).repartition(3).cache()


def test_each_operator_accepts_odd_rows_and_empty_tables(docs):
    labelled = docs.selectExpr("text", "lang as domain")
    runs = {
        "fingerprints": lambda d: fingerprints.fingerprint_edits(d),
        "language": lambda d: language.identify_languages(d),
        "quality": lambda d: quality.judge_quality(d),
        "tokens": lambda d: token_counts.count_tokens(d, VOCABULARY),
        "near": lambda d: near_duplicates.group_near_duplicates(d),
        "mixing": lambda d: mixing.mix_documents(d, labelled, {"en": 1, "de": 1}, VOCABULARY),
        "licences": lambda d: licenses.scan_licences(d),
        "packing": lambda d: packing.pack_documents(d, VOCABULARY),
    }
    n = docs.count()
    for name, run in runs.items():
        rows = run(docs).count()
        assert rows == {"licences": 0}.get(name, rows if name == "packing" else n), name
        assert run(docs.limit(0)).count() == 0, name


def test_next_text_follows_ascending_ids_and_wraps_around(docs):
    own = docs.filter("doc_id is not null").dropDuplicates(["doc_id"])
    texts = {r.doc_id: r.text or "" for r in own.collect()}
    order = sorted(texts)
    expected = {a: texts[b] for a, b in zip(order, [*order[1:], order[0]])}
    assert {r.doc_id: r.next_text for r in with_next_text(own).collect()} == expected


def test_fingerprints_agree_for_equal_texts_and_follow_edits(docs):
    rows = {r.doc_id: r for r in fingerprints.fingerprint_edits(docs).collect()}
    assert rows[0].fingerprint == rows[103].fingerprint != rows[1].fingerprint
    assert np.mean([rows[k].near_edited for k in range(60)]) > np.mean([rows[k].near_next for k in range(60)])


def test_languages_of_held_out_texts(docs):
    rows = language.identify_languages(docs).collect()
    assert all(r.lang_pred == ("en", "de")[r.doc_id % 2] for r in rows if r.doc_id is not None and r.doc_id < 60)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows if r.doc_id is not None)
    assert {r.lang_pred for r in rows if r.doc_id in (100, 101, 102)} == {"und"}


@pytest.mark.parametrize("label", ["'de'", "1"])
def test_copies_take_nothing_from_a_sample(spark, label):
    texts = [prose("de", 30, 0)] * 3000 + [prose("de", 30, k) for k in range(1, 40)]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").selectExpr("text", f"{label} as label")
    assert language.drawn_texts(rows, "label", 100).count() == 40
    assert len(language.labelled_trigrams(rows.selectExpr("text", "string(label) as label"), "label", 100)[1]) == 40


def counted(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {k + j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_quality_counts_match_a_plain_count(spark, docs):
    rng = random.Random(3)
    made = ["".join(rng.choices(["a ", "b ", "c", "\n", "\t", "# ", " ", " ", "é\x0b", "| "], k=rng.randint(0, 90))) for _ in range(200)]
    frame = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string").unionByName(docs.select("doc_id", "text"))
    texts = Counter((r.doc_id, *counted(r.text)) for r in frame.collect())
    got = quality.judge_quality(frame).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert Counter(tuple(r) for r in got.collect()) == texts
    assert {r.doc_id for r in quality.keep_good(docs).collect()} >= {k for k in range(60)}
    assert quality.keep_good(docs).columns == docs.columns


POLISH = (
    "Wczoraj rano poszliśmy z dziećmi nad rzekę, żeby zobaczyć, jak wysoko stoi woda po ostatnich deszczach. Na moście spotkaliśmy "
    "sąsiada, który łowił ryby już od świtu, lecz niczego jeszcze nie złapał. Opowiadał, że dawniej było tu dużo więcej szczupaków "
    "i że każdy chłopak ze wsi umiał wiosłować. Potem usiedliśmy pod starą wierzbą, zjedliśmy kanapki i wróciliśmy przez łąkę do domu."
)


def test_quality_keeps_good_texts_of_languages_without_stop_words(spark):
    no_stop_words = " ".join(f"keyword{k} offer{k}" for k in range(60))
    rows = spark.createDataFrame([(1, POLISH), (2, no_stop_words), (3, no_stop_words + " łódź")], "doc_id long, text string")
    assert {r.doc_id: r.kept for r in quality.judge_quality(rows).collect()} == {1: True, 2: False, 3: False}


def test_texts_in_unlearned_languages_are_rejected(spark, docs):
    russian = "Вчера утром мы пошли с детьми к реке посмотреть, как высоко стоит вода после дождей."
    rows = [(900, POLISH, "pl"), (905, russian, "ru")]
    model = language.fit_languages(docs)
    found = language.predict_languages(docs.select("doc_id", "text", "lang").unionByName(
        spark.createDataFrame(rows, "doc_id long, text string, lang string")), model).collect()
    no_language = {100, 101, 102, 105}
    assert {r.doc_id for r in found if r.rejected} == no_language | {900, 905}


def test_tokens_match_the_tokenizer(docs):
    tokenizer = Tokenizer.from_file(VOCABULARY)
    expected = {r.doc_id: len(tokenizer.encode(r.text or "", add_special_tokens=False).ids) for r in docs.collect()}
    assert {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, VOCABULARY).collect()} == expected
    for text in ("it's İ ΟΔΟΣ ｘ", "a<|startoftext|>b", "é ́", "x²½_9__", "﻿ a b \x85"):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert b"".join(pieces(VOCABULARY).of_text(text)) == np.array(ids, "<u4").tobytes()


def test_packing_fills_sequences_without_gaps(docs):
    rows = packing.pack_documents(docs, VOCABULARY, limit=256).collect()
    held: dict[int, list] = {}
    for r in rows:
        held.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in held.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    assert len(held) <= 1.05 * sum(r.length for r in rows) / 256 + 1


@pytest.mark.parametrize("seed", range(5))
def test_the_plan_is_best_fit_by_single_pieces(seed):
    rng = random.Random(seed)
    lengths = sorted((rng.randint(1, 50) for _ in range(400)), reverse=True)
    rooms: list[int] = []
    for n in lengths:
        fits = [k for k, room in enumerate(rooms) if room >= n]
        k = min(fits, key=lambda k: rooms[k]) if fits else len(rooms)
        rooms[k : k + 1] = [(rooms[k] if fits else 50) - n]
    slots = packing.plan_slots(dict(Counter(lengths)), 50)
    used = {s[3] + (rank - s[1]) // s[4] for s in slots for rank in range(s[1], s[2] + 1)}
    assert len(used) == len(rooms)


def test_near_duplicates_join_and_others_stay_apart(spark):
    base = [prose("en", 300, k).split() for k in range(30)]
    rows = [(k, " ".join(words)) for k, words in enumerate(base)]
    rows += [(100 + k, " ".join([*words[:150], "changed", *words[151:]])) for k, words in enumerate(base[:10])]
    rows += [(200 + k, " ".join(words[150:] + words[:150])) for k, words in enumerate(base[10:12])]  # moved halves
    rows += [(300 + k, " ".join(base[20][:k] + base[20][k + 1 :])) for k in range(40)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_duplicates.group_near_duplicates(frame).collect()}
    expected = {k: k for k, _ in rows} | {100 + k: k for k in range(10)} | {300 + k: 20 for k in range(40)}
    assert found == expected
    assert near_duplicates.keep_one_of_each(frame).count() == 32


def test_copies_that_only_the_original_ties_are_one_class(spark):
    words, rows = prose("en", 200, 1).split(), []
    for k in range(401):
        own = list(words)
        for at in random.Random(k).sample(range(5, 195, 6), 4 if k != 200 else 0):
            own[at] = f"edit{k}"
        rows.append((k, " ".join(own)))
    found = near_duplicates.group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.class_id for r in found} == {0}


def test_short_texts_meet_if_they_differ_by_a_word_at_an_end():
    for n in range(8, 60):
        for seed in range(20):
            words = np.random.default_rng(seed).integers(0, 1 << 62, n + 1).astype(np.uint64)
            whole = set(near_duplicates.sketches(words, 0.8).tolist())
            assert whole & set(near_duplicates.sketches(words[1:], 0.8).tolist()), n
            assert whole & set(near_duplicates.sketches(words[:-1], 0.8).tolist()), n


@pytest.mark.parametrize("n", range(5, 45))
def test_short_texts_meet_at_the_least_similarity(n):
    rng = np.random.default_rng(n)
    for _ in range(30):
        one = rng.integers(0, 1 << 62, n).astype(np.uint64)
        shared = rng.integers(-(-4 * n // 5), n + 1)
        added = rng.integers(0, min(int(shared / 0.8 + 1e-9) - n, near_duplicates.SHORT - shared) + 1)
        other = np.concatenate([rng.permutation(one)[:shared], rng.integers(0, 1 << 62, added).astype(np.uint64)])
        keys = [set(np.concatenate(near_duplicates.short_keys(x, 0.8)).tolist()) for x in (one, other)]
        assert keys[0] & keys[1]


def test_texts_stay_where_they_are_when_few_of_them_are_looked_up(spark, tmp_path):
    members = spark.range(200_000).selectExpr("id AS key", "id % 50 AS node", "xxhash64(id) AS root")
    members.write.parquet(str(tmp_path / "members"))
    spark.range(2_000).selectExpr("id AS node", "repeat(sha2(string(id), 256), 20) AS text").write.parquet(str(tmp_path / "texts"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    try:
        found = near_duplicates.texts_of(spark.read.parquet(str(tmp_path / "members")), spark.read.parquet(str(tmp_path / "texts")))
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert sorted(r.node for r in found.collect()) == list(range(50))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_one_row_of_each_class_stays(spark, docs):
    rows = near_duplicates.keep_one_of_each(docs)
    assert rows.columns == docs.columns
    assert sorted(r.doc_id for r in rows.collect()) == [*range(60), 100, 102, 104, 105]
    text = prose("en", 50, 1)
    repeated = [(7, text), (7, text), (7, text + "!"), (None, text), (None, "a b"), (None, "A b"), (None, None), (None, "")]
    left = near_duplicates.keep_one_of_each(spark.createDataFrame(repeated, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, (r.text or "").lower()[:3]) for r in left) == [(0, ""), (0, "a b"), (7, text[:3])]


def test_texts_count_whatever_their_ids(spark):
    one, other = prose("en", 80, 1), prose("en", 80, 2)
    rows = [(7, one), (7, other), (8, one + " more"), (None, prose("de", 80, 3)), (None, prose("de", 80, 3) + " more")]
    left = near_duplicates.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text[:80]) for r in left) == sorted([(0, rows[3][1][:80]), (7, one[:80]), (7, other[:80])])


def test_rates_bring_domains_to_their_targets(docs):
    rows = mixing.mix_documents(docs.filter("doc_id < 60"), docs.selectExpr("text", "lang as domain"), {"en": 3, "de": 1}, VOCABULARY).collect()
    tokens = Counter()
    for r in rows:
        tokens[r.domain] += r.rate * r.n_tokens
    assert abs(tokens["en"] / sum(tokens.values()) - 0.75) < 0.03
    assert min(r.rate for r in rows) >= 0


def test_mixed_documents_have_the_target_shares_of_real_tokens(spark):
    # Without spaces, a German text is one word of many tokens.
    rows = [(k, prose("en", 60, k), "en") for k in range(300)]
    rows += [(k, prose("de", 60, k).replace(" ", ""), "de") for k in range(300, 600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    mixed = mixing.repeat_to_rates(docs, docs.selectExpr("text", "lang as domain"), {"en": 3, "de": 1}, VOCABULARY)
    tokens = Counter()
    for r in token_counts.count_tokens(mixed, VOCABULARY).collect():
        tokens[r.doc_id < 300] += r.n_tokens
    assert abs(tokens[True] / sum(tokens.values()) - 0.75) < 0.03


def test_licence_statements_are_found_and_named(spark):
    rows = [(k, prose("en", 80, k) + "\n" + prose("de", 40, k)) for k in range(200)]
    rows += [(900, "Some words\nReleased under the MIT License.\nmore"), (901, "Licensed under the Apache License, Version 2.0.")]
    found = licenses.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.paragraph, r.start, r.family) for r in found} == {(900, 1, 11, "mit"), (901, 0, 0, "apache")}


def test_licences_without_a_template_are_not_named(spark):
    others = ["Eclipse Public License 2.0", "ISC license", "Boost Software License", "European Union Public Licence", "zlib license"]
    rows = [(k, prose("en", 80, k) + "\n" + prose("de", 40, k)) for k in range(200)]
    rows += [(900 + k, start + name) for k, (name, start) in enumerate(
        (name, start) for name in others for start in ("Licensed under the ", "This work is licensed under the ", "Released under the ", ""))]
    found = licenses.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.family for r in found} == {licenses.UNKNOWN} and len(found) >= 10


def test_wrapped_licence_statements_are_found_whole(spark):
    rows = [(k, prose("en", 80, k) + "\n" + prose("de", 40, k)) for k in range(200)]
    expected = set()
    for family, templates in licenses.TEMPLATES.items():
        for template in templates:
            for width in (30, 50):
                expected.add((len(rows), 1, 11, family))
                rows.append((len(rows), "\n".join(["Some words", *textwrap.wrap(template, width), "more"])))
    rows.append((len(rows), "Released under the MIT License.\nLicensed under the Apache License, Version 2.0."))
    expected |= {(len(rows) - 1, 0, 0, "mit"), (len(rows) - 1, 1, 32, "apache")}
    found = licenses.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.paragraph, r.start, r.family) for r in found) == sorted(expected)


def test_toxic_words_raise_the_score(spark):
    # The words that mark a text as toxic are made up for this test.
    rows = [(k, prose("en", 60, k) + (f" grumblix{k % 3} x " if k % 4 == 0 else " "), "en", int(k % 4 == 0)) for k in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    scored = toxicity.score_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic")).collect()
    held = [r for r in scored if r.held_out]
    assert sum(r.predicted == int(r.doc_id % 4 == 0) for r in held) >= 0.95 * len(held)


def test_every_labelled_text_is_learned_from_once(spark):
    rows = [(k, f"text {k % 7000}", int(k % 7000 < 10)) for k in range(9000)] + [(9000, None, 1), (9001, "unmarked", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = toxicity.labelled_texts(docs.drop("toxic"), docs.select("doc_id", "toxic")).collect()
    assert sorted((r.text, r.toxic) for r in found) == sorted((f"text {k}", int(k < 10)) for k in range(7000))


def test_shingles_in_common_are_counted_for_every_two_texts(monkeypatch):
    monkeypatch.setattr(near_duplicates, "COLUMNS_AT_ONCE", 7)
    rng = np.random.default_rng(4)
    shared = [np.unique(rng.integers(0, 60, n)).astype(np.uint32) for n in (0, 5, 30, 30, 50, 1)]
    wanted = [[len(set(a.tolist()) & set(b.tolist())) for b in shared] for a in shared]
    found = near_duplicates.common_shingles(shared)
    assert all(found[i, j] == wanted[i][j] for i in range(6) for j in range(6) if i != j)


def test_near_duplicates_in_a_family_of_unlike_texts_are_those_of_a_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "COMPARED_TEXTS", 16)
    rng = random.Random(8)
    passage = prose("en", 150, 1).split()
    texts = []
    for k in range(90):  # made-up edits of one passage: some stay near it, most do not, a few are near one another
        words = list(texts[rng.randrange(len(texts))] if k % 3 == 2 else passage)
        for _ in range(rng.choice((1, 3, 5, 7)) if k % 3 < 2 else 1):
            words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
        texts.append(words)
    own = [near_duplicates.labelled_shingles(next(iter(near_duplicates.hashed_texts([" ".join(t)])))[0]) for t in texts]
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if near_duplicates.alignment(own[i], own[j], 0.8) >= 0.8:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    frame = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_duplicates.group_near_duplicates(frame).collect()}
    assert len(set(root)) > 10 and [found[k] for k in range(len(texts))] == root


def test_mixing_without_domains_keeps_documents_and_unreachable_targets_are_an_error(docs):
    unlabelled = docs.selectExpr("text", "cast(null as string) as domain")
    rows = mixing.mix_documents(docs, unlabelled, {"en": 1}, VOCABULARY).collect()
    assert len(rows) == docs.count() and {(r.domain, r.rate) for r in rows} == {(None, 1.0)}
    assert mixing.mix_documents(docs.limit(0), unlabelled.limit(0), {"en": 1}, VOCABULARY).count() == 0
    scored = docs.selectExpr("100L as n_tokens", "array(0D, 1D) as posteriors")
    with pytest.raises(ValueError, match="cannot be met"):
        mixing.fit_rates(scored, ["en", "de"], {"en": 1, "de": 1})


def test_rates_are_those_of_least_squares_and_growth_is_bounded(docs):
    """A target of one part in a thousand asks for a corpus many times larger, which is cut to the stated growth."""
    labelled = docs.selectExpr("text", "lang as domain")
    known = docs.filter("doc_id < 60")
    for targets in ({"en": 999, "de": 1}, {"en": 1}):
        rows = mixing.mix_documents(known, labelled, targets, VOCABULARY).collect()
        before, after = sum(r.n_tokens for r in rows), sum(r.rate * r.n_tokens for r in rows)
        share = sum(r.rate * r.n_tokens for r in rows if r.domain == "en") / after
        assert after <= 4.01 * before and share > 0.95 and min(r.rate for r in rows) >= 0
