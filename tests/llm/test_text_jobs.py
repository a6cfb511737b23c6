"""Text jobs on small tables made up for the tests, against plain Python readings.

Texts, ids, secrets and vectors here are invented. The table ``odd_texts`` holds
nulls, empty and repeated rows, a very long text and columns whose names clash with
those that the jobs use inside."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rxledger.llm import contamination, language, mixing, near_duplicates, quality, queries, repeats, secrets, sharding, tokens, vectors
from rxledger.llm.words import split_words

SCHEMA = "doc_id long, text string, source string, _node string, _key int, _plan int"


def made_up_words(seed: int, n: int, letters: str = "abcdefg") -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(2, 5))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    shared = " ".join(made_up_words(1, 60))
    found: list[str | None] = [None, "", " \n ", "one", "a  b \n c", "x   y", "<|endoftext|> and  <|endoftext|>"]
    found += [" ".join(made_up_words(s, 80)) for s in range(10, 30)]
    found += [" ".join(made_up_words(s, 30)) + " " + shared + "\n" + " ".join(made_up_words(s + 100, 30)) for s in range(40, 44)]
    base = made_up_words(5, 200)
    found += [" ".join(base), " ".join(base), " ".join([*base[:-1], "changed"]), " ".join(made_up_words(6, 12_000))]
    return found


@pytest.fixture(scope="module")
def odd_texts(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 2}", "n", 1, None) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[12], rows[12], (None, texts[12], None, None, None, None)], SCHEMA).repartition(3)


def test_token_counts_equal_the_library(spark, odd_texts, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    with open(path, encoding="utf-8") as f:
        tokenizer = tokens.load_tokenizer(f.read())
    for row in tokens.with_token_counts(odd_texts, "text", path).collect():
        assert row.n_tokens == len(tokenizer.encode(row.text or "", add_special_tokens=False).ids), row.text


def test_repeated_passages_are_removed_everywhere(odd_texts):
    rows = repeats.without_repeats(odd_texts, "text", "n", "gone", "kept").collect()
    words = [re.findall(r"[^\x20\x09-\x0D]+", r.text or "") for r in rows]
    times = Counter(tuple(w[i : i + 35]) for w in words for i in range(len(w) - 34))
    for row, own in zip(rows, words, strict=True):
        gone = {i + k for i in range(len(own) - 34) if times[tuple(own[i : i + 35])] > 1 for k in range(35)}
        assert (row.n, row.gone, row.kept) == (len(own), len(gone), " ".join(w for i, w in enumerate(own) if i not in gone))
    assert any(r.gone for r in rows) and not all(r.gone for r in rows)


def test_near_duplicates_equal_brute_force(odd_texts):
    rows = odd_texts.select("doc_id", "text").collect()

    def ngrams(text):
        words = (text or "").split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [ngrams(r.text) for r in rows]
    expected = Counter()
    for i, row in enumerate(rows):
        linked = sum(bool(a := sets[i]) and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets) if j != i)
        expected[row.doc_id, linked] += 1
    found = near_duplicates.near_duplicates(odd_texts, "doc_id", "text").collect()
    assert Counter((r.id, r.n_links) for r in found) == expected
    kept = near_duplicates.one_of_each(odd_texts, "doc_id", "text")
    assert kept.columns == odd_texts.columns
    left = [ngrams(r.text) for r in kept.collect()]
    assert not any(a and len(a & b) >= 0.8 * len(a | b) for i, a in enumerate(left) for b in left[:i])
    assert len(left) == odd_texts.count() - 5


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    rows = rng.normal(size=(120, 16))
    rows[40:80] = rows[:40] + rng.normal(size=(40, 16)) * 0.05
    rows[80:90] = rows[0]
    data = [(i, [float(x) for x in v]) for i, v in enumerate(rows)]
    data += [(200, None), (201, [0.0] * 16), (202, [None] * 16), (203, [float("nan")] * 16), (204, [1.0, 2.0]), (205, [])]
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    expected = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    found = {r.id: r for r in vectors.near_vectors(spark.createDataFrame(data, "id long, v array<double>"), "id", "v").collect()}
    assert [found[i].n_links for i in range(120)] == expected.tolist()
    assert all((found[i].n_links, found[i].component) == (0, i) for i in range(200, 206))


def test_benchmark_words_equal_brute_force(spark, odd_texts):
    items = [(1, " ".join(made_up_words(1, 20)).upper()), (2, "one"), (3, None), (4, "--"), (1, " ".join(made_up_words(1, 20)))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    for slice_bytes in (1 << 20, 100):
        for row in contamination.with_benchmark_hits(odd_texts, "text", benchmark, "item_id", "text", "found", slice_bytes=slice_bytes).collect():
            own, hit, ids = words(row.text), set(), set()
            for item, text in items:
                pattern = words(text)
                size = min(13, len(pattern))
                for s in range(len(pattern) - size + 1 if pattern else 0):
                    for at in range(len(own) - size + 1):
                        if own[at : at + size] == pattern[s : s + size]:
                            hit |= set(range(at, at + size))
                            ids.add(str(item))
            assert (row.found.n_words, row.found.n_hit, row.found["items"]) == (len(own), len(hit), sorted(ids))


def test_secrets(spark):
    """All secrets below are made up."""
    plain = " ".join(made_up_words(8, 4000, "etaoinshr"))
    rng = random.Random(3)
    keys = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=30)) for _ in range(80)]
    rows = [(0, plain), (1, "é Password = 'abc123' AKIA" + "Z9" * 8), (2, "password=short"), (3, None), (4, "see " + keys[0] + " there")]
    rows += [(10 + i, f"{plain[i : i + 50]} token: {k}") for i, k in enumerate(keys[1:])]
    found = {r.id: [(s.start, s.end, s.kind) for s in r.secrets] for r in secrets.with_secrets(spark.createDataFrame(rows, "id long, text string"), "text").collect()}
    assert found[1] == [(2, 20, "assign"), (22, 42, "access")]
    assert found[0] == found[2] == found[3] == []
    assert found[4] == [(4, 34, "random")]


def test_secrets_in_other_alphabets_than_the_known_ones(spark):
    """All keys below are made up; those that the fixed patterns match are hexadecimal."""
    rng = random.Random(5)
    plain = " ".join("".join(rng.choice("bcdfghklmnprstvw") + rng.choice("aeiou") for _ in range(rng.randint(1, 4))) for _ in range(4000))
    known = [(100 + i, f"{plain[i : i + 50]} token: {rng.randbytes(20).hex()}") for i in range(80)]
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    base62, base64 = ["".join(rng.choices(letters, k=32)) for _ in range(20)], ["".join(rng.choices(letters + "+/", k=38)) + "==" for _ in range(20)]
    name = "AWS_SECRET_ACCESS_KEY="
    rows = [(0, plain), *known, *((i + 1, f"{name}{k} end") for i, k in enumerate(base62 + base64))]
    found = {r.id: [(s.start, s.end, s.kind) for s in r.secrets] for r in secrets.with_secrets(spark.createDataFrame(rows, "id long, text string"), "text").collect()}
    assert found[0] == []
    for i, key in enumerate(base62 + base64):
        assert found[i + 1] == [(len(name), len(name) + len(key), "random")]


def test_shards_are_even_and_gapless(odd_texts):
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    rows = sharding.with_shards(odd_texts, 3, size, F.xxhash64("text"), F.col("doc_id"), "shard", "slot", part_bytes=5000).collect()
    assert len(rows) == odd_texts.count()
    sizes = Counter()
    for shard in {r.shard for r in rows}:
        own = [r for r in rows if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own)))
        sizes[shard] = sum(len((r.text or "").encode()) + 1 for r in own)
    assert max(sizes.values()) - sum(sizes.values()) / 3 <= max(len((r.text or "").encode()) for r in rows)


def test_mix_uses_every_row_and_repeats_small_sources(spark):
    docs = spark.createDataFrame([(i, "big" if i % 5 else None) for i in range(1000)], "id long, source string")
    rows = mixing.mixed(docs, "source", F.lit(10), F.col("id"), "epoch", "block", "rank", block_tokens=1000).collect()
    times = Counter(r.id for r in rows)
    assert set(times) == set(range(1000)) and max(times.values()) == 2
    share = Counter((r.block, r.source) for r in rows)
    assert all(abs(share[b, None] - 400 / 12) <= 2 for b in range(12))


def test_shards_keep_the_order_of_the_mix(spark):
    docs = spark.createDataFrame([(i, f"made up {i}", "big" if i % 5 else "small") for i in range(1000)], "doc_id long, text string, source string")
    mix = corpus_pipeline.mixed_sources(spark, docs, "").checkpoint()
    dealt = corpus_pipeline.shards(spark, mix, "")
    assert dealt.columns == [*docs.columns, "shard", "slot"]
    ids = [r.doc_id for r in sorted(dealt.collect(), key=lambda r: (r.shard, r.slot))]
    assert ids == [r.doc_id for r in sorted(mix.collect(), key=lambda r: r[-2:])]
    assert len(ids) > 1100 and sum(a == b for a, b in zip(ids, ids[1:])) < 5


def test_quality_on_held_out_rows(spark):
    good = [(" ".join(made_up_words(s, 60)), 1) for s in range(300)]
    bad = [(" ".join(w.upper() + "!!" for w in made_up_words(s, 60)), 0) for s in range(300, 400)]
    labelled = spark.createDataFrame(good[50:] + bad[20:], "text string, label int")
    model = quality.fit(labelled, labelled)
    held = spark.createDataFrame([*good[:50], *bad[:20], (None, None), ("", None)], "text string, label int")
    rows = quality.with_quality(held, "text", model, "score").collect()
    assert all(0 <= r.score <= 1 for r in rows)
    assert all((r.score >= 0.5) == (r.label == 1) for r in rows if r.label is not None)


def test_word_vectors_add_up_the_words_around(spark):
    texts = ["aa Bb cc aa", "cc", "", None, "dd aa aa Bb! cc dd ee", *["ff gg"] * 30]
    found = quality.fit_vectors(spark.createDataFrame([(t,) for t in texts], "text string").repartition(3))

    def hashes(word):
        words = split_words(pa.array([word]))
        return int(words.hashes()[0]), int(quality.shapes(words)[0])

    around = defaultdict(lambda: np.zeros(quality.DIMENSIONS))
    for words in [(t or "").split() for t in texts]:
        for i, word in enumerate(words):
            for near in words[max(0, i - quality.NEIGHBOURS) : i] + words[i + 1 : i + 1 + quality.NEIGHBOURS]:
                around[hashes(word)[0]] += quality.index_vectors(np.array([hashes(near)[0]], np.uint64))[0]
    places = {int(h): k for k, h in enumerate(found.vocabulary)}
    assert set(places) == {h for t in texts for w in (t or "").split() for h in hashes(w)}
    for h, k in places.items():
        own = quality.index_vectors(np.array([h], np.uint64))[0] / np.sqrt(quality.MARKS)
        want = own + around[h] / max(np.linalg.norm(around[h]), 1e-9)
        assert np.allclose(found.vectors[k], want, atol=1e-5)


def test_language_on_held_out_rows(spark):
    def text(lang, seed):
        return " ".join(made_up_words(seed, 40, "abcde" if lang == "aa" else "defgh"))

    known = spark.createDataFrame([(text(lang, s), lang) for s in range(60) for lang in ("aa", "bb")] + [(None, "aa"), ("x", None)], "text string, lang string")
    model = language.fit(known, "text", "lang")
    rows = [(text(lang, s), lang) for s in range(100, 120) for lang in ("aa", "bb")] + [(None, "und"), ("12 — 3", "und"), ("", "und")]
    for row in language.with_language(spark.createDataFrame(rows, "text string, lang string"), "text", model, "found", "score").collect():
        assert row.found == row.lang and 0 <= row.score <= 1


def test_rare_languages_stay_in_the_sample(spark):
    rows = [(i, " ".join(made_up_words(i % 50, 20, "abcde")), "aa") for i in range(4000)]
    rows += [(5000 + i, " ".join(made_up_words(i, 20, "vwxyz")), "bb") for i in range(4)]
    rows += [(6000 + i, "the same text", "cc") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(docs, "text", "lang", 200, row="doc_id")
    assert model.langs == ["aa", "bb", "cc"]
    times = Counter(r.lang for r in language.sample_by_language(docs, F.col("doc_id"), 200).collect())
    assert times["bb"] == 4 and all(60 < times[lang] < 140 for lang in ("aa", "cc"))


def test_empty_tables(spark, odd_texts):
    none = odd_texts.limit(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert tokens.with_token_counts(none, "text", path).count() == 0
    assert repeats.without_repeats(none, "text", "n", "gone", "kept").count() == 0
    assert near_duplicates.near_duplicates(none, "doc_id", "text").count() == 0
    assert vectors.near_vectors(spark.createDataFrame([], "id long, v array<float>"), "id", "v").count() == 0
    assert contamination.with_benchmark_hits(none, "text", benchmark, "item_id", "text", "found").count() == 0
    assert secrets.with_secrets(none, "text").count() == 0
    assert sharding.with_shards(none, 3, F.lit(1), F.col("text"), F.col("doc_id"), "shard", "slot").count() == 0
    assert mixing.mixed(none, "source", F.lit(1), F.col("doc_id"), "epoch", "block", "rank").count() == 0
    assert quality.with_quality(odd_texts, "text", quality.fit(spark.createDataFrame([], "text string, label int"), none)).count() == odd_texts.count()
    model = language.fit(none.withColumn("lang", F.lit("aa")), "text", "lang")
    assert {r.found for r in language.with_language(odd_texts, "text", model, "found", "score").collect()} == {"und"}
