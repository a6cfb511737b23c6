"""Every column of the text reports against plain Python readings, on tables made up
for the tests. Keys and passwords in them are invented."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rxledger.llm import queries, repeats, sharding

HEX = "0123456789abcdef" * 2


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def words_of(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefghij", k=4)) for _ in range(n)]


@pytest.fixture(scope="module")
def made_up(spark, tmp_path_factory) -> tuple[str, dict[int, str | None], list[tuple]]:
    rng = random.Random(11)
    passage, base = words_of(rng, 40), words_of(rng, 120)
    items = [("i-long", " ".join(words_of(rng, 15))), ("i-short", "Kurz und gut"), ("i-none", None), ("i-empty", "-")]
    texts: list[str | None] = [None, "", " \t", "é ü", f'password = "hunter-22x" token:{HEX} AKIA{"A1" * 8}', f"API_KEY: abc12 secret=abcdef\n{HEX}"]
    texts += [" ".join(words_of(rng, rng.randint(20, 200))) for _ in range(30)]
    texts += [" ".join(words_of(rng, 30) + passage + words_of(rng, 5)) for _ in range(3)]
    # a chain of near copies: each is close to the next, the first and last are not
    for i in range(0, 40, 10):
        texts.append(" ".join(base[i:]) + " " + " ".join(f"end{k}" for k in range(i)))
    texts += [texts[-1], "x " + (items[0][1] or "").upper() + " y", "kurz, und gut! " + " ".join(words_of(rng, 70))]
    docs = dict(enumerate(texts, 100))
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, ["en", "de", None][i % 3], f"s{i % 2}") for i, t in docs.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in docs if i % 5], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    angles = [0, 0.3, 0.6, 0.9, 2, 2, 4]  # neighbours up to 0.3 apart have a cosine over 0.95
    vectors = [(i, [float(np.cos(a)), float(np.sin(a)), 0.0]) for i, a in enumerate(angles)] + [(90, None), (91, [0.0, 0.0, 0.0])]
    spark.createDataFrame(vectors, "vec_id long, embedding array<double>").write.parquet(f"{folder}/embeddings.parquet")
    return folder, docs, items


def rows_by_id(df, key: str = "doc_id") -> dict:
    return {r[key]: tuple(r)[1:] for r in df.collect()}


def test_held_out_rows(spark, made_up):
    folder, docs, _ = made_up
    quality, language = rows_by_id(queries.quality_scores(spark, folder)), rows_by_id(queries.document_languages(spark, folder))
    assert set(quality) == set(language) == set(docs)
    for i, text in docs.items():
        check = zlib.crc32(str(i).encode())
        held, score, predicted = quality[i]
        assert held == (check % 5 == 0) and 0 <= score <= 1 and predicted == int(score >= 0.3)
        held, lang, score = language[i]
        assert held == (check % 4 == 2) and 0 <= score <= 1
        assert lang in (("en", "de") if re.search(r"[^\W\d_]", text or "") else ("und",))


def test_token_counts(spark, made_up):
    folder, docs, _ = made_up
    for i, (n_bytes, n_tokens, over) in rows_by_id(queries.token_counts(spark, folder)).items():
        assert n_bytes == len((docs[i] or "").encode()) and over == (n_tokens > 1024)


def test_repeated_passages(spark, made_up):
    folder, docs, _ = made_up
    split = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in docs.items()}
    times = Counter(tuple(w[k : k + 35]) for w in split.values() for k in range(len(w) - 34))
    found = rows_by_id(queries.repeated_passages(spark, folder))
    for i, words in split.items():
        gone = {k + j for k in range(len(words) - 34) if times[tuple(words[k : k + 35])] > 1 for j in range(35)}
        assert found[i] == (len(words), len(gone), sha256(" ".join(w for k, w in enumerate(words) if k not in gone)))


def linked(ids: list[int], close) -> dict[int, tuple[int, int, bool]]:
    """(links, component, kept) by following every link."""
    links = {a: [b for b in ids if a != b and close(a, b)] for a in ids}
    found = {}
    for a in ids:
        seen, todo = {a}, [a]
        while todo:
            new = set(links[todo.pop()]) - seen
            seen |= new
            todo += new
        found[a] = (len(links[a]), min(seen), min(seen) == a)
    return found


def test_chains_of_near_vectors(spark, made_up):
    folder, _, _ = made_up
    angles = dict(enumerate([0, 0.3, 0.6, 0.9, 2, 2, 4]))
    expected = linked([*angles, 90, 91], lambda a, b: a in angles and b in angles and np.cos(angles[a] - angles[b]) >= 0.95)
    assert rows_by_id(queries.vector_duplicates(spark, folder), "vec_id") == expected
    assert expected[3] == (1, 0, False)


def test_chains_of_near_texts(spark, made_up):
    folder, docs, _ = made_up

    def grams(text):
        words = (text or "").split()
        return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    sets = {i: grams(t) for i, t in docs.items()}
    expected = linked(list(docs), lambda a, b: bool(sets[a] and sets[b]) and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]))
    found = {i: (n, c, kept) for i, (c, n, kept) in rows_by_id(queries.text_duplicates(spark, folder)).items()}
    assert found == expected
    assert max(n for n, _, _ in expected.values()) < sum(c == 139 for _, c, _ in expected.values()) - 1


def test_secret_spans(spark, made_up):
    folder, docs, _ = made_up
    kinds = {"assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", "access": "(AKIA[A-Z0-9]+)", "hex": "([0-9a-f]+)"}
    least = {"assign": 6, "access": 20, "hex": 24}
    for i, (*counts, digest, spans) in rows_by_id(queries.secret_spans(spark, folder)).items():
        base = [(m.start(), n, f"{kind}:{m.start()}:{m.end()}", kind) for n, (kind, p) in enumerate(kinds.items()) for m in re.finditer(p, docs[i] or "") if len(m[1]) >= least[kind]]
        assert counts == [sum(b[3] == kind for b in base) for kind in kinds]
        assert digest == sha256(",".join(b[2] for b in sorted(base)))
        assert {b[2] for b in base} <= set(spans.split(","))


def test_benchmark_overlap(spark, made_up):
    folder, docs, items = made_up

    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    wanted = {item: {tuple(w[k : k + 13]) for k in range(max(1, len(w) - 12))} for item, text in items if (w := split(text))}
    found = rows_by_id(queries.benchmark_overlap(spark, folder))
    for i, text in docs.items():
        words, hit, occurring = split(text), set(), []
        for item, windows in wanted.items():
            places = {k + j for w in windows for k in range(len(words) - len(w) + 1) if tuple(words[k : k + len(w)]) == w for j in range(len(w))}
            hit |= places
            occurring += [item] * bool(places)
        dirty = bool(hit) and 20 * len(hit) >= len(words)
        assert found[i] == (len(words), len(hit), len(occurring), sha256(",".join(sorted(occurring))), dirty)
    assert sum(f[-1] for f in found.values()) == 1 and sum(f[1] > 0 for f in found.values()) == 2


def test_equal_texts_share_a_shard(spark, scratch):
    """Pairs of equal texts, up to a twentieth of a shard, and one text too frequent."""
    rng = random.Random(6)
    texts = [" ".join(words_of(rng, rng.randint(1, 150))) for _ in range(400)]
    rows = list(enumerate([*texts, *texts, *["too frequent"] * 12_000, None, None]))
    spark.createDataFrame(rows, "doc_id long, text string").repartition(4).write.parquet(f"{scratch}/documents.parquet")
    found = rows_by_id(queries.document_shards(spark, scratch))
    sizes, shards = Counter(), {}
    for i, text in rows:
        size, check, law, shard, _, grown = found[i]
        assert (size, check, law, grown) == (len(text or "") + 1, zlib.crc32((text or "").encode()), "bytes", None)
        sizes[shard] += size
        shards.setdefault(text, set()).add(shard)
    assert len(sizes) == 8 and max(sizes.values()) - min(sizes.values()) <= 2 * max(map(len, texts)) + 2
    assert all(len(s) == 1 for text, s in shards.items() if text != "too frequent")
    assert sorted((f[3], f[4]) for f in found.values()) == [(s, k) for s in range(8) for k in range(sum(f[3] == s for f in found.values()))]


def test_many_splitters_are_found_at_once(spark):
    """32,000 tasks' worth of keys, a third of all rows on one key."""
    rows = spark.range(300_000).select(F.when(F.col("id") % 3 == 0, 1 << 40).otherwise(F.xxhash64("id").bitwiseAND(F.lit(2**63 - 1))).alias("key"), F.lit(10).alias("size"))
    keys = sharding.find_splitters(rows, 32_000, 4_000)
    assert len(keys) == 31_999 and keys == sorted(keys)
    below = np.searchsorted(np.sort([r.key for r in rows.collect()]), keys[3_999::4_000])
    wanted = 300_000 / 8 * np.arange(1, 8)
    assert (np.abs(below - wanted)[2:] <= 40).all() and set(below[:2]) <= {0, 100_000}


def test_settled_repeats_go_to_most_buckets(spark):
    """A passage twice in each task's texts is settled there; its answers then spread."""
    passage = " ".join(words_of(random.Random(2), 60))
    texts = spark.range(0, 400, 1, 200).select(F.col("id").alias("node"), F.lit(passage).alias("text"))
    entries = texts.mapInArrow(repeats.Ask(35, 50, False), repeats.ENTRIES)
    assert entries.where("seen is null").select("bucket").distinct().count() > 40
