from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from cartwheel.llm.importance_sampling import continued_crc, draw_like_target, find_cut, rank_like_target


def features(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    pairs = [f"{a} {b}" for a, b in zip(words, words[1:])]
    return len(words), [zlib.crc32(f.encode()) % 10_000 for f in words + pairs]


def brute_force(documents, target, percent):
    corpus = Counter(b for _, text in documents for b in features(text)[1])
    wanted = Counter(b for text in target for b in features(text)[1])
    all_corpus, all_wanted = sum(corpus.values()) + 10_000, sum(wanted.values()) + 10_000
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * all_corpus / ((corpus[b] + 1) * all_wanted))) for b in range(10_000)]
    rows = []
    for doc_id, text in documents:
        n_words, found = features(text)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((n_words, doc_id, len(found), weight, score))
    enough = sorted((row for row in rows if row[0] >= 20), key=lambda row: (-row[4], row[1]))
    rank = {row[1]: i + 1 for i, row in enumerate(enough[: len(enough) * percent // 100])}
    return sorted((*row[1:], rank.get(row[1])) for row in rows)


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(2)
    texts = [None, "", " .. ", "é", "A b", "x" * 70 + " " + "y" * 65, "word " * 19, "word " * 20, "Z" * 1_000_000 + " é9" * 30]
    common = [f"w{i}" for i in range(200)] + ["Über", "漢字", "x" * 80]
    texts += [" ".join(rng.choices(common, k=rng.randint(15, 60))) for _ in range(300)]
    documents = list(zip(rng.sample(range(10_000), len(texts)), texts))
    target = [None, "", *(" ".join(rng.choices(common[:50], k=40)) for _ in range(20))]
    return (
        documents,
        target,
        spark.createDataFrame([(i, t, i, "s") for i, t in documents], "doc_id long, text string, score long, rank string"),
        spark.createDataFrame([(t,) for t in target], "text string"),
    )


@pytest.mark.parametrize("percent", [25, 1, 100])
def test_draw_matches_a_brute_force_version(tables, percent):
    documents, target, docs, wanted = tables
    expected = brute_force(documents, target, percent)
    assert sorted(map(tuple, rank_like_target(docs, wanted, percent).collect())) == expected
    drawn = draw_like_target(docs, wanted, percent)
    assert drawn.dtypes == docs.dtypes
    assert sorted(r.doc_id for r in drawn.collect()) == [row[0] for row in expected if row[-1]]


def test_sample_resembles_the_target(spark):
    rng = random.Random(6)
    topics = [[f"{t}{i}" for i in range(100)] for t in "ab"]
    docs = spark.createDataFrame([(i, " ".join(rng.choices(topics[i % 2], k=40))) for i in range(400)], "doc_id long, text string")
    target = spark.createDataFrame([(" ".join(topics[0]),)] * 100, "text string")
    drawn = [r.doc_id % 2 for r in draw_like_target(docs, target).collect()]
    assert len(drawn) == 100 and sum(drawn) < 35


@pytest.mark.parametrize("width", [0.0, 0.01, 1.0])
def test_cut_among_ties_and_repeated_rows(spark, width):
    rng = random.Random(1)
    rows = [(rng.randint(0, 30), rng.randint(0, 3)) for _ in range(400)] + [(None, 2), (None, 3)]
    scores = spark.createDataFrame(rows, "doc_id long, score long")
    for percent in (1, 30, 75, 100):
        cut = find_cut(scores, percent, width)
        ordered = sorted(rows, key=lambda r: (-r[1], r[0] is not None, r[0] or 0))
        assert (cut.doc_id, cut.score) == ordered[len(rows) * percent // 100 - 1]
    assert find_cut(scores.limit(3), 25) is None


def test_repeated_rows_are_drawn_one_by_one(spark):
    text = "some words " * 12
    docs = spark.createDataFrame([(1, text)] * 8 + [(None, text)], "doc_id long, text string")
    assert sorted(r.rank for r in rank_like_target(docs, docs, 50).collect() if r.rank) == [1, 2, 3, 4]


def test_empty_tables(spark, tables):
    _, _, docs, wanted = tables
    assert rank_like_target(docs.limit(0), wanted).count() == 0 == draw_like_target(docs.limit(0), wanted).count()
    assert rank_like_target(docs, wanted.limit(0)).where("rank is not null").count() > 0


def test_checksums_go_on_from_earlier_ones():
    data = np.frombuffer(bytes(range(256)) * 2, np.uint8)
    starts, ends = np.array([0, 5, 100, 7]), np.array([1, 69, 400, 7])
    before = np.array([0, 1, 2, 3], np.uint32)
    expected = [zlib.crc32(data[a:b].tobytes(), int(c)) for a, b, c in zip(starts, ends, before)]
    assert continued_crc(before, data, starts, ends).tolist() == expected
