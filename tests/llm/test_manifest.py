from __future__ import annotations

import hashlib
import random
import zlib

import pytest
from pyspark.sql import functions as F

from cartwheel.llm import manifest
from cartwheel.llm.manifest import detect_changes, fold, proofs


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def grow(nodes):
    """Root of a tree, and each leaf's steps: nodes before it, nodes after it, and whether they were hashed."""
    steps = [[] for _ in nodes]
    inside = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 16, len(nodes))) for i in range(0, len(nodes), 16)]
        for run in runs:
            for j in run:
                for i in inside[j]:
                    steps[i].append(([nodes[k] for k in run if k < j], [nodes[k] for k in run if k > j]))
        nodes, inside = [digest(*(nodes[j] for j in run)) for run in runs], [[i for j in run for i in inside[j]] for run in runs]
    return nodes[0], steps


def brute_force(rows, change):
    """Rows are (doc_id, source, lang, n_chars, text)."""
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for s in sources]
    trees = [grow([leaf(r) for r in group]) for group in groups]
    root, tops = grow([subroot for subroot, _ in trees])
    found = []
    for group, (subroot, steps), top in zip(groups, trees, tops):
        for row, own in zip(group, steps):
            now = leaf((*row[:4], change(row)))
            for left, right in own + top:
                now = digest(*left, now, *right)
            siblings = digest(*(d for left, right in own + top for d in left + right))
            found.append((row[0], leaf(row), subroot, root, siblings, now, now == root))
    return sorted(found, key=str)


def sample_rows(sizes):
    rng = random.Random(3)
    ids = iter(rng.sample(range(100_000), sum(sizes.values())))
    rows = [
        (next(ids), source, rng.choice(["en", None]), rng.choice([None, 5]), rng.choice([None, "", "Ab", "é漢", "low"]) )
        for source, size in sizes.items()
        for _ in range(size)
    ]
    return rng.sample(rows, len(rows))


def lowered(row):
    return row[4] and (row[4].lower() if zlib.crc32(str(row[0]).encode()) % 5 == 0 else row[4])


SCHEMA = "doc_id long, source string, lang string, n_chars int, text string"


@pytest.mark.parametrize(
    "levels, sizes",
    [
        (3, {"a": 1}),
        (3, {None: 17, "": 16, "b": 1, "é": 257, "B": 2, "z": 300}),
        (1, {None: 17, "b": 1, "c": 16, "hot": 700}),
        (1, {f"s{i}": 1 + i % 3 for i in range(40)}),
        (2, {"one": 256, "two": 257, "three": 4100}),
    ],
)
def test_proofs_match_a_brute_force_version(spark, monkeypatch, set_conf, levels, sizes):
    # Large trees then reach over several partitions.
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr(manifest, "LEVELS", levels)
    rows = sample_rows(sizes)
    touched = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    changed = F.when(touched, F.lower("text")).otherwise(F.col("text"))
    docs = spark.createDataFrame(rows, SCHEMA).withColumns({"tree": F.lit("x"), "steps": F.lit(1)})
    found = detect_changes(docs, changed)
    assert sorted(map(tuple, found.collect()), key=str) == brute_force(rows, lowered)


def test_null_ids_and_repeated_rows(spark):
    rows = [(None, "a", None, None, "T")] * 2 + [(1, "a", "en", 1, "A")] * 20 + [(1, "a", "en", 1, "B"), (None, None, None, None, None)]
    found = detect_changes(spark.createDataFrame(rows, SCHEMA), F.lit("other")).collect()
    assert sorted(map(tuple, found), key=str) == brute_force(rows, lambda _: "other")
    assert not any(r.verified for r in found)


def test_steps_lead_from_each_leaf_to_the_root(spark):
    rows = proofs(spark.createDataFrame(sample_rows({"a": 40, "b": 3}), SCHEMA))
    assert rows.where(fold(F.col("steps"), F.col("leaf")) != F.col("root")).isEmpty()


def test_empty_table(spark):
    assert detect_changes(spark.createDataFrame([], SCHEMA), F.col("text")).count() == 0
