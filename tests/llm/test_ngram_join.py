from __future__ import annotations

import random
import re

from cartwheel.llm.ngram_join import _whole_sets, drop_near_duplicates, near_duplicate_groups


def brute_force(rows, size=3, percent=90):
    sets = []
    for _, text in rows:
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        sets.append({tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set())
    group = list(range(len(rows)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                group[root(i)] = root(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[root(i)] = min(least.get(root(i), doc_id), doc_id)
    return sorted((doc_id, len(sets[i]), least[root(i)]) for i, (doc_id, _) in enumerate(rows))


def test_groups_match_all_pairs(spark):
    rng = random.Random(8)
    texts: list[str | None] = [None, "", " \n", "a", "A", "a b", "b a", "a b c", "A\tB\nC", "é É", "é É", "a a a a a a"]
    passage = [f"p{i}" for i in range(25)]
    for size in (8, 30, 60, 120, 400):
        for _ in range(4):
            base = [f"w{rng.randint(0, 3000)}" for _ in range(size)] + passage * rng.randint(0, 1)
            for _ in range(10):
                copy = list(base)
                for _ in range(rng.randint(0, max(1, size // 20))):
                    copy[rng.randrange(len(copy))] = f"x{rng.randint(0, 5)}"
                texts.append(" ".join(copy[rng.randint(0, 2) :]))
    ids = rng.sample(range(10_000), len(texts))
    rows = list(zip(ids, texts))
    rows += rows[20:24]
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    expected = brute_force(rows)
    assert sorted(map(tuple, found)) == expected
    assert len({r[2] for r in expected}) < len(expected) - 40
    looser = brute_force(rows, 5, 80)
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), size=5, percent=80).collect()
    assert sorted(map(tuple, found)) == looser != expected


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(80))
    rows = [(5, text, "a"), (3, text + " end", "b"), (3, text + " end", "b"), (9, "other words here", "c")]
    rows += [(1, None, "d"), (2, "", "e"), (2, "", "e"), (9, "same id and new text", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, set_id string")
    kept = sorted((tuple(r) for r in drop_near_duplicates(docs).collect()), key=str)
    assert kept == sorted([rows[1], *rows[3:]], key=str)
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_no_task_cuts_a_text_into_shingles_twice(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (2, "a b c d"), (3, "x y z")], "doc_id long, text string")
    wanted = spark.createDataFrame([(1, 5, 2)], "doc_id long, set_id long, n_shingles long")
    python_steps = lambda rows: rows._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython")
    assert python_steps(_whole_sets(docs, wanted, 1 << 10, 3)) == 1
    # Texts are read once to pass them on and once to choose one of each group.
    chosen = drop_near_duplicates(docs)
    assert python_steps(chosen) == 2
    assert sorted(r.doc_id for r in chosen.collect()) == [1, 3]
