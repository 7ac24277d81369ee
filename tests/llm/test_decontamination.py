from __future__ import annotations

import random
import re

from cartwheel.llm.decontamination import WORD, ItemAutomaton, find_contamination, normal_words, remove_contamination


def words_of(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(WORD, lowered)


def brute_force(text, items, size=10):
    words = words_of(text)
    hit, found = set(), set()
    for item, item_text in items:
        other = words_of(item_text)
        n = min(size, len(other))
        windows = {tuple(other[i : i + n]) for i in range(len(other) - n + 1)} if n else set()
        for i in range(len(words) - n + 1 if n else 0):
            if tuple(words[i : i + n]) in windows:
                hit.update(range(i, i + n))
                found.add(item)
    return len(words), len(hit), sorted(found)


def test_hits_match_a_brute_force_search(spark):
    rng = random.Random(5)
    items = [("7", None), ("8", " .. "), ("9", "B a"), ("10", "a é a")]
    items += [(str(100 + i), " ".join(rng.choice("ab") for _ in range(rng.randint(3, 25)))) for i in range(12)]
    items += [(str(200 + i), " ".join(rng.choice("abcdefg") for _ in range(30))) for i in range(6)]
    texts = [None, "", "--", "B, A!", "a é a"]
    for _ in range(60):
        words = [rng.choice("abcdefgxy") for _ in range(40)]
        source = words_of(rng.choice(items[4:])[1])
        start = rng.randint(0, len(source) - 1)
        at = rng.randint(0, 40)
        words[at:at] = source[start : start + rng.randint(1, 20)]
        texts.append(rng.choice([" ", ", ", "-"]).join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for row in find_contamination(docs, benchmark).collect():
        assert (row.n_words, row.n_hit, row["items"]) == brute_force(texts[row.doc_id], items), texts[row.doc_id]


def test_long_random_streams():
    rng = random.Random(6)
    items = [(str(i), " ".join(rng.choice("abc") for _ in range(rng.randint(1, 40)))) for i in range(40)]
    for size in (2, 5, 8):
        automaton = ItemAutomaton(items, size)
        for _ in range(40):
            text = " ".join(rng.choice("abcd") for _ in range(60))
            spans, found = automaton.hits(normal_words(text))
            assert (60, sum(b - a for a, b in spans), sorted(found)) == brute_force(text, items, size)


def test_removal_cuts_passages_and_drops_copies(spark):
    item = " ".join(f"q{i}" for i in range(12))
    clean = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame(
        [(1, f"A B, {clean} {item.upper()}. {clean}", "x"), (2, item, "x"), (3, clean, "x"), (4, None, None), (3, clean, "x")],
        "doc_id long, text string, items string",
    )
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    rows = sorted((tuple(r) for r in remove_contamination(docs, benchmark).collect()), key=str)
    assert rows == [(1, f"A B, {clean} . {clean}", "x"), (3, clean, "x"), (3, clean, "x"), (4, None, None)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = docs.limit(0).withColumnRenamed("doc_id", "item_id")
    assert find_contamination(docs, none).first().n_hit == 0
    assert find_contamination(docs.limit(0), none).count() == 0
