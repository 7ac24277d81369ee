from __future__ import annotations

import random
import re
import tracemalloc

import numpy as np
import pytest

from cartwheel.llm.repetition import judge_repetition, repeat_lengths


def brute_force(text: str | None) -> dict:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen: dict[tuple, list[int]] = {}
    for i in range(len(words) - 7):
        seen.setdefault(tuple(words[i : i + 8]), []).append(i)
    inside = {j for at in seen.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    longest = 0
    for i in range(len(words)):
        for j in range(i + 1, len(words)):
            k = 0
            while j + k < len(words) and words[i + k] == words[j + k]:
                k += 1
            longest = max(longest, k)
    failed = len(words) < 20 or 100 * len(inside) > 30 * len(words)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(inside),
        "longest_repeat": longest,
        "base_failed": failed,
        "kept": not failed and longest <= 200,
    }


def sample_texts() -> list[str | None]:
    rng = random.Random(3)
    texts: list[str | None] = [None, "", " \n\t ", "one", "a a a", "é ß x\x0by\x1cz", "\n\nline\nline\nline \nline"]
    for n in (5, 19, 20, 21, 60, 150):
        for letters in ("ab", "abcdefgh", "abcdefghijklmnopqrstuvwxyzéß#|"):
            words = [rng.choice(letters) for _ in range(n)]
            texts.append("".join(w + rng.choice("  \n") for w in words))
    passage = " ".join(f"w{i}" for i in range(30))
    texts += [f"{passage} middle {passage}", passage + "\n" + passage, "same " * 240, passage]
    return texts


def test_measures_match_a_brute_force_count(spark):
    texts = sample_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.asDict() for r in judge_repetition(docs).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        assert found[i] == {"doc_id": i} | brute_force(text), text


def test_a_long_single_repeat_fails_a_document_that_it_covers_little(spark):
    run = " ".join(f"r{i}" for i in range(210))
    rest = " ".join(f"x{i}" for i in range(3000))
    docs = spark.createDataFrame([(1, f"{run} {rest} {run}"), (2, rest)], "doc_id long, text string")
    assert {r.doc_id: (r.base_failed, r.kept) for r in judge_repetition(docs).collect()} == {
        1: (False, False),
        2: (False, True),
    }


@pytest.mark.parametrize("rows", [[], [(None, None, "x"), (1, "a b", "y"), (1, "a b", "y")]])
def test_odd_tables(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words string")
    assert judge_repetition(docs).count() == len(rows)


def test_a_long_passage_pasted_twice_is_judged_by_the_length_of_the_text(spark):
    """150 words that occur twice are too many for 1250 words, but not for 2300; 45 are always allowed."""
    words = lambda first, n: [f"w{i}" for i in range(first, first + n)]
    pasted = lambda run, others: " ".join(words(0, run) + words(1000, others) + words(0, run) + words(9000, 20))
    texts = [pasted(150, 930), pasted(150, 1980), pasted(45, 250)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sorted(judge_repetition(docs).select("doc_id", "base_failed", "longest_repeat", "kept").collect())
    assert [tuple(row) for row in rows] == [(0, False, 150, False), (1, False, 150, True), (2, False, 45, True)]


def test_a_long_text_of_one_word_needs_little_memory():
    n = 1_000_000
    words = np.full(n, 7, dtype=np.uint64)
    tracemalloc.start()
    longest = repeat_lengths(words)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert longest.tolist() == [n - 1, *range(n - 1, 0, -1)]
    # Fewer than twenty arrays of the text's length; one for each doubling would come on top.
    assert peak < 20 * 8 * n
