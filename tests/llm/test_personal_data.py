"""All names, addresses and numbers in this file are made up for the tests."""

from __future__ import annotations

import random
import re

from cartwheel.llm.personal_data import find_personal_data, fit_name_model, fixed_spans


def brute_force(text):
    number = lambda m: re.sub("[^0-9]", "", m[0])

    def luhn(digits):
        total = 0
        for i, d in enumerate(reversed(digits)):
            d = int(d) * (1 + i % 2)
            total += d - 9 if d > 9 else d
        return total % 10 == 0

    kinds = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(number(m)) <= 19 and luhn(number(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(number(m)) <= 15),
    ]
    return sorted((m.start(), k, m.end()) for k, (p, ok) in enumerate(kinds) for m in re.finditer(p, text) if ok(m))


def test_fixed_forms_match_a_brute_force_scan():
    rng = random.Random(2)
    parts = ["a@b.c", "@", ".", "x", "é", " ", "-", "+1", "(555)", "12", "4", "1.2.3.4", "300.1.1.1", "4539 1488 0343 6467", "+1 (714) 555-9345", "%", "a.b-c"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 12)))
        assert fixed_spans(text) == brute_force(text), text


def test_names_and_clean_text(spark, data_root):
    model = fit_name_model(spark.read.parquet(f"{data_root}/sf0.01/documents.parquet"))
    texts = ["é Please contact Maria Lopez today.", "It rained. Then Winter came.", None, "", "Released under the GNU General terms"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_ip int")
    rows = {r.doc_id: r.spans for r in find_personal_data(docs, model).collect()}
    assert rows == {0: "name:17:28", 1: "", 2: "", 3: "", 4: ""}
    assert find_personal_data(docs.limit(0), fit_name_model(docs.limit(0))).count() == 0


def test_names_in_longer_runs_and_with_accents(spark, data_root):
    model = fit_name_model(spark.read.parquet(f"{data_root}/sf0.01/documents.parquet"))
    cases = [
        ("Dear Maria Lopez, thank you.", "Maria Lopez"),
        ("Contact Maria Lopez today.", "Maria Lopez"),
        ("It rained. Yesterday Maria Lopez came.", "Maria Lopez"),
        ("Ayer vino José García.", "José García"),
        ("Ayer vino Jose\u0301 Garci\u0301a.", "Jose\u0301 Garci\u0301a"),
        ("Wir trafen Peter Müller dort.", "Peter Müller"),
        ("Sehr geehrte Frau Anna Schröder,", "Anna Schröder"),
        ("Dear Ulrike Schröder, thank you.", "Ulrike Schröder"),
        ("we met Anna Maria O'Neill-Lopez there", "Anna Maria O'Neill-Lopez"),
        ("under the GNU General Public License, version 3.", None),
    ]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    rows = {r.doc_id: r.spans for r in find_personal_data(docs, model).collect()}
    at = [(text.index(name), len(name)) if name else None for text, name in cases]
    assert rows == {i: f"name:{a[0]}:{a[0] + a[1]}" if a else "" for i, a in enumerate(at)}
