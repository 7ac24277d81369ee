"""All passwords, keys and tokens in this file are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import time

from cartwheel.llm.secret_scan import (
    fit_pair_ratios,
    labelled_strings,
    likelihood_ratio,
    redact_secrets,
    scan_secrets,
)
from pyspark.sql import functions as F

FORMS = {
    "assign": (r"""((?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}


def brute_force(text: str | None) -> dict:
    spans, counts = [], {}
    for order, (kind, (pattern, group, least)) in enumerate(FORMS.items()):
        flags = re.IGNORECASE | re.ASCII if kind == "assign" else 0
        found = [m for m in re.finditer(pattern, text or "", flags) if len(m[group]) >= least]
        counts[f"n_{kind}"] = len(found)
        spans += [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for m in found]
    joined = ",".join(s[2] for s in sorted(spans))
    return counts | {"base_sha256": hashlib.sha256(joined.encode()).hexdigest()}


def sample_texts() -> list[str | None]:
    rng = random.Random(4)
    texts: list[str | None] = [None, "", "token=password:abcdefgh12", "API_KEY = 'x.y-z_1=+/'", "paſsword=abcdefgh1"]
    texts += ["AKIAAKIA", "AKIA" + "A" * 12, "xAKIA" + "B9" * 9 + "c", "a" * 31, "é" + "0af" * 11 + "g" + "1" * 32]
    parts = ["token", "secret", "ApiKey", "=", ":", " ", '"', "'", "abcdef12", "deadbeef" * 4, "AKIA", "AB12CD34EF56", "é", "😀", "."]
    texts += ["".join(rng.choice(parts) for _ in range(rng.randint(2, 25))) for _ in range(300)]
    return texts


def test_known_forms_match_a_brute_force_scan(spark):
    texts = sample_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = scan_secrets(docs, fit_pair_ratios(labelled_strings(spark))).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = brute_force(texts[row.doc_id])
        assert {k: row[k] for k in expected} == expected, texts[row.doc_id]


def test_models_tell_random_strings_from_identifiers(spark):
    ratios = fit_pair_ratios(labelled_strings(spark))
    # Strings that the training sample doesn't hold.
    plain = ["monthly-invoice-archive-2023-11", "background_worker_retry_limit_30", "thumbnailGalleryWidth1200px"]
    plain += [f"chapter_{i}_of_the_user_manual_{2 * i}" for i in range(50)]
    secret = [hashlib.md5(str(i).encode()).hexdigest()[:24] for i in range(50)]
    secret += ["q7Rz0PxkT3vLw9YbNf2HsD5m", "ZX81QPL0MV7TRW5KJ2HB"]
    score = lambda values: [
        r[0]
        for r in spark.createDataFrame([(v,) for v in values], "v string").select(likelihood_ratio(F.col("v"), ratios)).collect()
    ]
    assert max(score(plain)) < 0.5 < min(score(secret))


def test_redaction_keeps_the_rest_of_the_text(spark):
    key = "deadbeef" * 4
    docs = spark.createDataFrame(
        [(1, f"a é token = '{key}' b", "x"), (2, "clean text", "y"), (3, None, "z"), (4, key + " q7Rz0PxkT3vLw9YbNf2HsD5m", "z")],
        "doc_id long, text string, found string",
    )
    rows = {r.doc_id: (r.text, r.found) for r in redact_secrets(docs, fit_pair_ratios(labelled_strings(spark))).collect()}
    assert rows == {1: ("a é [secret]' b", "x"), 2: ("clean text", "y"), 3: (None, "z"), 4: ("[secret] [secret]", "z")}


def test_keys_without_digits_are_found_and_long_words_are_not(spark):
    keys = ["qWzRtPxkTvLwYbNfHsDmKj", "ZXKQPLVMTRWJHBGFCDNS", "xkqzvwpjrtbhgfmdnclsyt"]
    plain = ["getElementsByClassNameAndIndex", "documentation/getting/started", "incomprehensibilities", "=-" * 15, "-" * 40]
    plain += ["CONFIGURATION_DIRECTORY_PATH", "SpringApplicationContextLoader", "a" * 30]
    docs = spark.createDataFrame([(1, " ".join(keys)), (2, " ".join(plain))], "doc_id long, text string")
    rows = {r.doc_id: r.text for r in redact_secrets(docs, fit_pair_ratios(labelled_strings(spark))).collect()}
    assert rows == {1: "[secret] [secret] [secret]", 2: " ".join(plain)}


def test_thousands_of_keys_in_one_text(spark):
    n = 20_000
    key = lambda i: hashlib.sha256(str(i).encode()).hexdigest()
    text = " ".join(f"é{i} {key(i)}" if i % 2 else f"{i} q7Rz0PxkT3vLw9Yb{key(i)[:12].upper()}" for i in range(n))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    ratios = fit_pair_ratios(labelled_strings(spark))
    began = time.monotonic()
    row = scan_secrets(docs, ratios).first()
    assert row.asDict().items() >= brute_force(text).items()
    random_spans = [s for s in row.spans.split(",") if s.startswith("random")]
    assert len(random_spans) > 0.9 * n / 2
    clean = redact_secrets(docs, ratios).first().text
    assert clean.count("[secret]") == len(row.spans.split(","))
    assert clean.split(" ")[2::4] == [f"é{i}" for i in range(1, n, 2)]
    # Copying all earlier matches at each one takes minutes.
    assert time.monotonic() - began < 60


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert scan_secrets(docs, [0.0] * 67 * 67).count() == 0
