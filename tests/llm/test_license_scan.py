from __future__ import annotations

import random
import time

from pyspark.sql import functions as F

from cartwheel.llm.license_scan import TEMPLATES, LicenseIndex, align, read_template, scan_licenses


def test_notices_changed_notices_and_none(spark):
    long = TEMPLATES["MIT"][1]
    texts = [
        "é words. Released under the MIT License.",
        long.replace("software", "SOFTWARE").replace("free of charge, ", "at no charge, "),
        "Licensed under CC BY-NC 4.0. More. Licensed under the Apache License, Version 2.0.",
        "the license of the software was released under pressure",
        None,
        "",
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, licenses string")
    rows = {r.doc_id: [(x.license, round(x.coverage, 2), x.start, x.end) for x in r.licenses] for r in scan_licenses(docs).collect()}
    assert rows[0] == [("MIT", 1.0, 9, 39)]
    assert [x[0] for x in rows[1]] == ["MIT"] and 0.8 <= rows[1][0][1] < 1
    assert [x[:2] for x in rows[2]] == [("CC-BY-NC-4.0", 1.0), ("Apache-2.0", 1.0)]
    assert rows[3] == rows[4] == rows[5] == []
    assert scan_licenses(docs.limit(0)).count() == 0


def test_all_notices_of_a_corpus(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    with_notice = F.col("text").rlike("(?i)licensed? under|under the MIT License")
    rows = scan_licenses(docs).join(docs.select("doc_id", with_notice.alias("expected")), "doc_id")
    assert rows.where("(n_licenses > 0) != expected").count() == 0


def test_notices_of_related_licenses_are_told_apart():
    gnu = (
        "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License "
        "as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    )
    texts = {
        "GPL-2.0": gnu.format("program", "General", "2"),
        "GPL-3.0": gnu.format("program", "General", "3"),
        "LGPL-2.1": gnu.format("library", "Lesser General", "2.1"),
        "LGPL-3.0": gnu.format("library", "Lesser General", "3"),
        "CC-BY-4.0": "Licensed under CC BY 4.0.",
        "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
        "CC-BY-ND-4.0": "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    }
    index = LicenseIndex(TEMPLATES)
    assert {name: [x["license"] for x in index.find(text, 0.8)] for name, text in texts.items()} == {n: [n] for n in texts}


def test_name_and_version_have_to_match():
    texts = {
        "This work is licensed under the GNU Affero General Public License, version 3.": ["AGPL-3.0"],
        "This work is licensed under the GNU General Public License v3.": ["GPL-3.0"],
        "Licensed under the Eclipse Public License, Version 2.0.": ["EPL-2.0"],
        "Licensed under the Mozilla Public License, Version 2.0.": ["MPL-2.0"],
        "Licensed under the Mozilla Public License, Version 1.1.": [],
        "Licensed under the Apache License, Version 1.0.": [],
        "Licensed under the Apache License v2.0": ["Apache-2.0"],
        "Licensed under CC BY 3.0.": ["CC-BY-3.0"],
        "Licensed under CC BY 1.0.": [],
        "This work is licensed under a Creative Commons Attribution-ShareAlike 2.5 Generic License": ["CC-BY-SA-2.5"],
        "Released under the Zlib License.": [],
    }
    index = LicenseIndex(TEMPLATES)
    assert {text: [x["license"] for x in index.find(text, 0.8)] for text in texts} == texts


def plain_alignment(template: list[bytes], words: list[bytes]) -> int:
    """Best score of any alignment, without a band: 2 for a match, -1 for each word that differs."""
    best, before = 0, [0] * (len(words) + 1)
    for expected in template:
        row = [0]
        for j, word in enumerate(words):
            row.append(max(0, before[j] + (2 if word == expected else -1), before[j + 1] - 1, row[j] - 1))
        best, before = max(best, *row), row
    return best


def test_changed_notices_are_aligned_like_without_a_band():
    pick = random.Random(3)
    for _, texts in sorted(TEMPLATES.items()):
        template, _ = read_template(texts[-1])
        words = list(template)
        for _ in range(len(words) // 10):
            at = pick.randrange(len(words))
            words[at : at + pick.randrange(2)] = [b"changed"] * pick.randrange(2)
        words = [b"before"] * 5 + words + [b"after"] * 5
        matched, start, end = align(template, words, 5, 2 + len(template) // 10)
        # The span found holds an alignment as good as the best of the whole text.
        assert plain_alignment(template, words[start:end]) == plain_alignment(template, words)
        assert matched <= end - start


def test_a_text_of_megabytes_with_thousands_of_notices():
    index = LicenseIndex(TEMPLATES)
    part = "Some words of a text without a notice. " * 10
    began = time.monotonic()
    found = index.find((part + "Released under the MIT License. " + part + "Licensed under CC BY 3.0. ") * 5000, 0.8)
    assert [x["license"] for x in found] == ["MIT", "CC-BY-3.0"] * 5000
    assert time.monotonic() - began < 60
