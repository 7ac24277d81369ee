"""License scans: find license notices in texts and how much of each is there.

Runs of three words of the templates are thinned by winnowing and kept in an
inverted index. Where a document holds one of them, the template is aligned
with the words around that place, in a band that allows for words put in, left
out or changed. The share of the template that matches is its coverage.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.decontamination import WORD, normal_words

# Name, how its notice begins, kind and version.
_GNU = (
    ("GPL-2.0", "program is free software;", "General", "2"),
    ("GPL-3.0", "program is free software:", "General", "3"),
    ("LGPL-2.1", "library is free software;", "Lesser General", "2.1"),
    ("LGPL-3.0", "program is free software:", "Lesser General", "3"),
    ("AGPL-3.0", "program is free software:", "Affero General", "3"),
)
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
# Versions of the Creative Commons licenses and what follows them in a notice.
_CREATIVE_COMMONS_VERSIONS = {"4.0": "International", "3.0": "Unported", "2.5": "Generic", "2.0": "Generic"}
# Notices by which a text states its license. What stands between asterisks names the license or its version:
# it has to be in the text word for word, or as one of the ways after a bar.
TEMPLATES = {
    "MIT": ["Released under the *MIT License*.", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "Apache-2.0": [
        "Licensed under the *Apache License*, *Version 2.0*.",
        "Licensed under the *Apache License v2.0|Apache License 2.0*",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    ],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "MPL-2.0": [
        "Licensed under the *Mozilla Public License*, *version 2.0|v2.0|License 2.0*.",
        "This Source Code Form is subject to the terms of the *Mozilla Public License*, *v. 2.0|version 2.0|v2.0*.",
    ],
    "EPL-2.0": [
        "Licensed under the *Eclipse Public License*, *version 2.0|v2.0|v 2.0|License 2.0*.",
        "are made available under the terms of the *Eclipse Public License* *v. 2.0|version 2.0|v2.0|License 2.0*",
    ],
} | {
    name: [
        f"This work is licensed under the *GNU {kind} Public License*, *version {version}*.",
        f"This work is licensed under the *GNU {kind} Public License v{version}|GNU {kind} Public License {version}*.",
        f"This {subject} you can redistribute it and/or modify it under the terms of the *GNU {kind} Public License* as published by "
        f"the Free Software Foundation, either *version {version}* of the License, or (at your option) any later version.",
    ]
    for name, subject, kind, version in _GNU
} | {
    f"CC-{code}-{version}": [
        f"Licensed under *CC {code} {version}*.",
        f"This work is licensed under a *Creative Commons {terms} {version}* {scope} License",
    ]
    for code, terms in _CREATIVE_COMMONS.items()
    for version, scope in _CREATIVE_COMMONS_VERSIONS.items()
}
RUN = 3


def read_template(text: str) -> tuple[list[bytes], list[list[bytes]]]:
    """A template's words, and for each part that has to be there the ways to write it."""
    words, needed = [], []
    for i, part in enumerate(text.split("*")):
        ways = [normal_words(way) for way in part.split("|")]
        words += ways[0]
        if i % 2:
            needed.append([b" %s " % b" ".join(way) for way in ways])
    return words, needed


def has_all(words: list[bytes], needed: list[list[bytes]]) -> bool:
    """Whether the words hold each needed part in one of its ways, without other words in between."""
    line = b" %s " % b" ".join(words)
    return all(any(way in line for way in ways) for ways in needed)


def winnowed(words: list[bytes], window: int = 2) -> dict[tuple[bytes, ...], int]:
    """Of each ``window`` neighbouring runs of words the one with the least hash, with its place."""
    runs = list(zip(*(words[k:] for k in range(RUN))))
    codes = [(zlib.crc32(b" ".join(run)), i) for i, run in enumerate(runs)]
    return {runs[i]: i for _, i in (min(codes[a : a + window]) for a in range(max(len(codes) - window + 1, 1)))}


def align(template: list[bytes], words: list[bytes], offset: int, band: int) -> tuple[int, int, int]:
    """Best alignment as (matched words, first word, end): 2 for a match, -1 for each word that differs.

    Place i of the template may meet words i + offset - band to i + offset + band.
    """
    best = (0, 0, 0, 0)
    before: dict[int, tuple[int, int, int]] = {}
    for i, expected in enumerate(template):
        row: dict[int, tuple[int, int, int]] = {}
        for j in range(max(i + offset - band, 0), min(i + offset + band + 1, len(words))):
            same = words[j] == expected
            score, matched, start = before.get(j - 1, (0, 0, j))
            ways = [(score + (2 if same else -1), matched + same, start)]
            ways += [(s - 1, m, at) for s, m, at in (before.get(j, (0, 0, j)), row.get(j - 1, (0, 0, j)))]
            row[j] = max(ways) if max(ways)[0] > 0 else (0, 0, j + 1)
            best = max(best, (*row[j][:2], -row[j][2], j + 1))
        before = row
    return best[1], -best[2], best[3]


class LicenseIndex:
    """Inverted index of the templates' fingerprints."""

    def __init__(self, templates: dict[str, list[str]]) -> None:
        self.templates = [(name, *read_template(text)) for name, texts in templates.items() for text in texts]
        self.places: dict[tuple[bytes, ...], list[tuple[int, int]]] = {}
        for number, (_, words, _) in enumerate(self.templates):
            for run, place in winnowed(words).items():
                self.places.setdefault(run, []).append((number, place))

    def find(self, text: str | None, least_coverage: float) -> list[dict]:
        """License, coverage and span (code points, end exclusive) of each notice, apart and in order."""
        words = normal_words(text)
        hits = list(map(self.places.get, zip(*(words[k:] for k in range(RUN)))))
        starts = {(number, i - place) for i, hit in enumerate(hits) if hit for number, place in hit}
        found = []
        for number, offset in sorted(starts):
            name, template, needed = self.templates[number]
            band = 2 + len(template) // 10
            if not has_all(words[max(offset - band, 0) : offset + len(template) + band], needed):
                continue
            matched, start, end = align(template, words, offset, band)
            if matched >= least_coverage * len(template) and has_all(words[start:end], needed):
                found.append((-matched / len(template), -matched, start, end, name))
        # Kept notices lie apart and in order, so a new one can only overlap its neighbours.
        kept: list[tuple[int, int, float, str]] = []
        for share, _, start, end, name in sorted(set(found)):
            at = bisect_left(kept, (start,))
            if (at == 0 or kept[at - 1][1] <= start) and (at == len(kept) or end <= kept[at][0]):
                kept.insert(at, (start, end, share, name))
        at = [m.span() for m in re.finditer(WORD, text)] if kept else []
        return [
            {"license": name, "coverage": -share, "start": at[start][0], "end": at[end - 1][1]}
            for start, end, share, name in kept
        ]


def licenses(spark: SparkSession, text: Column, templates: dict[str, list[str]], least_coverage: float = 0.8) -> Column:
    """Array of the notices in each text; null and empty texts have none."""
    shared = spark.sparkContext.broadcast(LicenseIndex(templates))
    kind = pa.list_(pa.struct({"license": pa.string(), "coverage": pa.float64(), "start": pa.int32(), "end": pa.int32()}))

    @F.arrow_udf("array<struct<license:string,coverage:double,start:int,end:int>>")
    def found(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.find(t.as_py(), least_coverage) for t in texts], kind)

    return found(text)


def scan_licenses(documents: DataFrame, templates: dict[str, list[str]] = TEMPLATES) -> DataFrame:
    """License notices of every document (doc_id, n_licenses, licenses), one row per input row.

    Null and empty texts have none.
    """
    rows = documents.select("doc_id", licenses(documents.sparkSession, F.col("text"), templates).alias("licenses"))
    return rows.select("doc_id", F.size("licenses").alias("n_licenses"), "licenses")


def scan_licenses_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License notices of all documents."""
    return scan_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet"))
