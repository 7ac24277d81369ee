"""Personal data: find addresses, numbers and names of persons in texts.

Email and IP addresses, card and phone numbers have fixed forms. Names don't:
several weak labelers vote on each part of a run of capitalised words, by its
place, a list of first names and the word before it. Expectation-maximisation estimates
how far each labeler can be trusted, from a few known sentences, and the chances
it gives train a logistic classifier of spans.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "name")

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
# An address or number begins at the first digit of a run, so no later digit has to be tried.
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++){3}")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Letters with case of all scripts up to U+FFFF; sets with characters beyond are searched many times slower.
_CASED = [c for c in map(chr, range(1 << 16)) if c.isupper() or c.istitle() or c.islower()]
_UPPER = "[" + "".join(c for c in _CASED if not c.islower()) + "]"
# Accents may be characters of their own.
_REST = "[" + "".join(c for c in _CASED if c.islower()) + "\u0300-\u036F]++"
# What follows the first letter of a word such as Maria, O'Neill or Jean-Pierre.
_TAIL = rf"(?:['’]{_UPPER})?{_REST}(?:['’-]?{_UPPER}{_REST})*+(?![^\W\d_])"
_RUN = re.compile(rf"{_UPPER}(?<![^\W\d_].){_TAIL}(?: {_UPPER}{_TAIL})++")
FIRST_NAMES = frozenset(
    "Alice Anna Carlos Carmen Charles Claire David Elena Emma Eva Hans Helen James Jean John Jose Julia Karl Laura "
    "Louis Lucia Maria Mark Martin Mary Michael Paul Peter Pierre Robert Sarah Sofia Sophie Thomas William".split()
)
BEFORE_NAMES = frozenset(
    "mr mrs ms dr prof dear hello hi contact signed by name is from herr herrn frau liebe lieber hallo madame monsieur "
    "cher chère bonjour señor señora estimado estimada querido querida hola don doña".split()
)
# At the head of a run these don't belong to the name. Don is a first name too.
SALUTATIONS = BEFORE_NAMES - {"don"}
# Made-up sentences with names and with other capitalised words. They are known, so that the labelers keep their meaning in every sample.
SEED_NAMES = [f"{a}{n} Miller {b}" for n in sorted(FIRST_NAMES) for a, b in (("Dear Mr ", "writes."), ("we met ", "today."), ("", "came."))]
SEED_NAMES += [f"Dear Mr {n} Miller writes." for n in "Ulrike Ingrid Fatima Pablo Giulia Marek".split()] * 5
SEED_OTHERS = [f"It ended. {a} {b} began." for a in ("Then Winter", "Next Monday", "Later Spring") for b in ("Term", "Sales")] * 10
SEED_OTHERS += [f"under the {a} {b}." for a in ("General Public", "Apache", "Winter") for b in ("License", "Terms")] * 10


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> list[tuple[int, int]]:
    spans, end = [], 0
    at = text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at)
        start = at
        while domain and start > end and _LOCAL.match(text[start - 1]):
            start -= 1
        if domain and start < at:
            end = domain.end()
            spans.append((start, end))
        at = text.find("@", max(at + 1, end))
    return spans


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans (start, number of the kind, end) of the fixed forms, in order."""
    digits = lambda m: re.sub(r"[^0-9]", "", m[0])
    spans = [(a, 0, b) for a, b in _emails(text)]
    spans += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m[0].split("."))]
    spans += [(m.start(), 2, m.end()) for m in _CARD.finditer(text) if 12 <= len(d := digits(m)) <= 19 and luhn(d)]
    spans += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(digits(m)) <= 15]
    return sorted(spans)


def votes(text: str, start: int, first: str, within: bool = False) -> tuple[int, ...]:
    """Votes of the labelers on a name that begins at ``start`` with the word ``first``: 1 for, 0 against, -1 for none.

    ``within`` a run of capitalised words, a capital at this place says nothing.
    """
    before = text[max(start - 30, 0) : start].rstrip()
    word = re.split(r"[\W\d_]+", before.lower().rstrip("."))[-1]
    begins = not before or before[-1] in ".!?\n:" and word not in BEFORE_NAMES
    plain = "".join(c for c in unicodedata.normalize("NFD", first.split("-")[0]) if not unicodedata.combining(c))
    return (-1 if within else 0 if begins else 1, int(plain in FIRST_NAMES), 1 if word in BEFORE_NAMES else -1)


def name_candidates(text: str) -> Iterator[tuple[list[tuple[int, tuple[int, ...]]], int]]:
    """Each run of capitalised words as its possible beginnings, with their votes, and its end.

    A name has two words at least and goes on to the end of the run.
    """
    for run in _RUN.finditer(text):
        words = [(run.start() + m.start(), m[0]) for m in re.finditer("[^ ]+", run[0])]
        while words and words[0][1].lower() in SALUTATIONS:
            del words[0]
        if len(words) > 1:
            yield [(at, votes(text, at, word, i > 0)) for i, (at, word) in enumerate(words[:-1])], run.end()


def _all_votes(text: str) -> list[tuple[int, ...]]:
    """One row of votes for each run, so that long runs don't make names seem rare."""
    return [parts[0][1] for parts, _ in name_candidates(text)]


def estimate_reliability(table: np.ndarray, known: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Chance that each row of votes is on a name, by expectation-maximisation.

    ``known`` is 1 for rows on names, 0 for rows on others and -1 where that is
    to be estimated. Each labeler has one chance to vote 1 on names and one on others. Counts
    start as if it had been right on eight of ten rows, which keeps the two
    classes apart when one of them is rare.
    """
    cast = table >= 0
    chance = np.where(cast, table, 0).sum(axis=1) / np.maximum(cast.sum(axis=1), 1)
    chance = np.where(known >= 0, known, chance)
    for _ in range(rounds):
        prior = (chance.sum() + 1) / (len(chance) + 2)
        odds = np.full(len(chance), np.log(prior / (1 - prior)))
        for k in range(table.shape[1]):
            vote, own = table[:, k] == 1, cast[:, k]
            hit = ((chance * vote)[own].sum() + 8) / (chance[own].sum() + 10)
            alarm = (((1 - chance) * vote)[own].sum() + 2) / ((1 - chance)[own].sum() + 10)
            odds += own * np.where(vote, np.log(hit / alarm), np.log((1 - hit) / (1 - alarm)))
        chance = np.where(known >= 0, known, 1 / (1 + np.exp(-np.clip(odds, -30, 30))))
    return chance


def _features(table: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(table)), table == 1, table == 0]).astype(float)


def train_span_classifier(table: np.ndarray, known: np.ndarray, steps: int = 500) -> np.ndarray:
    """Weights of a logistic regression on the votes, fitted to the estimated chances."""
    target, x = estimate_reliability(table, known), _features(table)
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        weights -= 2.0 * (x.T @ (1 / (1 + np.exp(-x @ weights)) - target) / len(x) + 1e-4 * weights)
    return weights


def fit_name_model(documents: DataFrame, sample_rows: int = 2000) -> np.ndarray:
    """Train on the runs of capitalised words of at most ``sample_rows`` documents, chosen by a hash of their id."""

    @F.arrow_udf("array<array<int>>")
    def all_votes(texts: pa.Array) -> pa.Array:
        rows = [_all_votes(t)[:100] for t in (x.as_py() or "" for x in texts)]
        return pa.array(rows, pa.list_(pa.list_(pa.int32())))

    chosen = documents.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows).distinct()
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(all_votes(F.col("text"))).collect()
    table = [(*v, -1) for r in rows for v in r[0]]
    table += [(*v, k) for k, texts in enumerate((SEED_OTHERS, SEED_NAMES)) for t in texts for v in _all_votes(t)]
    table = np.array(sorted(table))
    return train_span_classifier(table[:, :-1], table[:, -1])


def personal_spans(text: Column, model: np.ndarray) -> Column:
    """Array of (start, kind, end) of all personal data of each text, in order; null counts as empty."""
    ways = list(product((0, 1, -1), (0, 1), (1, -1)))
    names = frozenset(way for way, score in zip(ways, _features(np.array(ways)) @ model) if score > 0)

    def spans(text: str) -> list[dict]:
        found = fixed_spans(text)
        for parts, end in name_candidates(text):
            start = next((at for at, vote in parts if vote in names), None)
            if start is not None:
                found.append((start, KINDS.index("name"), end))
        return [{"start": a, "kind": k, "end": b} for a, k, b in sorted(found)]

    @F.arrow_udf("array<struct<start:int,kind:int,end:int>>")
    def found(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct({"start": pa.int32(), "kind": pa.int32(), "end": pa.int32()}))
        return pa.array([spans(t.as_py() or "") for t in texts], kind)

    return found(text)


def find_personal_data(documents: DataFrame, model: np.ndarray) -> DataFrame:
    """Personal data of every document, one row per input row.

    ``base_sha256`` is a digest of the spans with a fixed form; ``spans`` lists
    all as kind:start:end in code points, end exclusive.
    """
    rows = documents.select("doc_id", personal_spans(F.col("text"), model).alias("found"))
    names = F.array(*map(F.lit, KINDS))
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
    )

    def count(kind: int) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    fixed = F.filter("found", lambda s: s["kind"] < 4)
    return rows.select(
        "doc_id", *map(count, range(4)), F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("found")).alias("spans")
    )


def find_personal_data_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data of all documents, with a name model trained on a sample of them."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return find_personal_data(documents, fit_name_model(documents))
