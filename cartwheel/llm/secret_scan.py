"""Secret scans: keys, tokens and other random strings in texts, with SQL functions only.

Known forms are found by pattern. Other long strings are judged by two
character Markov models, one of random strings and one of ordinary identifiers:
the mean log-likelihood ratio of a string's character pairs says which of the
two it looks like.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.text_spans import match_spans, replace_spans, running, with_value

ASSIGNMENT = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
# Kind, pattern, group whose length counts and its least length.
KNOWN_FORMS = (
    ("assign", ASSIGNMENT, 1, 8),
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)
KINDS = (*(form[0] for form in KNOWN_FORMS), "random")

# Strings judged by the models: 20 characters or more.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"

# Behind the end of every text.
LAST = 2**31 - 1

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"

# Parts of ordinary identifiers.
IDENTIFIER_WORDS = (
    "user account order item price total count index table column value name type date time start end first last "
    "page file path image report daily weekly summary version release update create delete select filter group "
    "customer product session event message server client request response config default option field record"
).split()
# Long words of English, German, French and Spanish.
LONG_WORDS = (
    "internationalization responsibilities telecommunications characteristically misunderstandings notwithstanding "
    "straightforwardness thoughtlessness acknowledgements whatsoever neighbourhoods breathtaking "
    "Geschwindigkeitsbegrenzungen Rechtsschutzversicherung Bundesverfassungsgericht Aufmerksamkeit wissenschaftlichen "
    "Wirtschaftlichkeitsberechnung Krankenversicherungspflicht verantwortungsbewusst Sehenswürdigkeiten Durchschnittszahl "
    "anticonstitutionnellement institutionnalisation malheureusement approvisionnement quelquefois renouvellement "
    "professionnelle bouleversement desafortunadamente responsabilidades constitucionalidad aproximadamente "
    "reconocimiento entretenimiento independientemente quehaceres"
).replace("ü", "ue").split()


def labelled_strings(spark: SparkSession, size: int = 4000) -> DataFrame:
    """Sample strings (value, is_random): digests in three alphabets; identifiers and paths with and without numbers, and long words."""
    rows = spark.range(size)
    digest = F.sha2(F.concat(F.lit("sample "), F.col("id")), 256)
    coded = F.regexp_replace(F.base64(F.unhex(digest)), "=", "")
    secret = (
        F.when(F.col("id") % 3 == 0, F.substring(digest, 1, 40))
        .when(F.col("id") % 3 == 1, coded)
        .otherwise(F.upper(F.regexp_replace(coded, "[+/]", "7")))
    )
    words = F.array(*map(F.lit, IDENTIFIER_WORDS))
    word = [F.get(words, (F.abs(F.xxhash64("id", F.lit(k))) % len(IDENTIFIER_WORDS)).cast("int")) for k in range(4)]
    number = F.when(F.col("id") % 2 == 0, F.date_format(F.date_add(F.lit("2000-01-01"), F.col("id").cast("int")), "yyyy-MM-dd"))
    number = F.coalesce(number, (F.col("id") % 1000).cast("string"))
    plain = (
        F.when(F.col("id") % 3 == 0, F.concat_ws("_", *word, number))
        .when(F.col("id") % 3 == 1, F.concat_ws("-", *word[:3], number))
        .otherwise(F.concat(word[0], *(F.initcap(w) for w in word[1:]), number))
    )
    long_words = F.array(*map(F.lit, LONG_WORDS))
    long_word = F.get(long_words, (F.col("id") / 7 % len(LONG_WORDS)).cast("int"))
    no_number = (
        F.when(F.col("id") % 7 == 0, F.concat_ws("_", *word))
        .when(F.col("id") % 7 == 1, F.concat_ws("-", *word))
        .when(F.col("id") % 7 == 2, F.concat_ws("/", *word))
        .when(F.col("id") % 7 == 3, F.concat(*(F.initcap(w) for w in word)))
        .when(F.col("id") % 7 == 4, long_word)
        .when(F.col("id") % 7 == 5, F.upper(F.concat_ws("_", *word)))
        .otherwise(F.upper(long_word))
    )
    labelled = lambda value, is_random: rows.select(value.alias("value"), F.lit(is_random).alias("is_random"))
    return labelled(secret, True).unionAll(labelled(plain, False)).unionAll(labelled(no_number, False))


def _pairs(value: Column) -> Column:
    """Number of each pair of neighbouring characters."""
    code = lambda at: F.position(F.substring(value, at, F.lit(1)), F.lit(ALPHABET)) - 1
    return F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(value) - 1, F.lit(1))),
        lambda at: F.greatest(code(at) * len(ALPHABET) + code(at + 1), F.lit(0)),
    )


def fit_pair_ratios(labelled: DataFrame) -> list[float]:
    """Log ratio of each next character's chance in random and in ordinary strings.

    Counts start at 0.5, so pairs that neither sample holds decide little.
    There is one figure for each pair of the alphabet, whatever the sample.
    """
    n = len(ALPHABET)
    pairs = labelled.where(F.length("value") > 1).select("is_random", F.explode(_pairs(F.col("value"))).alias("pair"))
    counts = pairs.groupBy("pair", (F.col("pair") / n).cast("int").alias("before")).agg(
        *(F.count(F.when(F.col("is_random") == r, 1)).alias(name) for r, name in ((True, "random"), (False, "plain")))
    )
    found = {r["pair"]: (r["random"], r["plain"]) for r in counts.collect()}
    ratios = []
    for first in range(n):
        row = [found.get(first * n + second, (0, 0)) for second in range(n)]
        totals = [sum(c[k] for c in row) + 0.5 * n for k in (0, 1)]
        ratios += [math.log((r + 0.5) / totals[0]) - math.log((p + 0.5) / totals[1]) for r, p in row]
    return ratios


def likelihood_ratio(value: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio of a string's pairs; above 0 it looks random."""
    table = F.split(F.lit(",".join(f"{r:.3f}" for r in ratios)), ",").cast("array<double>")
    pairs = _pairs(value)
    total = F.aggregate(pairs, F.lit(0.0), lambda sum_, pair: sum_ + F.get(table, pair.cast("int")))
    return total / F.size(pairs)


def find_secrets(text: Column, ratios: list[float], least_ratio: float = 0.5) -> tuple[Column, Column]:
    """Arrays of the known forms and of the random strings of a text."""
    text = F.coalesce(text, F.lit(""))
    span = lambda s, kind, known: F.struct(
        s["start"].alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end"), F.lit(known).alias("known")
    )

    def of_form(kind: int) -> Column:
        _, pattern, group, least = KNOWN_FORMS[kind]
        long_enough = F.filter(match_spans(text, pattern, group), lambda s: F.length(s["value"]) >= least)
        return F.transform(long_enough, lambda s: span(s, kind, True))

    known = F.concat(*map(of_form, range(len(KNOWN_FORMS))))
    # Lines such as =-=-=-= have fewer different characters than any key.
    varied = lambda value: F.size(F.array_distinct(F.split(value, ""))) >= 5
    random = F.filter(
        match_spans(text, CANDIDATE), lambda s: varied(s["value"]) & (likelihood_ratio(s["value"], ratios) >= least_ratio)
    )
    return known, F.transform(random, lambda s: span(s, len(KNOWN_FORMS), False))


def with_secrets(documents: DataFrame, ratios: list[float], name: str) -> DataFrame:
    """Add an array column ``name`` of the secrets of each text: start, kind, end and known, in order.

    ``kind`` is a position in ``KINDS``; ``known`` is false for what only the
    models found. A random string that overlaps a known form isn't added.
    Null and empty texts have none.
    """
    found = F.sort_array(F.concat(*find_secrets(F.col("text"), ratios)))

    def apart(spans: Column) -> Column:
        # Known forms before a random string must end before it, and those after it begin after it.
        ends = running(F.transform(spans, lambda s: F.when(s["known"], s["end"]).otherwise(0)), F.greatest)
        starts = F.transform(F.reverse(spans), lambda s: F.when(s["known"], s["start"]).otherwise(LAST))
        around = F.arrays_zip(
            spans.alias("span"), ends.alias("before"), F.reverse(running(starts, F.least, LAST)).alias("after")
        )
        kept = F.filter(
            around, lambda a: a["span"]["known"] | ((a["before"] <= a["span"]["start"]) & (a["after"] >= a["span"]["end"]))
        )
        return F.transform(kept, lambda a: a["span"])

    return documents.withColumn(name, with_value(found, apart))


def span_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
    )


def redact_secrets(documents: DataFrame, ratios: list[float], mark: str = "[secret]") -> DataFrame:
    """Documents with a mark in place of each secret; all rows and columns are kept.

    Overlapping secrets get one mark. Texts without a secret stay as they are.
    """
    name = "secrets_of_" + "_".join(documents.columns)
    rows = with_secrets(documents, ratios, name)
    return rows.withColumn("text", replace_spans(F.col("text"), F.col(f"`{name}`"), mark)).drop(name)


def scan_secrets(documents: DataFrame, ratios: list[float]) -> DataFrame:
    """Secrets of every document, one row per input row.

    ``n_assign``, ``n_access``, ``n_hex`` count the known forms and
    ``base_sha256`` is a digest of their spans; ``spans`` lists all.
    """
    rows = with_secrets(documents.select("doc_id", "text"), ratios, "found")
    known = F.filter("found", lambda s: s["known"])

    def count(kind: int) -> Column:
        own = F.filter(known, lambda s: s["kind"] == kind)
        return F.size(own).cast("long").alias(f"n_{KINDS[kind]}")

    counts = map(count, range(len(KNOWN_FORMS)))
    return rows.select(
        "doc_id", *counts, F.sha2(span_text(known), 256).alias("base_sha256"), span_text(F.col("found")).alias("spans")
    )


def scan_secrets_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document, with models trained on the labelled strings."""
    return scan_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet"), fit_pair_ratios(labelled_strings(spark)))
