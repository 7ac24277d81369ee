"""Quality rules: documents whose words, lines or symbols repeat too much.

Repeats are found with a suffix array over the words of each text. Sorting all
suffixes puts equal runs of words side by side; the common prefix of neighbours
is the longest run that occurs twice. The spans of these longest repeats are
united, and a document fails when they cover too much of it or when a single
one is too long.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.word_arrays import RunHashes, Words, blocks, byte_codes, text_bytes

# Characters counted as symbols.
SYMBOLS = b"#*$%&|<>"

# Neighbours in the suffix array that are compared at a time.
NEIGHBOURS = 1 << 17

_IS_SYMBOL = np.zeros(256, dtype=bool)
_IS_SYMBOL[list(SYMBOLS)] = True

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat")


def repeat_lengths(words: np.ndarray) -> np.ndarray:
    """For each position, the length of the longest run starting there that also starts elsewhere.

    ``words`` holds word numbers; runs may overlap. The suffix array is built by
    prefix doubling: sorting by the first 1, 2, 4, ... words, and only suffixes
    that still tie are sorted again. The common prefix of two neighbours is then
    found by binary search over hashes of their beginnings.
    """
    n = len(words)
    if n < 2:
        return np.zeros(n, dtype=np.int64)
    order = np.argsort(words, kind="stable")
    ordered = words[order]
    new = np.ones(n, dtype=bool)
    new[1:] = ordered[1:] != ordered[:-1]
    # A rank is the position of the first suffix of its group in sorted order.
    rank = np.empty(n + 1, dtype=np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    rank[n] = -1
    step = 1
    while True:
        tied = ~new
        tied[:-1] |= ~new[1:]
        at = np.flatnonzero(tied)
        if not len(at):
            break
        suffix = order[at]
        group = rank[suffix]
        following = rank[np.minimum(suffix + step, n)]
        by = np.argsort(group * (n + 1) + following + 1, kind="stable")
        suffix, group, following = suffix[by], group[by], following[by]
        order[at] = suffix
        fresh = np.ones(len(at), dtype=bool)
        fresh[1:] = (group[1:] != group[:-1]) | (following[1:] != following[:-1])
        new[at] = fresh
        rank[suffix] = at[np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))]
        step *= 2

    hashes = RunHashes(words.astype(np.uint64))
    common = np.zeros(n - 1, dtype=np.int64)
    alike = np.flatnonzero(ordered[1:] == ordered[:-1])
    for part in np.array_split(alike, len(alike) // NEIGHBOURS + 1):
        a, b = order[part], order[part + 1]
        for k in range(n.bit_length() - 1, -1, -1):
            inside = np.flatnonzero(np.maximum(a, b) + (1 << k) <= n)
            x, y = a[inside], b[inside]
            same = inside[hashes.of(x, x + (1 << k)) == hashes.of(y, y + (1 << k))]
            a[same] += 1 << k
            b[same] += 1 << k
        common[part] = a - order[part]
    longest = np.zeros(n, dtype=np.int64)
    np.maximum.at(longest, order[:-1], common)
    np.maximum.at(longest, order[1:], common)
    return longest


def _repeated_lines(data: np.ndarray, offsets: np.ndarray, words: Words) -> np.ndarray:
    """Per text, the lines that hold a word and equal an earlier line of it."""
    breaks = np.flatnonzero(data == 0x0A)
    starts = np.union1d(offsets[:-1][np.diff(offsets) > 0], breaks + 1)
    starts = starts[starts < len(data)]
    ends = np.append(starts[1:], len(data))
    # A line ends before its line break; the last line of a text has none.
    ends = ends - (data[ends - 1] == 0x0A)
    text = np.searchsorted(offsets, starts, side="right") - 1
    with_word = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends, text = starts[with_word], ends[with_word], text[with_word]
    hashes = RunHashes(byte_codes(data)).of(starts, ends)
    order = np.lexsort((hashes, text))
    again = (np.diff(text[order]) == 0) & (hashes[order][1:] == hashes[order][:-1])
    return np.bincount(text[order][1:][again], minlength=len(offsets) - 1)


def measure(texts: pa.Array, window: int = 8) -> dict[str, np.ndarray]:
    """The counts named in ``MEASURES`` for each text of a slice.

    ``n_repeat_words`` counts words inside repeats of at least ``window`` words.
    """
    data, offsets = text_bytes(texts)
    n = len(offsets) - 1
    words = Words(data, offsets)
    text = words.text_of()
    characters = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=characters[1:])
    symbols = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum(_IS_SYMBOL[data], out=symbols[1:])
    hashes = RunHashes(byte_codes(data)).of(words.starts, words.ends)
    # A text's number goes into its words, so no repeat is seen across texts.
    longest = repeat_lengths(hashes + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    spans = np.flatnonzero(longest >= window)
    cover = np.zeros(len(text) + 1, dtype=np.int64)
    np.add.at(cover, spans, 1)
    np.add.at(cover, spans + longest[spans], -1)
    covered = np.cumsum(cover[:-1]) > 0
    longest_repeat = np.zeros(n, dtype=np.int64)
    np.maximum.at(longest_repeat, text, longest)
    return {
        "n_words": words.counts,
        "word_chars": np.bincount(text, weights=characters[words.ends] - characters[words.starts], minlength=n),
        "n_symbols": symbols[offsets[1:]] - symbols[offsets[:-1]],
        "n_dup_lines": _repeated_lines(data, offsets, words) if len(data) else np.zeros(n),
        "n_repeat_words": np.bincount(text[covered], minlength=n),
        "longest_repeat": longest_repeat,
    }


def repetition_measures(text: Column, window: int = 8) -> Column:
    """A struct of ``MEASURES`` for each text; null and empty texts give zeros."""

    @F.arrow_udf(", ".join(f"{name} long" for name in MEASURES))
    def measured(texts: pa.Array) -> pa.Array:
        parts = [measure(part, window) for part in blocks(texts)]
        columns = [
            pa.array(np.concatenate([p[name] for p in parts]).astype(np.int64) if parts else [], pa.int64())
            for name in MEASURES
        ]
        return pa.StructArray.from_arrays(columns, names=list(MEASURES))

    return measured(text)


def judge_repetition(
    documents: DataFrame,
    least_words: int = 20,
    most_repeated_percent: int = 30,
    most_repeated_run: int = 200,
    free_run: int = 50,
    most_run_percent: int = 10,
) -> DataFrame:
    """Measures and verdict for every document, one row per input row.

    ``base_failed``: fewer than ``least_words`` words, or more than
    ``most_repeated_percent`` of the words inside repeats. ``kept`` also asks
    that no single repeat is longer than ``most_repeated_run`` words, nor, beyond
    ``free_run`` words, than ``most_run_percent`` of the text.
    Null and empty texts have no words and fail. Other columns are ignored.
    """
    rows = documents.select("doc_id", repetition_measures(F.col("text")).alias("m")).select("doc_id", "m.*")
    failed = (F.col("n_words") < least_words) | (
        100 * F.col("n_repeat_words") > most_repeated_percent * F.col("n_words")
    )
    longest = F.col("longest_repeat")
    short = (longest <= free_run) | (100 * longest <= most_run_percent * F.col("n_words"))
    return rows.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (longest <= most_repeated_run) & short
    )


def judge_repetition_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repetition measures and verdict for every document."""
    return judge_repetition(spark.read.parquet(f"{sf_dir}/documents.parquet"))
