"""Benchmark decontamination: find and cut benchmark text out of training documents.

All test items are read into one generalised suffix automaton, whose states
stand for the runs of words that occur in them. Reading a document word by word
then gives, at every word, the length of the longest run ending there that also
occurs in an item. Runs as long as the window are hits.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Words are runs of digits, letters and all characters beyond ASCII; A-Z count as a-z.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Every other ASCII byte becomes a space, A-Z become a-z.
_NORMAL_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)

# The automaton is sent to every executor, so the items' total size is checked.
MOST_ITEM_BYTES = 64_000_000


def normal_words(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8; none for null."""
    return (text or "").encode("utf-8", "replace").translate(_NORMAL_BYTES).split()


class ItemAutomaton:
    """Suffix automaton of the words of benchmark items.

    A window is ``window`` consecutive words of an item, or a whole item that
    has fewer words.
    """

    def __init__(self, items: list[tuple[str, str]], window: int = 10) -> None:
        self.window = window
        self.numbers: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        # Items whose windows a state ends, by the window's length.
        self.ended: dict[int, dict[int, set[str]]] = {}
        texts = [(item, normal_words(text)) for item, text in items]
        for _, words in texts:
            last = 0
            for word in words:
                last = self._extend(last, self.numbers.setdefault(word, len(self.numbers)))
        self.least = min([window, *(len(words) for _, words in texts if words)])
        for item, words in texts:
            size = min(window, len(words))
            state = 0
            for i, word in enumerate(words):
                state = self.next[state][self.numbers[word]]
                if i + 1 >= size:
                    top = self._shortest_with(state, size)
                    self.ended.setdefault(top, {}).setdefault(size, set()).add(item)

    def _extend(self, last: int, word: int) -> int:
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._split(last, word, known)
        state = self._state(self.length[last] + 1, {}, 0)
        at = last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = state
            at = self.link[at]
        if at >= 0:
            target = self.next[at][word]
            self.link[state] = (
                target if self.length[target] == self.length[at] + 1 else self._split(at, word, target)
            )
        return state

    def _state(self, length: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.length) - 1

    def _split(self, at: int, word: int, target: int) -> int:
        """Give the shorter runs of ``target`` a state of their own."""
        copy = self._state(self.length[at] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while at >= 0 and self.next[at].get(word) == target:
            self.next[at][word] = copy
            at = self.link[at]
        return copy

    def _shortest_with(self, state: int, size: int) -> int:
        """The state of the last ``size`` words of a longer run."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def hits(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Word spans (end exclusive) inside windows, in order and apart, and the items of these windows."""
        numbers = list(map(self.numbers.get, words))
        following, link, length, least = self.next, self.link, self.length, self.least
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        state = matched = 0
        for i, word in enumerate(numbers):
            if word is None:
                state = matched = 0
                continue
            target = following[state].get(word)
            while target is None and state:
                state = link[state]
                matched = length[state]
                target = following[state].get(word)
            if target is None:
                continue
            state = target
            matched += 1
            if matched >= least:
                self._collect(state, matched, i + 1, spans, items)
        return spans, items

    def _collect(self, state: int, matched: int, end: int, spans: list, items: set[str]) -> None:
        longest = 0
        while state > 0:
            for size, found in self.ended.get(state, {}).items():
                if size <= matched:
                    longest = max(longest, size)
                    items |= found
            state = self.link[state]
            matched = self.length[state]
        if longest:
            start = end - longest
            while spans and spans[-1][1] >= start:
                start = min(start, spans.pop()[0])
            spans.append((start, end))


def read_items(benchmark: DataFrame, window: int = 10) -> ItemAutomaton:
    """Automaton of a benchmark table (item_id, text), whose size is checked first.

    Items without words never match. Repeated ids count as one item.
    """
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > MOST_ITEM_BYTES:
        raise ValueError(f"the items hold {size} bytes, over {MOST_ITEM_BYTES}; check one part of them at a time")
    rows = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text").collect()
    return ItemAutomaton([(r[0], r[1]) for r in rows], window)


_FOUND = "n_words long, n_hit long, items array<string>"


def benchmark_hits(spark: SparkSession, text: Column, automaton: ItemAutomaton) -> Column:
    """Struct of word count, words inside windows and the sorted items found, for each text."""
    shared = spark.sparkContext.broadcast(automaton)

    @F.arrow_udf(_FOUND)
    def found(texts: pa.Array) -> pa.Array:
        columns: tuple[list, list, list] = ([], [], [])
        for text in texts:
            words = normal_words(text.as_py())
            spans, items = shared.value.hits(words)
            for column, value in zip(columns, (len(words), sum(b - a for a, b in spans), sorted(items))):
                column.append(value)
        kinds = (pa.int64(), pa.int64(), pa.list_(pa.string()))
        return pa.StructArray.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds)], names=["n_words", "n_hit", "items"]
        )

    return found(text)


def find_contamination(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Benchmark passages in every document, one row per input row.

    Null and empty texts have no words and no hits.
    """
    spark = documents.sparkSession
    automaton = read_items(benchmark, window)
    rows = documents.select("doc_id", benchmark_hits(spark, F.col("text"), automaton).alias("found"))
    return rows.select("doc_id", "found.*").withColumn("contaminated", F.col("n_hit") > 0)


def cut_text(text: str, automaton: ItemAutomaton, most_percent: int) -> str | None:
    """The text without its benchmark passages; None when they cover too much of it."""
    spans, _ = automaton.hits(normal_words(text))
    if not spans:
        return text
    at = [m.span() for m in re.finditer(WORD, text)]
    if 100 * sum(b - a for a, b in spans) > most_percent * len(at):
        return None
    kept, end = [], 0
    for a, b in spans:
        kept.append(text[end : at[a][0]])
        end = at[b - 1][1]
    return "".join([*kept, text[end:]])


def remove_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, most_percent: int = 50
) -> DataFrame:
    """Documents without benchmark passages.

    Passages are cut out of the text; a document of which they cover more than
    ``most_percent`` of the words is dropped. Cutting may join words into a new
    window, so a text is cut until nothing is found. Other documents, also
    those with a null or empty text, stay as they are. All columns are kept.
    """
    shared = documents.sparkSession.sparkContext.broadcast(read_items(benchmark, window))

    def cut_until_clean(text: str) -> str | None:
        while True:
            shorter = cut_text(text, shared.value, most_percent)
            if shorter is None or shorter == text:
                return shorter
            text = shorter

    @F.arrow_udf("text string, dropped boolean")
    def cleaned(texts: pa.Array) -> pa.Array:
        before = texts.to_pylist()
        after = [None if t is None else cut_until_clean(t) for t in before]
        dropped = [t is not None and a is None for t, a in zip(before, after)]
        return pa.StructArray.from_arrays(
            [pa.array(after, pa.string()), pa.array(dropped, pa.bool_())], names=["text", "dropped"]
        )

    others = [c for c in documents.columns if c != "text"]
    # Else Spark would run the function a second time, in a process of its own, for the filter on its result.
    new = cleaned.asNondeterministic()(F.col("text"))
    holder = "cleaned_" + "_".join(["text", *others])
    rows = documents.withColumn(holder, new).where(~F.col(f"`{holder}`.dropped"))
    return rows.select(*(F.col(f"`{holder}`.text").alias("text") if c == "text" else F.col(f"`{c}`") for c in documents.columns))


def find_contamination_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hits of the benchmark table in every document, with a digest of the items found."""
    found = find_contamination(
        spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        "contaminated",
    )
