"""Positions of pattern matches in texts, with SQL functions only.

Time grows little faster than the number of matches and the length of the text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "array<struct<start:int,end:int,value:string>>"
# Characters of the slices in which long texts are cut.
SLICE = 1000


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, also where ``use`` needs it for every element of an array."""
    return F.transform(F.array(value), use)[0]


def running(values: Column, combine: Callable[[Column, Column], Column], start: int = 0) -> Column:
    """For each place of an array of integers, all values up to it combined, such as their sum.

    Adding to an array copies it, so values are combined in blocks whose number
    and length are about the root of the array's length, and blocks then likewise.
    """
    begin = F.array(F.lit(start)).cast("array<int>")
    fold = lambda block: F.aggregate(block, begin, lambda done, v: F.concat(done, F.array(combine(F.element_at(done, -1), v))))

    def in_blocks(all_values: Column) -> Column:
        length = F.greatest(F.ceil(F.sqrt(F.size(all_values))), F.lit(1)).cast("int")
        firsts = F.sequence(F.lit(1), F.greatest(F.size(all_values), F.lit(1)), length)
        return F.transform(firsts, lambda first: fold(F.slice(all_values, first, length)))

    def join(blocks: Column) -> Column:
        before = fold(F.transform(blocks, lambda block: F.element_at(block, -1)))
        add = lambda done: lambda block, i: F.transform(
            F.slice(block, F.lit(2), F.size(block) - 1), lambda v: combine(F.get(done, i), v)
        )
        return with_value(before, lambda done: F.flatten(F.transform(blocks, add(done))))

    return with_value(with_value(values, in_blocks), join)


def match_spans(text: Column, pattern: str, group: int = 0) -> Column:
    """Start and end (exclusive, in code points) of each match from left to right, and one group's text.

    The text between the matches gives their positions. Texts without a match
    get an empty array.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), 0)
    parts = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
        F.transform(found, F.length).alias("length"),
        F.regexp_extract_all(text, F.lit(pattern), group).alias("value"),
    )

    def spans(matched: Column) -> Column:
        ends = running(F.transform(matched, lambda p: p["gap"] + p["length"]), lambda a, b: a + b)
        return F.zip_with(
            matched,
            ends,
            lambda p, end: F.struct((end - p["length"]).alias("start"), end.alias("end"), p["value"].alias("value")),
        )

    # The piece after the last match has no match of its own.
    matched = F.filter(parts, lambda p: p["length"].isNotNull())
    return F.when(text.rlike(pattern), with_value(matched, spans)).otherwise(F.array().cast(SPAN))


def replace_spans(text: Column, spans: Column, mark: str) -> Column:
    """The text with a mark in place of each span, spans being in order. Overlapping ones get one mark."""

    def cut(slices: Column, start: Column, end: Column) -> Column:
        first = F.floor(start / SLICE).cast("int")
        near = F.slice(slices, first + 1, F.floor(end / SLICE).cast("int") - first + 1)
        return F.substring(F.array_join(near, ""), start % SLICE + 1, end - start)

    def pieces(known: Column) -> Column:
        slices, spans, ends = known["slices"], known["spans"], known["ends"]
        # Up to each span, the text before it is done as far as the last end.
        done = lambda i: F.when(i > 0, F.get(ends, i - 1)).otherwise(0)
        piece = lambda span, i: F.when(
            span["start"] >= done(i), F.concat(cut(slices, done(i), span["start"]), F.lit(mark))
        ).otherwise("")
        rest = cut(slices, F.element_at(ends, -1), known["length"])
        return F.concat(F.array_join(F.transform(spans, piece), ""), rest)

    known = F.struct(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{SLICE}}}"), 0).alias("slices"),
        spans.alias("spans"),
        running(F.transform(spans, lambda s: s["end"]), F.greatest).alias("ends"),
        F.length(text).alias("length"),
    )
    return F.when(F.size(spans) > 0, with_value(known, pieces)).otherwise(text)
