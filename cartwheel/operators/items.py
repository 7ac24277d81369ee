"""Item lines of export events.

Items are unnested with ``inline(arrays_zip(...))`` over just the item fields
a job uses, so the scan reads only those leaves of the nested item struct.
Empty and NULL item lists give no lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.categories import normalize_category, valid_line

ITEM_FIELDS = ["item_id", "item_name", "item_category", "price", "quantity", "item_revenue"]


def explode_items(events: DataFrame, fields: list[str], keep: list[str], position: bool = False) -> DataFrame:
    """One row per element of ``items`` with the chosen item fields and event columns.

    With ``position`` a 1-based ``line_no`` gives the element's place in its list.
    """
    arrays = [F.col(f"items.{f}").alias(f) for f in fields]
    if position:
        # The length of one leaf array is the list length, and keeps the scan pruned.
        n = F.size(F.col(f"items.{fields[0]}"))
        arrays.append(F.when(n > 0, F.sequence(F.lit(1), n)).alias("line_no"))
    zipped = F.arrays_zip(*arrays)
    out = events.select(*keep, F.inline(zipped))
    if position:
        out = out.withColumn("line_no", F.col("line_no").cast("int"))
    return out.select(*keep, *fields, *(["line_no"] if position else []))


def sold_lines(purchase_events: DataFrame, keep: list[str], fields: list[str] | None = None, position: bool = False) -> DataFrame:
    """Valid sold lines of purchase events, with the category folded.

    A line is valid with an id, a name other than '(not set)' and positive
    revenue; NULLs fail each test.
    """
    fields = fields or ITEM_FIELDS
    needed = list(dict.fromkeys([*fields, "item_id", "item_name", "item_revenue"]))
    lines = explode_items(purchase_events, needed, keep, position)
    lines = lines.where(valid_line())
    if "item_category" in needed:
        lines = lines.withColumn("item_category", normalize_category("item_category"))
    return lines
