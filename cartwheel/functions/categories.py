"""Product line rules shared by every product analysis."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Category placeholder values folded into one label, compared exactly.
MISSING_CATEGORIES = ["", "(not set)"]
# Any casing of this label is also folded.
UNCATEGORIZED_LOWER = "uncategorized items"
UNCATEGORIZED = "Uncategorized"
NOT_SET = "(not set)"


def normalize_category(c: str | Column = "item_category") -> Column:
    """Fold missing and placeholder categories into 'Uncategorized'; keep others verbatim."""
    cat = F.col(c) if isinstance(c, str) else c
    missing = cat.isNull() | cat.isin(*MISSING_CATEGORIES) | (F.lower(cat) == F.lit(UNCATEGORIZED_LOWER))
    return F.when(missing, F.lit(UNCATEGORIZED)).otherwise(cat)


def valid_line(
    item_id: str | Column = "item_id",
    item_name: str | Column = "item_name",
    item_revenue: str | Column = "item_revenue",
) -> Column:
    """A sold line: id present, a real name, positive revenue (NULLs fail)."""
    item_id, item_name, item_revenue = (F.col(c) if isinstance(c, str) else c for c in (item_id, item_name, item_revenue))
    return F.coalesce(
        item_id.isNotNull()
        & item_name.isNotNull()
        & (item_name != F.lit(NOT_SET))
        & (item_revenue > 0),
        F.lit(False),
    )
