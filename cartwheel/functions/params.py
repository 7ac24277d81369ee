"""Lookups in the open key/value parameter bag of an event.

The bag is an array of (key, typed value) structs, not a map: a key may
repeat. Lookups find the key's position in the array of keys and take the
same position from the array of one value slot. Written this way, the scan
reads only the key leaf and the one value leaf it needs (nested schema
pruning), not the whole bag with its long page URLs.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _leaf(params: str, path: str) -> Column:
    return F.col(f"{params}.{path}")


def key_count(key: str, params: str = "event_params") -> Column:
    """How many elements of the bag carry ``key``; NULL when the bag is NULL."""
    return F.size(F.filter(_leaf(params, "key"), lambda k: k == F.lit(key)))


def param_first(key: str, slot: str, params: str = "event_params") -> Column:
    """Value in ``slot`` of the first element named ``key``; NULL when absent."""
    pos = F.array_position(_leaf(params, "key"), F.lit(key))
    return F.when(pos > 0, F.element_at(_leaf(params, f"value.{slot}"), pos.cast("int")))


def param_int(key: str, params: str = "event_params", unique: bool = True) -> Column:
    """Integer slot of parameter ``key``; NULL when absent or not integer-valued.

    With ``unique`` a row holding the key more than once fails the job, as a
    scalar lookup of an ambiguous key must.
    """
    value = param_first(key, "int_value", params)
    if not unique:
        return value
    return F.when(
        key_count(key, params) > 1,
        F.raise_error(F.lit(f"event parameter '{key}' occurs more than once in one event")),
    ).otherwise(value)


def param_string(key: str, params: str = "event_params") -> Column:
    """String slot of parameter ``key`` (first occurrence); NULL when absent."""
    return param_first(key, "string_value", params)


def has_int_param(key: str, value: int, params: str = "event_params") -> Column:
    """True when some element named ``key`` holds ``value`` in its integer slot."""
    pairs = F.arrays_zip(_leaf(params, "key").alias("k"), _leaf(params, "value.int_value").alias("v"))
    return F.coalesce(F.exists(pairs, lambda p: (p["k"] == F.lit(key)) & (p["v"] == F.lit(value))), F.lit(False))


def page_path(params: str = "event_params") -> Column:
    """Page of the first ``page_location`` parameter, cut before its first '?' or '#'."""
    location = param_first("page_location", "string_value", params)
    return F.when(location.isNotNull(), F.regexp_extract(location, r"^([^?#]*)", 1))
