"""Exact money arithmetic.

Amounts arrive as doubles with more than two decimals. Summing doubles depends
on addition order, so amounts are cast to a fixed-scale decimal (the cast
keeps the shortest decimal form of each double), summed exactly, divided in
decimal, rounded half away from zero and only then turned back into doubles.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Fixed-point type for one amount: 18 integer digits, 10 decimals.
MONEY = T.DecimalType(28, 10)
_COUNT = T.DecimalType(20, 0)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: str | Column) -> Column:
    """One amount as an exact decimal."""
    return _col(c).cast(MONEY)


def round_money(c: str | Column, places: int = 2) -> Column:
    """Round an exact decimal half away from zero and return a double."""
    return F.round(_col(c), places).cast(T.DoubleType())


def safe_divide(num: str | Column, den: str | Column) -> Column:
    """num / den, NULL when den is 0 or NULL (never an error)."""
    return F.try_divide(_col(num), _col(den))


def safe_mean(total: str | Column, count: str | Column, places: int = 2) -> Column:
    """round(total / count) in decimal; NULL when count is 0 or NULL."""
    return round_money(F.try_divide(_col(total), _col(count).cast(_COUNT)), places)


def pct(part: str | Column, whole: str | Column, places: int = 2) -> Column:
    """round(100 * part / whole) for two counts; NULL when whole is 0 or NULL.

    The division is done in decimal, so exact half-way results round away from
    zero instead of landing on either side of the half in binary floating point.
    """
    num = _col(part).cast(_COUNT) * F.lit(100)
    return round_money(F.try_divide(num, _col(whole).cast(_COUNT)), places)


def money_share_pct(part: str | Column, whole: str | Column) -> Column:
    """Share of an amount in a total in percent, rounded once to two places; NULL when the total is 0 or NULL.

    Dividing decimals of this size would cut the quotient before it is rounded,
    so both amounts are turned into whole numbers of their last place first.
    """
    last_place = F.lit(10**10).cast("decimal(11,0)")
    units = lambda c: (_col(c).cast("decimal(26,10)") * last_place).cast("decimal(38,0)")
    twice = F.abs(units(whole)) * F.lit(2).cast("decimal(1,0)")
    # Half a unit more before whole-number division rounds half away from zero.
    above = F.abs(units(part)) * F.lit(20_000).cast("decimal(5,0)") + F.abs(units(whole))
    hundredths = F.floor(F.try_divide(above - above % F.nullif(twice, F.lit(0).cast("decimal(1,0)")), twice))
    return (hundredths * F.signum(_col(part)) * F.signum(_col(whole))).cast("double") / 100
