"""Calendar fields derived from an integer month index (0 = January of a base year)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def period_year(c: Column | str, base_year: int = 2013) -> Column:
    """Calendar year of a month index; floor division, so index -1 is the year before."""
    return (F.floor(_col(c) / F.lit(12)) + F.lit(base_year)).cast("bigint")


def period_month(c: Column | str) -> Column:
    """Month of the year, 0 (January) to 11, also for negative indexes."""
    return F.pmod(_col(c), F.lit(12)).cast("bigint")


def period_start(c: Column | str, base_year: int = 2013) -> Column:
    """Midnight of the first day of the indexed month, as TIMESTAMP_NTZ."""
    return F.make_timestamp_ntz(period_year(c, base_year), period_month(c) + 1, F.lit(1),
                                F.lit(0), F.lit(0), F.lit(0))


def month_index_of_date(d: Column | str, base_year: int = 2013) -> Column:
    """Month index of a calendar day."""
    d = _col(d)
    return ((F.year(d) - F.lit(base_year)) * 12 + F.month(d) - 1).cast("bigint")


def written_day(text: str, pattern: str = "dd.MM.yyyy") -> Column:
    """The day that a text names in the form dd.mm.yyyy; null if it is no real day or is
    written in another way."""
    shaped = F.col(text).rlike(r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}$")
    return F.when(shaped, F.try_to_date(F.col(text), pattern))
