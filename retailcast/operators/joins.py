"""Joins to small sides: broadcast only behind a measured size bound.

A side is broadcast only after counting it (with a limit, so the count stops
early on a big side). Beyond the bound the join is left to a shuffle, where
adaptive execution can still split skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fits_broadcast(small: DataFrame, max_rows: int) -> bool:
    """True if the side has at most ``max_rows`` rows."""
    return small.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(small: DataFrame, max_rows: int, bound: DataFrame | None = None) -> DataFrame:
    """The side with a broadcast hint if it is proven small, else unchanged.

    ``bound`` is a cheaper frame with at least as many rows as ``small`` (for
    example the dimension table a derived side has one row per); counting it
    avoids computing ``small`` twice.
    """
    return F.broadcast(small) if fits_broadcast(small if bound is None else bound,
                                                max_rows) else small

