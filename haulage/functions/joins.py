"""Joins whose keys may be very unequal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is crowded if it has more than one in so many of all rows. So there are never more crowded keys than that.
SHARES = 1000


def join_crowded(rows: DataFrame, lookup: DataFrame, key: str, times: str, total: int) -> DataFrame:
    """``rows`` joined with the one row that ``lookup`` has for each ``key``.

    ``times`` is a column of ``lookup`` that says how many rows have the key,
    ``total`` the number of rows. Rows with a crowded key stay where they
    are, since a few keys can be broadcast; only the others are shuffled.
    """
    crowded = F.col(times) > max(total // SHARES, 1)
    few = F.broadcast(lookup.where(crowded).drop(times))
    others = rows.join(few.select(key), key, "left_anti").join(lookup.where(~crowded).drop(times), key)
    return rows.join(few, key).unionByName(others)
