"""Joins in which one key may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is heavy if it holds more than one in this many rows, so there are fewer heavy keys than this.
HEAVY_SHARE = 1000


def match(rows: DataFrame, table: DataFrame, on: list[str], uses: str = "uses") -> DataFrame:
    """Each of ``rows`` with its row of ``table``, which has one row per key; rows without one are left out.

    Column ``uses`` of ``table`` says how many of ``rows`` have the key.  The
    few heavy keys are broadcast, and only the others are shuffled, so no task
    gets all rows of a heavy key.  Both tables are read several times and
    should be stored.  Keys must not be null.
    """
    total = table.agg(F.sum(uses)).first()[0] or 0
    heavy = F.broadcast(table.where(F.col(uses) * HEAVY_SHARE > total).drop(uses))
    light = table.where(F.col(uses) * HEAVY_SHARE <= total).drop(uses)
    return rows.join(heavy, on).unionByName(rows.join(heavy.select(on), on, "left_anti").join(light, on))
