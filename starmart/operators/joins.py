"""Lookup joins of a large frame against a small, size-checked dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) that is shipped whole to every task.  Lookup lists
# and calendars are far below it; above it the join falls back to a shuffle.
MAX_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``dim`` for broadcast only if it has at most ``max_rows`` rows.

    The count stops after ``max_rows + 1`` rows, so checking a large frame costs
    little.  Beyond the bound the frame is returned unmarked and Spark plans a
    shuffle join (AQE may still demote it to a broadcast at run time).
    """
    if dim.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(dim)
    return dim


def lookup(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
           take: dict[str, str], how: str = "left", checked: bool = False,
           max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Attach columns of ``dim`` to ``fact`` by exact equality of one key.

    ``take`` maps a ``dim`` column to its name in the result, so a dimension
    can be joined in several roles (origin and destination airport).  A miss
    leaves the taken columns null under ``how='left'`` and drops the row under
    ``how='inner'``.  The lookup key must be unique in ``dim`` or fact rows
    multiply; the star checks verify that before any store.

    Only the key and the taken columns are shipped.  For a lookup read from
    files, Spark's planner sizes it from file statistics and broadcasts it
    when it is under ``spark.sql.autoBroadcastJoinThreshold`` (a shuffle join
    otherwise).  A dimension derived from the fact itself (the calendar) has
    no such statistics; pass ``checked=True`` to count it against ``max_rows``
    before broadcasting it.
    """
    key_alias = f"__lookup_{fact_key}"
    side = dim.select(F.col(dim_key).alias(key_alias),
                      *[F.col(src).alias(dst) for src, dst in take.items()])
    if checked:
        side = bounded_broadcast(side, max_rows)
    joined = fact.join(side, F.col(fact_key) == F.col(key_alias), how)
    return joined.drop(key_alias)


