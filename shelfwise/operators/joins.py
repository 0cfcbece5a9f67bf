"""Join helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) that is shipped whole to every task.  Above it
# a join is left to the planner, which shuffles both sides on the key (with
# adaptive skew splitting) instead.
BROADCAST_MAX_ROWS = 2_000_000
_BROADCAST_CONF = "shelfwise.broadcast.maxRows"


def bounded_broadcast(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """``broadcast(df)`` when ``df`` provably has at most ``max_rows`` rows.

    The bound is checked with a ``limit(max_rows + 1).count()``, which stops
    reading as soon as the bound is exceeded.  Otherwise ``df`` is returned
    unhinted and the join falls back to a shuffle join.  Every call checks
    again, as the table may have grown.
    """
    if max_rows is None:
        max_rows = int(df.sparkSession.conf.get(_BROADCAST_CONF, str(BROADCAST_MAX_ROWS)))
    small = df.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(df) if small else df
