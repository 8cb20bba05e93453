"""Join helpers that keep the big side from shuffling when the small side is provably small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup, in bytes by Spark's own statistics, that is copied to every executor. A session can
# set its own bound with the setting below.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
BROADCAST_BYTES_SETTING = "shelfscope.broadcastMaxBytes"


def fits_broadcast(lookup: DataFrame, max_bytes: int | None = None) -> bool:
    """True when the optimised plan of ``lookup`` makes at most ``max_bytes`` (the session's bound by default).

    The size comes from the files' sizes and the columns kept, so asking starts no job.
    """
    if max_bytes is None:
        max_bytes = int(lookup.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))
    size = lookup._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(size)) <= max_bytes


def bounded_broadcast(lookup: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """Mark ``lookup`` for broadcast only if it is known to be small.

    Above the bound the lookup is returned unmarked: Spark then shuffles both sides on the join keys
    (sort-merge join), and adaptive execution splits skewed key partitions at run time.
    """
    return F.broadcast(lookup) if fits_broadcast(lookup, max_bytes) else lookup
