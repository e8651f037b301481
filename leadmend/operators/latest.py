"""Latest row per key, for logs that repeat rows and arrive out of order.

``max(struct(order..., payload...))`` is an ordinary aggregate: it is combined on
the map side before the shuffle, so a key with millions of log rows ships one
partial row per task, and exact repeats of a row cannot change the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list[str], payload: list[str],
                   count_distinct: str | None = None, count_name: str = "attempts") -> DataFrame:
    """One row per ``keys``: the ``order`` and ``payload`` columns of the greatest ``order`` tuple.

    Struct comparison is field by field with NULL lowest.  When ``count_distinct``
    is given, its number of distinct values per key is added as ``count_name``.
    """
    carried = list(dict.fromkeys(order + payload))
    aggs = [F.max(F.struct(*[F.col(c) for c in carried])).alias("_latest")]
    if count_distinct:
        aggs.append(F.count_distinct(count_distinct).alias(count_name))
    grouped = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col(f"_latest.{c}").alias(c) for c in carried]
    if count_distinct:
        cols.append(F.col(count_name))
    return grouped.select(*cols)
