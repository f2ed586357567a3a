"""Current version per key.

Picking the latest record of each key is written as one grouped ``max`` over
a struct whose fields are the ordering columns followed by every other
column. Struct comparison is field by field with NULL lowest and text in
code-point order, which is exactly the tie-break order. Because ``max`` is an
ordinary aggregate, Spark computes it partially before the shuffle: a key
that holds a third of all rows is reduced to one row per map task instead of
landing in a single reducer, as a window over the key would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row greatest in ``order``, then in the remaining columns.

    The remaining columns are compared in table order, so rows that are still
    tied are identical and the result does not depend on arrival order.
    Output columns keep the input order.
    """
    keys = list(keys)
    order = list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*[F.col(c) if c in keys else F.col("_best").getField(c).alias(c)
                         for c in df.columns])
