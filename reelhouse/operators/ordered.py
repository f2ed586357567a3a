"""Per-key running aggregates that stay balanced when one key is hot.

``max_before`` answers, for every row, "what is the greatest ``value`` among
rows of the same key whose ``order`` is strictly smaller?". A window over the
key alone would put a hot key's rows in one task. Instead the order axis is
cut into fixed-width slices: the greatest value of each (key, slice) is a
small pre-aggregated table whose running maximum over earlier slices is cheap,
and the rows of one slice are finished with a window over (key, slice).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000


def max_before(df: DataFrame, keys: Sequence[str], order_micros: str, value: str, out: str,
               slice_width: int = HOUR_MICROS) -> DataFrame:
    """Add ``out`` = max(value) over rows of the same keys with a smaller ``order_micros``."""
    keys = list(keys)
    staged = df.withColumn("_slice", F.call_function("div", F.col(order_micros), F.lit(slice_width)))
    per_slice = staged.groupBy(*keys, "_slice").agg(F.max(value).alias("_slice_max"))
    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_slice.select(*keys, "_slice", F.max("_slice_max").over(earlier).alias("_prior_max"))
    inside = (Window.partitionBy(*keys, "_slice").orderBy(order_micros)
              .rangeBetween(Window.unboundedPreceding, -1))
    within = staged.withColumn("_within_max", F.max(value).over(inside))
    joined = within.join(prefix, on=keys + ["_slice"], how="left")
    return (joined.withColumn(out, F.greatest("_prior_max", "_within_max"))
            .drop("_slice", "_prior_max", "_within_max"))
