"""Digests that stand for whole rows, so that comparing rows does not shuffle their texts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_digest(df: DataFrame, cols: Sequence[str]) -> Column:
    """SHA-256 over the given plain columns. Every value carries its length, and NULL differs from all texts."""
    types = dict(df.dtypes)

    def part(name: str) -> Column:
        value = F.unix_micros(name) if types[name] == "timestamp" else F.col(name)
        text = value.cast("string")
        return F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*[part(c) for c in cols]), 256)
