"""Name dictionaries and duplicate detection under case- and accent-blind comparison.

Names are grouped with the ``UNICODE_CI_AI`` collation: ``Director`` and
``director`` (or ``Pathé`` and ``PATHE``) form one group, while trailing
spaces still count. Each group is represented by its smallest spelling in
code-point order. Exact duplicates are removed with a binary ``distinct``
first, so the collated grouping sees each spelling once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.numbering import number_rows

CASE_ACCENT_BLIND = "UNICODE_CI_AI"


def blind(c: Column) -> Column:
    """The value under case- and accent-blind comparison."""
    return F.collate(c, CASE_ACCENT_BLIND)


def binary(c: Column) -> Column:
    """The value back under plain code-point comparison."""
    return F.collate(c, "UTF8_BINARY")


def build_dictionary(names: DataFrame, name_col: str, id_col: str, out_name: str,
                     id_type: str = "int") -> DataFrame:
    """(id_col, out_name): one row per case/accent-blind group of non-NULL names.

    The name is the group's smallest spelling; ids run 1..n in code-point
    order of that name.
    """
    spellings = names.select(F.col(name_col).alias("_n")).where(F.col("_n").isNotNull()).distinct()
    groups = spellings.groupBy(blind(F.col("_n")).alias("_k")).agg(F.min(binary(F.col("_n"))).alias(out_name))
    numbered = number_rows(groups.select(out_name), out_name, id_col)
    return numbered.select(F.col(id_col).cast(id_type).alias(id_col), out_name)


def lookup_blind(df: DataFrame, name_col: str, dictionary: DataFrame, dict_name: str,
                 dict_id: str) -> DataFrame:
    """Attach ``dict_id`` to ``df`` by case/accent-blind equality of names (left join)."""
    d = dictionary.select(F.col(dict_id), blind(F.col(dict_name)).alias("_dict_key"))
    joined = df.join(d, blind(F.col(name_col)) == F.col("_dict_key"), "left")
    return joined.drop("_dict_key")


def duplicate_name_groups(pairs: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """Pairs (id, name) whose blind name group holds at least two distinct ids.

    Adds group_name (smallest spelling), id_count and survivor_id (smallest id).
    """
    distinct_pairs = pairs.select(id_col, name_col).where(F.col(name_col).isNotNull()).distinct()
    keyed = distinct_pairs.withColumn("_k", blind(F.col(name_col)))
    groups = keyed.groupBy("_k").agg(
        F.min(binary(F.col(name_col))).alias("group_name"),
        F.count_distinct(id_col).alias("id_count"),
        F.min(id_col).alias("survivor_id"),
    ).where(F.col("id_count") >= 2)
    return keyed.join(groups, "_k").drop("_k")

