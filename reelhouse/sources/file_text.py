"""CSV files that arrive as text in a column, one row per file.

Records end at a line feed outside quotes. Fields are separated by commas and
may stand in double quotes, with inner quotes doubled; a backslash is an
ordinary character and NULL a word. All of it is done by regular expressions
that never step back, so a record of any length takes time in proportion to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text without quotes, and whole quoted stretches; a doubled quote is the end of one and the start of the next.
RECORD = r'((?:[^"\n]++|"[^"]*+")++(?:\n|\z)|\n)'
FIELD = r',((?:[^",\n]++|"[^"]*+")*+)'


def records_of(content: Column) -> Column:
    """The records of a file as text, its header first."""
    return F.regexp_extract_all(content, F.lit(RECORD), F.lit(1))


def fields_of(record: Column) -> Column:
    """The fields of a record, without their quotes."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD), F.lit(1))
    return F.transform(raw, lambda f: F.when(
        f.startswith('"'), F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f))


def read_records(files: DataFrame, content_col: str = "content") -> DataFrame:
    """One row per record after each file's header: the other columns of ``files``, ``fields`` and ``n_fields``.

    A file is one value of a column, which Spark limits to 2 GB, so its records
    are a bounded part of a task. Files without a record after the header give no rows.
    """
    rest = [c for c in files.columns if c != content_col]
    records = files.select(*rest, F.posexplode(records_of(F.col(content_col))).alias("at", "record")).where("at > 0")
    return (records.select(*rest, fields_of(F.col("record")).alias("fields"))
            .withColumn("n_fields", F.size("fields")))


def field(position: int) -> Column:
    """A field by its position from 0; one that is missing at the end of a record counts as empty."""
    return F.coalesce(F.get("fields", F.lit(position)), F.lit(""))
