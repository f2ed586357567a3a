"""Helpers that read the test tables and turn results into plain rows."""

import os


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (and the small ``odd`` copy)."""
    return os.environ["TEST_DATA_DIR"]


def rows_of(df):
    return [r.asDict(recursive=True) for r in df.collect()]


def read_pandas_rows(folder, table):
    import pyarrow.parquet as pq
    return pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist()
