"""Deterministic salting that distributes rows across tasks and is safe to retry after executor loss."""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, spark_partition_id, xxhash64


def deterministic_salt(df: DataFrame) -> Column:
    """Return a 64-bit salt per row, for splitting a skewed key across tasks.

    A random number or row counter would change when a failed task is retried, causing the shuffle to drop or
    duplicate rows. A row's values, partition ID and file row index are stable across attempts. The last two
    ensure that even identical rows are distributed.
    """
    return xxhash64(*df.columns, spark_partition_id(), _file_row_index(df))


def _file_row_index(df: DataFrame) -> Column:
    """Return each row's index in its Parquet file, or 0 for rows not read from one, such as aggregates."""
    try:
        row_index = df.metadataColumn("_metadata")["row_index"]
        # Selecting the column is the only way to check whether the file format provides it.
        df.select(row_index)
    except AnalysisException:
        return lit(0)
    return row_index
