"""Read corpus tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.inputs import get_input_path


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the following tables, including any additional columns:

    - `documents`: doc_id, text, lang, source
    - `labels`: doc_id, quality and toxic (0 or 1), for a subset of the documents
    - `benchmark`: item_id, text
    - `conversations`: conv_id, turn, role, text
    """
    return spark.read.parquet(get_input_path(data_dir, table_name))
