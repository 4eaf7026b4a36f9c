"""Read input tables from a data directory, where each table is a file or directory named `NAME.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse import schemas
from tillhouse.sources.filesystem import StorageDirectory

INPUT_SCHEMAS = {
    **{f"src_{name}": schema for name, schema in schemas.SHOP_TABLES.items()},
    **{
        spec.name: spec.schema
        for spec in (*schemas.RAW_TABLE_SPECS.values(), schemas.LOAD_STATE)
    },
    "order_feed": schemas.ORDER_FEED,
    "customer_signups": schemas.CUSTOMER_SIGNUPS,
    "order_extract": schemas.ORDER_EXTRACT,
}


def get_input_path(data_dir: str, table: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{table}.parquet"


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[table]).parquet(
        get_input_path(data_dir, table)
    )


def read_inputs(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read several input tables and return them in the given order."""
    return [read_input(spark, data_dir, table) for table in tables]


def read_sales(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the source orders and order items."""
    return read_inputs(spark, data_dir, "src_orders", "src_order_items")


def read_raw_layer(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the four raw tables, keyed by name."""
    return {
        spec.name: read_input(spark, data_dir, spec.name)
        for spec in schemas.RAW_TABLE_SPECS.values()
    }


def read_input_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    path = get_input_path(data_dir, table)
    # The streaming file source rejects a path to a single file, but accepts a glob that matches only that file.
    source_path = (
        path
        if StorageDirectory(spark, path).exists()
        else get_input_path(data_dir, "{" + table + "}")
    )
    # The default maxFileAge skips files written more than a week before the newest file.
    return (
        spark.readStream.schema(INPUT_SCHEMAS[table])
        .option("maxFileAge", "36500d")
        .parquet(source_path)
    )
