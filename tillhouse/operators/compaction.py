"""Small file compaction for frequently written tables."""

from pyspark.sql.functions import col

from tillhouse.sources.filesystem import normalize_path
from tillhouse.sources.table import Table

SMALL_FILE_BYTES = 16 << 20
MAX_SMALL_FILES = 32


def compact_small_files(table: Table) -> None:
    """Compact small files once there are more than `MAX_SMALL_FILES`. Table contents and large files are unchanged."""
    base_version = table.current()
    if len(base_version.paths) <= MAX_SMALL_FILES:
        return
    listing = (
        table.spark.read.format("binaryFile")
        .load(list(base_version.paths))
        .filter(col("length") < SMALL_FILE_BYTES)
    )
    small_files = [
        normalize_path(path)
        for (path,) in listing.select("_metadata.file_path").collect()
    ]
    if len(small_files) > MAX_SMALL_FILES:
        table.rewrite_files(
            base_version,
            small_files,
            added=table.read_paths(small_files).hint("rebalance"),
        )
