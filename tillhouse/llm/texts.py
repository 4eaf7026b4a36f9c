"""Helpers for processing full texts on executors in size-bounded slices of Arrow batches.

A slice holds at least one document, so task memory scales with the larger of the slice size and the longest text.
"""

import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.arrays import sizes_to_offsets, hash_spans, run_offsets

SLICE_BYTES = 1 << 18
# Spark defaults to 64 MB Arrow batches, and the JVM and the Python worker each hold several copies off-heap.
MIN_BATCH_BYTES = 4 << 20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
SPACE = ord(" ")
# Lowercases A-Z and replaces tabs and line breaks with spaces.
CASE_FOLD_TABLE = bytes.maketrans(
    f"{string.ascii_uppercase}\t\n\v\f\r".encode(),
    f"{string.ascii_lowercase}     ".encode(),
)

# Columns that an operator passes through to its output.
PassthroughColumns = Sequence[Column | str]


@dataclass(frozen=True)
class Words:
    """A batch of texts split into words. Text i has word indices from `bounds[i]` to `bounds[i + 1]`, exclusive."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.lengths)


@dataclass(frozen=True)
class Texts:
    """A batch of texts in one UTF-8 buffer, each followed by a space. Text i starts at offset `bounds[i]`."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Build the buffer from a string or binary column, treating nulls as empty strings."""
        empty = pa.scalar(b"", pa.large_binary())
        space = pa.scalar(b" ", pa.large_binary())
        terminated = pc.binary_join_element_wise(
            column.cast(pa.large_binary()).fill_null(empty), empty, space
        )
        bounds = sizes_to_offsets(pc.binary_length(terminated).to_numpy())
        return cls(np.frombuffer(terminated.buffers()[2], np.uint8, bounds[-1]), bounds)

    def translated(self, table: bytes) -> np.ndarray:
        """Return the bytes mapped through the translation `table`."""
        return np.frombuffer(self.data.tobytes().translate(table), np.uint8)

    def words(self, table: bytes = CASE_FOLD_TABLE) -> Words:
        """Apply the translation `table`, then split into words on spaces."""
        data = self.translated(table)
        word_bounds = np.flatnonzero(np.diff(data != SPACE, prepend=False))
        starts, ends = word_bounds.reshape(-1, 2).T.copy()
        return Words(data, starts, ends - starts, np.searchsorted(starts, self.bounds))


def slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices with roughly `slice_bytes` of data in the `text` column."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        bounds = run_offsets(sizes_to_offsets(sizes)[:-1] // slice_bytes)
        yield from (
            batch.slice(start, end - start) for start, end in zip(bounds, bounds[1:])
        )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str | StructType,
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches. It must yield lists with one array per field in `schema`."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(list(columns), schema=arrow_schema)
            for columns in func(batches)
        )

    return df.mapInArrow(map_partition, spark_schema)


def annotate(
    documents: DataFrame,
    func: Callable[[pa.Array], Sequence],
    fields: str,
    passthrough: PassthroughColumns = ("doc_id",),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return each document's `passthrough` columns, followed by the `fields` that `func` computes from the text column.

    Also lowers the session's Arrow batch size limit to a few slices, unless the cluster config sets it.
    """
    spark = documents.sparkSession
    passthrough_schema = documents.select(*passthrough).schema
    if not spark.sparkContext.getConf().contains(_BATCH_BYTES_CONF):
        spark.conf.set(_BATCH_BYTES_CONF, max(MIN_BATCH_BYTES, 4 * slice_bytes))

    def annotate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        return (
            [*chunk.columns[1:], *func(chunk["text"])]
            for chunk in slice_batches(batches, slice_bytes)
        )

    aliases = (f"carried_{i}" for i in range(len(passthrough_schema)))
    inputs = documents.select(col("text").cast("string"), *passthrough).toDF(
        "text", *aliases
    )
    return map_batches(
        inputs,
        annotate_batches,
        StructType([*passthrough_schema, *StructType.fromDDL(fields)]),
    )


def matrix_to_list_column(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list column with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def list_column_to_matrix(column: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a matrix."""
    values = column.flatten().to_numpy()
    return values.reshape(len(column), len(values) // len(column))
