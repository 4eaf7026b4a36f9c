"""A read-only map from 64-bit hashes to numeric rows, stored as sorted arrays that workers memory-map.

Each shard is one Arrow file. The leading bits of a hash select the shard and a bucket of about eight entries, so only
the next `tail_bits` are stored. Rows are highly repetitive, so they are dictionary-encoded.
"""

from dataclasses import dataclass
from urllib.parse import quote, urlsplit
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from tillhouse.llm.arrays import sizes_to_offsets, combine_hashes
from tillhouse.llm.blocks import get_shard_slices
from tillhouse.llm.texts import matrix_to_list_column

_BUCKET_SIZE_BITS = 4


@dataclass(frozen=True)
class HashArrays:
    """Sharded map at `folder`, a fully qualified URI. With 32 tail bits, the false-positive rate is 1 in 400 million."""

    folder: str
    shard_bits: int
    width: int
    tail_bits: int = 32

    def write_shard(self, hashes: np.ndarray, rows: np.ndarray) -> None:
        """Write a complete shard from sorted, distinct hashes. The write is atomic, so task retries are safe."""
        bucket_bits = max(1, len(hashes).bit_length() - _BUCKET_SIZE_BITS)
        buckets, tails = self._split(hashes, bucket_bits)
        bucket_offsets = sizes_to_offsets(
            np.bincount(buckets, minlength=1 << bucket_bits)
        ).astype(np.uint32)
        distinct_rows, codes = _dictionary_encode(rows)
        arrays = {
            "directory": bucket_offsets,
            "tails": tails,
            "codes": codes,
            "rows": distinct_rows,
        }
        shard = pa.record_batch(
            {
                name: matrix_to_list_column(array.reshape(1, -1))
                for name, array in arrays.items()
            }
        )
        fs, directory = FileSystem.from_uri(quote(self.folder, safe=":/"))
        temp_path = f"{directory}/_{uuid4().hex}.draft"
        with fs.open_output_stream(temp_path) as sink, pa.ipc.new_file(
            sink, shard.schema
        ) as writer:
            writer.write(shard)
        fs.move(temp_path, f"{directory}/{hashes[0] >> (64 - self.shard_bits)}.arrow")

    def distribute(self, spark: SparkSession) -> None:
        """Distribute the completed shard files to every executor, unless their directory is already mounted there."""
        if not self._is_mounted:
            spark.sparkContext.addFile(self.folder, recursive=True)

    def look_up(self, hashes: np.ndarray, written_shards: frozenset[int]) -> np.ndarray:
        """Return the row for each hash, or zeros if it is missing. Only `written_shards` are searched."""
        order = np.argsort(hashes)
        sorted_hashes = hashes[order]
        result = np.zeros((len(hashes), self.width))
        for shard, shard_slice in get_shard_slices(sorted_hashes, self.shard_bits):
            if shard in written_shards:
                hits, rows = self._search(shard, sorted_hashes[shard_slice])
                result[order[shard_slice][hits]] = rows
        return result

    @property
    def _is_mounted(self) -> bool:
        return urlsplit(self.folder).scheme == "file"

    def _search(self, shard: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        name = self.folder.rpartition("/")[2]
        directory = (
            self.folder.removeprefix("file://")
            if self._is_mounted
            else SparkFiles.get(name)
        )
        with pa.memory_map(f"{directory}/{shard}.arrow") as source:
            columns = pa.ipc.open_file(source).get_batch(0).columns
            bucket_offsets, tails, codes, rows = (
                column.values.to_numpy() for column in columns
            )
            buckets, target_tails = self._split(
                hashes, (len(bucket_offsets) - 1).bit_length() - 1
            )
            pos, end = bucket_offsets[buckets].astype(np.int64), bucket_offsets[
                buckets + 1
            ].astype(np.int64)
            # Vectorized binary search for the last entry in each bucket that is <= the target.
            for bit in reversed(range(int((end - pos).max()).bit_length())):
                probe = np.maximum(np.minimum(pos + (1 << bit), end - 1), pos)
                pos = np.where(
                    tails.take(probe, mode="clip") <= target_tails, probe, pos
                )
            hits = np.flatnonzero(
                (pos < end) & (tails.take(pos, mode="clip") == target_tails)
            )
            return hits, rows.reshape(-1, self.width).take(codes[pos[hits]], axis=0)

    def _split(
        self, hashes: np.ndarray, bucket_bits: int
    ) -> tuple[np.ndarray, np.ndarray]:
        shifted = hashes << self.shard_bits
        tails = (shifted << bucket_bits) >> (64 - self.tail_bits)
        return (shifted >> (64 - bucket_bits)).view(np.int64), tails.astype(
            f"u{self.tail_bits // 8}"
        )


def _dictionary_encode(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct float64 rows and each input row's index into them, using the smallest dtype that fits."""
    row_hashes = np.zeros(len(rows), np.uint64)
    for column in rows.view(np.uint64).T:
        row_hashes = combine_hashes(row_hashes, column)
    codes = pa.array(row_hashes).dictionary_encode().indices.to_numpy()
    unique_idx = np.empty(codes.max() + 1, np.int64)
    unique_idx[codes] = np.arange(len(codes))
    return rows[unique_idx], codes.astype(np.min_scalar_type(codes.max()))
