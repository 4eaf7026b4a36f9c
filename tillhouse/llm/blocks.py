"""Block-based shuffle for records too small and numerous to be rows: a hash and a few numbers per word or byte.

Each task sorts its records and emits one compressed block per shard (hash range), using about six bytes per hash.
Each shard is reduced by a single task, so records with the same hash must first be combined on the map side.
"""

import math
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import run_offsets

BLOCK_FIELDS = "shard int, hashes binary, numbers binary"


def compute_shard_bits(total_size: int, target_shard_size: int) -> int:
    """Return the number of leading hash bits needed in the shard ID to cap shards at about `target_shard_size`."""
    return max(1, math.ceil(math.log2(max(total_size, 1) / target_shard_size)))


def get_shard_slices(hashes: np.ndarray, shard_bits: int) -> list[tuple[int, slice]]:
    """Return a (shard ID, slice) pair for each shard present in the sorted `hashes`."""
    shards = hashes >> (64 - shard_bits)
    offsets = run_offsets(shards)
    return [
        (int(shards[start]), slice(start, end))
        for start, end in zip(offsets, offsets[1:])
    ]


def pack_blocks(hashes: np.ndarray, values: np.ndarray, shard_bits: int) -> list[list]:
    """Compress sorted hashes and their rows of `values` into blocks, returned as the columns of `BLOCK_FIELDS`."""
    compress = zstandard.ZstdCompressor(level=1).compress
    shard_slices = get_shard_slices(hashes, shard_bits)
    deltas = (
        np.diff(hashes[shard_slice], prepend=np.uint64(0))
        for _, shard_slice in shard_slices
    )
    return [
        [shard for shard, _ in shard_slices],
        # Group bytes by significance (byte shuffle) so the zero high-order bytes compress to almost nothing.
        [compress(delta.view(np.uint8).reshape(-1, 8).T.tobytes()) for delta in deltas],
        [compress(values[shard_slice].tobytes()) for _, shard_slice in shard_slices],
    ]


def repartition_by_shard(blocks: DataFrame, shard_bits: int) -> DataFrame:
    """Repartition the blocks into one partition per shard."""
    return blocks.repartitionById(1 << shard_bits, "shard")


def unpack_blocks(
    batches: Iterable[pa.RecordBatch], dtype: type, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Decompress the blocks and return their hashes and values, sorted by hash."""
    decompress = zstandard.ZstdDecompressor().decompress
    hashes = [np.empty(0, np.uint64)]
    values = [np.empty(0, dtype)]
    for block in (block for batch in batches for block in batch.to_pylist()):
        deltas = (
            np.frombuffer(decompress(block["hashes"]), np.uint8).reshape(8, -1).T.copy()
        )
        hashes.append(np.cumsum(deltas.view(np.uint64)))
        values.append(np.frombuffer(decompress(block["numbers"]), dtype))
    hashes = np.concatenate(hashes)
    order = np.argsort(hashes)
    return hashes[order], np.concatenate(values).reshape(-1, width).take(order, axis=0)
