"""Executor-side functions for the suffix index: select the suffixes to index and compute their matching spans.

A *window* is a substring of the minimum repeat length. Of the suffixes starting in a window, only the minimizer is
indexed: the one whose *head* (its first `HEAD_BYTES`) has the smallest hash. Selection depends only on the window's
content, so identical windows select identical heads and the sparse index misses no repeats. A *stretch* is the text
covered by all consecutive windows that selected the same suffix.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    mix64,
    sliding_uint64,
    group_indices,
    positions_in_group,
    run_offsets,
)
from tillhouse.llm.blocks import BLOCK_FIELDS, pack_blocks, unpack_blocks
from tillhouse.llm.texts import Texts, slice_batches

HEAD_BYTES = 24
# `windows` counts the windows that selected the suffix at `position`; the first starts `lead` bytes before it. If the
# stretch repeats consecutively (e.g. a row of dashes), only the first is stored and `periodic` is the total length.
# `piece` is a salt: 0 for the first suffix with a given head in a batch, nonzero for the rest. `repeated` flags heads
# that occur more than once in the batch.
SUFFIX_FIELDS = (
    "head binary, piece int, repeated boolean, key_id long, key_hash long, position int, lead int, windows int, "
    "periodic int"
)
STRETCH_FIELDS = (
    "group long, is_split boolean, key_id long, key_hash long, start long, text binary"
)
SPAN_FIELDS = "key_id long, key_hash long, start long, end long"
COMPARISON_FIELDS = f"{SPAN_FIELDS}, {BLOCK_FIELDS}"

_HEAD_FACTORS = mix64(np.arange(1, HEAD_BYTES // 8 + 1, dtype=np.uint64)) | 1
_BYTE_HASHES = mix64(np.arange(1, 257, dtype=np.uint64))
_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))
_LOW_32_MASK = np.uint64(0xFFFFFFFF)
_COMPARE_CHUNK_BYTES = 1 << 19


def choose_suffixes(window: int, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Select the suffixes to index from keyed texts. The output schema is `SUFFIX_FIELDS`."""
    for batch in filter(len, batches):
        heads, *columns = map(
            np.concatenate,
            zip(*(_select_suffixes(window, chunk) for chunk in slice_batches([batch]))),
        )
        order = np.argsort(heads @ _HEAD_FACTORS, kind="stable")
        heads = heads[order]
        sizes = np.diff(run_offsets(*heads.T))
        salts = np.where(
            positions_in_group(sizes) > 0, columns[1][order].astype(np.int32) | 1, 0
        )
        head_bytes = pa.FixedSizeBinaryArray.from_buffers(
            pa.binary(HEAD_BYTES), len(heads), [None, pa.py_buffer(heads)]
        )
        yield [
            head_bytes.cast(pa.binary()),
            salts,
            np.repeat(sizes > 1, sizes),
            *(column[order] for column in columns),
        ]


def cut_stretches(window: int, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Extract the stretches listed in `wanted` from each keyed text. The output schema is `STRETCH_FIELDS`."""
    for chunk in slice_batches(batches):
        texts, rows = (
            chunk["text"].cast(pa.binary()).to_pylist(),
            chunk["wanted"].value_parent_indices(),
        )
        group, is_split, start, window_counts = chunk["wanted"].flatten().flatten()
        requests = zip(
            rows.to_numpy().tolist(),
            start.to_numpy().tolist(),
            window_counts.to_numpy().tolist(),
        )
        stretches = [
            texts[row][offset : offset + count + window - 1]
            for row, offset, count in requests
        ]
        yield [
            group,
            is_split,
            chunk["key_id"].take(rows),
            chunk["key_hash"].take(rows),
            start,
            stretches,
        ]


def compare_stretches(
    window: int, shard_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    """Yield the spans of duplicate windows in each group of stretches. The input must be sorted by group.

    A window in a split group may have a duplicate in another piece, so one window per distinct fingerprint is also
    emitted in blocks for `compare_pieces`.
    """
    for chunk in _align_batches_to_groups(batches):
        texts = Texts.of(chunk["text"])
        window_counts = np.diff(texts.bounds) - window
        rows = group_indices(sizes_to_offsets(window_counts))
        offsets = positions_in_group(window_counts)
        hashes = _fingerprints(texts.data, texts.bounds[rows] + offsets, window)
        order = np.argsort(hashes)
        hash_bounds = run_offsets(hashes[order])
        is_repeated = np.empty(len(order), bool)
        is_repeated[order] = np.repeat(np.diff(hash_bounds) > 1, np.diff(hash_bounds))
        locations = np.column_stack(
            [chunk[name].to_numpy() for name in ("key_id", "key_hash", "start")]
        )

        runs = run_offsets(rows, is_repeated)
        run_starts = runs[:-1][is_repeated[runs[:-1]]]
        run_lengths = np.diff(runs)[is_repeated[runs[:-1]]]
        key_ids, key_hashes, starts = locations[rows[run_starts]].T
        starts = starts + offsets[run_starts]
        yield [
            key_ids,
            key_hashes,
            starts,
            starts + run_lengths + window - 1,
            *[pa.nulls(len(starts))] * 3,
        ]

        split_idx = order[chunk["is_split"].to_numpy(zero_copy_only=False)[rows[order]]]
        unique_idx = split_idx[run_offsets(hashes[split_idx])[:-1]]
        blocks = pack_blocks(
            hashes[unique_idx],
            locations[rows[unique_idx]] + np.outer(offsets[unique_idx], [0, 0, 1]),
            shard_bits,
        )
        yield [*[pa.nulls(len(blocks[0]))] * 4, *blocks]


def compare_pieces(window: int, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Yield the spans of windows that occur in more than one piece of a split group."""
    hashes, locations = unpack_blocks(batches, np.int64, 3)
    sizes = np.diff(run_offsets(hashes))
    key_ids, key_hashes, starts = locations[np.repeat(sizes > 1, sizes)].T
    yield [key_ids, key_hashes, starts, starts + window]


def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Remove the sorted `spans` from each `text`, yielding `doc_id`, size, merged spans and remaining bytes."""
    for chunk in slice_batches(batches):
        texts, merged_spans, remaining = (
            chunk["text"].cast(pa.binary()).to_pylist(),
            [],
            [],
        )
        starts, ends = (
            field.to_numpy() for field in chunk["spans"].flatten().flatten()
        )
        bounds = sizes_to_offsets(
            chunk["spans"].value_lengths().fill_null(0).to_numpy()
        )
        for text, lo, hi in zip(texts, bounds, bounds[1:]):
            max_ends = np.maximum.accumulate(np.append(-1, ends[lo:hi]))
            start_idx = np.flatnonzero(starts[lo:hi] > max_ends[:-1])
            span_starts, span_ends = (
                starts[lo:hi][start_idx].tolist(),
                max_ends[np.append(start_idx, -1)[1:]].tolist(),
            )
            merged_spans.append(list(zip(span_starts, span_ends)))
            remaining.append(
                b"".join(
                    text[start:end]
                    for start, end in zip([0, *span_ends], [*span_starts, len(text)])
                )
            )
        yield [chunk["doc_id"], [len(text) for text in texts], merged_spans, remaining]


def _select_suffixes(window: int, chunk: pa.RecordBatch) -> list[np.ndarray]:
    texts = Texts.of(chunk["text"])
    words64 = sliding_uint64(
        np.append(texts.data, np.zeros(HEAD_BYTES, np.uint8))
    ).copy()
    size = len(texts.data)
    head_hashes = mix64(
        sum(
            words64[8 * lane :][:size] * factor
            for lane, factor in enumerate(_HEAD_FACTORS)
        )
    )
    minimizers = _sliding_min(
        (head_hashes & ~_LOW_32_MASK) | np.arange(size, dtype=np.uint64),
        window - HEAD_BYTES + 1,
    )
    # A stretch ends where the minimizer changes or the next window would run past the end of its text.
    start_limits = np.maximum(texts.bounds[1:] - window, texts.bounds[:-1])
    bounds = np.union1d(run_offsets(minimizers), np.append(texts.bounds, start_limits))
    rows = np.searchsorted(texts.bounds, bounds[:-1], "right") - 1
    starts, window_counts, rows = (
        values[bounds[:-1] < start_limits[rows]]
        for values in (bounds[:-1], np.diff(bounds), rows)
    )

    runs = run_offsets(rows, window_counts, minimizers[starts] >> 32)
    if len(runs) <= len(starts):
        boundary_hashes = _fingerprints(
            texts.data, np.stack([starts, starts + window_counts - 1]), window
        )
        runs = run_offsets(rows, window_counts, *boundary_hashes)
    starts, window_counts, rows = (
        starts[runs[:-1]],
        window_counts[runs[:-1]],
        rows[runs[:-1]],
    )
    periodic_lengths = np.where(
        np.diff(runs) > 1, np.diff(runs) * window_counts + window - 1, 0
    )

    positions = (minimizers[starts] & _LOW_32_MASK).view(np.int64)
    heads = words64[positions[:, None] + np.arange(0, HEAD_BYTES, 8)]
    keys = (chunk[name].to_numpy()[rows] for name in ("key_id", "key_hash"))
    return [
        heads,
        *keys,
        positions - texts.bounds[rows],
        positions - starts,
        window_counts,
        periodic_lengths,
    ]


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _fingerprints(data: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    """Compute the 64-bit Karp-Rabin fingerprint of the window at each start offset."""
    prefix_sums = np.append(
        np.uint64(0),
        np.cumsum(_BYTE_HASHES[data] * np.cumprod(np.full(len(data), GOLDEN_RATIO_64))),
    )
    return mix64(
        (prefix_sums[starts + window] - prefix_sums[starts])
        * np.cumprod(np.full(len(data), _INVERSE))[starts]
    )


def _align_batches_to_groups(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    pending = []
    for chunk in slice_batches(batches, _COMPARE_CHUNK_BYTES):
        combined = pa.concat_batches([*pending, chunk])
        last_group_start = run_offsets(combined["group"].to_numpy())[-2]
        pending = [combined.slice(last_group_start)]
        if last_group_start:
            yield combined.slice(0, last_group_start)
    yield from pending
