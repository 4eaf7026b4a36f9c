"""Task-level kernels for the Chosen Path near-duplicate join: shingling, MinHash, path hashing and verification."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import (
    sizes_to_offsets,
    combine_hashes,
    mix64,
    group_indices,
    positions_in_group,
    run_offsets,
)
from tillhouse.llm.texts import Texts

SIGNATURE_LENGTH = 128
# Trees are expanded `LEVELS_PER_STEP` levels between node counts, up to `MAX_DEPTH`.
LEVELS_PER_STEP, MAX_DEPTH = 4, 12
_PERMUTATIONS = (
    mix64(np.arange(1, SIGNATURE_LENGTH + 1, dtype=np.uint64)).astype(np.uint32) | 1
)
_SETS_PER_SLICE = 2048
_SHINGLES_PER_MATMUL = 4096
_PAIRS_PER_FLUSH = 1 << 19


@dataclass(frozen=True)
class Forest:
    """Chosen Path search parameters for finding sets with a Jaccard similarity of at least `percent`."""

    shingle_words: int
    percent: int
    trees: int
    min_agreement: int

    @classmethod
    def for_recall(cls, shingle_words: int, percent: int, recall: float) -> "Forest":
        """Return the smallest forest that achieves `recall` for pairs at the threshold, even at maximum depth."""
        if not (shingle_words >= 1 and 50 <= percent <= 100 and 0 < recall < 1):
            raise ValueError(
                "shingles need a word, the similarity must be 50 to 100 percent and the recall below 1"
            )
        similarity = percent / 100
        match_counts = np.arange(SIGNATURE_LENGTH + 1)
        binomial_coeffs = np.array(
            [float(math.comb(SIGNATURE_LENGTH, k)) for k in match_counts]
        )
        pmf = (
            binomial_coeffs
            * similarity**match_counts
            * (1 - similarity) ** (SIGNATURE_LENGTH - match_counts)
        )
        # Allocate 0.1% of the false-negative budget to the signature filter.
        min_agreement = int(np.searchsorted(np.cumsum(pmf), (1 - recall) / 1000))
        survival_prob, branch_prob = (match_counts >= min_agreement).astype(
            float
        ), 1 / similarity - 1
        for _ in range(MAX_DEPTH):
            miss_prob = 1 - survival_prob * match_counts / SIGNATURE_LENGTH
            survival_prob = (
                1 - (1 - branch_prob) * miss_prob - branch_prob * miss_prob**2
            )
        num_trees = next(
            n for n in count(1) if pmf @ (1 - survival_prob) ** n <= 1 - recall
        )
        return cls(shingle_words, percent, num_trees, min_agreement)

    def shingle_sets(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes and their offsets. A text with too few words is one shingle."""
        words = Texts.of(column).words()
        hashes = words.hashes()
        lengths = np.diff(words.bounds)
        sizes = np.maximum(lengths - self.shingle_words + 1, np.minimum(lengths, 1))
        starts = np.repeat(words.bounds[:-1], sizes) + positions_in_group(sizes)
        ends = np.repeat(words.bounds[1:], sizes)
        shingles = hashes[starts]
        for step in range(1, self.shingle_words):
            shingles = combine_hashes(
                shingles,
                hashes.take(starts + step, mode="clip") * (starts + step < ends),
            )
        offsets = sizes_to_offsets(sizes)
        for start, end in zip(offsets, offsets[1:]):
            shingles[start:end].sort()
        unique_idx = run_offsets(shingles, ends)[:-1]
        return shingles[unique_idx], np.searchsorted(unique_idx, offsets)

    def sketch(self, column: pa.Array) -> list:
        """Return the size, 128-bit fingerprint and MinHash signature (16-bit values) of each text's shingle set."""
        shingles, offsets = self.shingle_sets(column)
        sizes = np.diff(offsets)
        starts = offsets[:-1][sizes > 0]
        fingerprints = np.zeros((len(sizes), 2), np.uint64)
        signatures = np.zeros((len(sizes), SIGNATURE_LENGTH), np.uint16)
        fingerprints[sizes > 0] = np.column_stack(
            [np.add.reduceat(h, starts) for h in (shingles, mix64(shingles))]
        )
        low = shingles.astype(np.uint32)
        high = (shingles >> 32).astype(np.uint32)
        minhashes = [
            np.minimum.reduceat(low * factor + high, starts) for factor in _PERMUTATIONS
        ]
        signatures[sizes > 0] = np.array(minhashes).T
        return [
            sizes,
            [row.tobytes() for row in fingerprints],
            [row.tobytes() for row in signatures],
        ]

    def descend(self, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        """Expand each set's `nodes` by `LEVELS_PER_STEP` levels and yield the nodes reached.

        A node's hash selects one or two signature positions, 1 / similarity on average. Sets are partitioned by their
        MinHash value at each selected position.
        """
        branch_threshold = int((100 / self.percent - 1) * (1 << 32))
        for batch in batches:
            for chunk in (
                batch.slice(start, _SETS_PER_SLICE)
                for start in range(0, len(batch), _SETS_PER_SLICE)
            ):
                signatures = _decode_signatures(chunk["signature"])
                nodes = chunk["nodes"].flatten().to_numpy().view(np.uint64)
                set_idx = chunk["nodes"].value_parent_indices().to_numpy()
                for _ in range(LEVELS_PER_STEP):
                    draws = mix64(~nodes)
                    branch_idx = np.flatnonzero((draws >> 32) < branch_threshold)
                    draws = np.concatenate([draws, mix64(draws[branch_idx])])
                    set_idx = np.concatenate([set_idx, set_idx[branch_idx]])
                    nodes = combine_hashes(
                        draws, signatures[set_idx, draws % SIGNATURE_LENGTH]
                    )
                yield [nodes.view(np.int64), chunk["id"].take(set_idx)]

    def screen(self, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        """Compare signatures within each tile and yield candidate IDs, grouped by pair of buckets (`shelf`)."""
        for batch in batches:
            members = pa.RecordBatch.from_struct_array(batch["members"].flatten())
            signatures = _decode_signatures(members["signature"])
            names = ("id", "component", "shelf", "is_row", "is_column")
            ids, components, buckets, is_row, is_column = (
                members[n].to_numpy(zero_copy_only=False) for n in names
            )
            offsets = sizes_to_offsets(batch["members"].value_lengths().to_numpy())
            pairs = []
            num_buffered = 0
            for start, end in zip(offsets, offsets[1:]):
                rows, columns = (
                    start + np.flatnonzero(mask[start:end])
                    for mask in (is_row, is_column)
                )
                match_counts = (signatures[rows, None] == signatures[columns]).sum(
                    axis=2, dtype=np.uint8
                )
                is_cross_component = components[rows, None] != components[columns]
                row, column = np.nonzero(
                    (match_counts >= self.min_agreement) & is_cross_component
                )
                pairs.append(np.stack([rows[row], columns[column]]))
                num_buffered += len(row)
                if num_buffered >= _PAIRS_PER_FLUSH or end == offsets[-1]:
                    candidates = np.concatenate(pairs, axis=1)
                    pairs = []
                    num_buffered = 0
                    yield _group_ids_by_bucket_pair(
                        ids[candidates], buckets[candidates]
                    )

    def confirm(self, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        """Verify each group by exact Jaccard similarity and link each text to its component's representative."""
        for batch in batches:
            edge_chunks = [np.empty((2, 0), np.int64)]
            for group in batch["members"]:
                ids, texts = group.values.flatten()
                shingles, offsets = self.shingle_sets(texts)
                overlap = _intersection_sizes(shingles, offsets)
                sizes = np.diff(offsets)
                adjacency = (overlap > 0) & (
                    100 * overlap >= self.percent * (sizes[:, None] + sizes - overlap)
                )
                edge_chunks.append(
                    np.stack(
                        [ids.to_numpy(), ids.to_numpy()[_label_components(adjacency)]]
                    )
                )
            edges = np.concatenate(edge_chunks, axis=1)
            yield list(edges[:, edges[0] != edges[1]])


def _decode_signatures(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(
        -1, SIGNATURE_LENGTH
    )


def _group_ids_by_bucket_pair(ids: np.ndarray, buckets: np.ndarray) -> list[pa.Array]:
    endpoints = pa.table(
        {
            "low": np.tile(buckets.min(0), 2),
            "high": np.tile(buckets.max(0), 2),
            "id": ids.ravel(),
        }
    )
    grouped = endpoints.group_by(["low", "high"], use_threads=False).aggregate(
        [("id", "distinct")]
    )
    return [grouped[name].combine_chunks() for name in ("low", "high", "id_distinct")]


def _intersection_sizes(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the intersection size of every pair of different sets by multiplying incidence matrices."""
    order = np.argsort(shingles)
    doc_freq = np.diff(run_offsets(shingles[order]))
    set_idx = group_indices(offsets)[order][np.repeat(doc_freq > 1, doc_freq)]
    columns = group_indices(sizes_to_offsets(doc_freq[doc_freq > 1]))
    overlap = np.zeros((len(offsets) - 1,) * 2, np.int64)
    chunk_offsets = run_offsets(columns // _SHINGLES_PER_MATMUL)
    for start, end in zip(chunk_offsets, chunk_offsets[1:]):
        incidence = np.zeros(
            (len(overlap), columns[end - 1] - columns[start] + 1), np.float32
        )
        incidence[set_idx[start:end], columns[start:end] - columns[start]] = 1
        overlap += (incidence @ incidence.T).astype(np.int64)
    return overlap


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    labels = np.arange(len(adjacency))
    while True:
        new_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        new_labels = np.minimum(labels, new_labels[new_labels])
        if np.array_equal(new_labels, labels):
            return labels
        labels = new_labels
