"""An LSH forest over MinHash signatures (Bawa, Condie and Ganesan, 2005), using sorted labels instead of explicit trees.

Each tree labels a set with its own sequence of min-hashes. Sorting by label makes sets with a long common prefix
adjacent. A region is an LSH bucket: the sets in one tree that share the first `MIN_DEPTH` hashes. Oversized regions are
split on longer prefixes until each leaf is small enough, which keeps the candidate count linear in the number of sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sequence, transform

from clickloom.llm.arrays import hash_rows, lengths_to_offsets, mix64
from clickloom.runtime import materialize

MIN_DEPTH = 4
MAX_DEPTH = 8
LEAF_SIZE = 6
# A label is the tree index followed by 16 bits of each min-hash.
_LABEL_BYTES = 2 * (1 + MAX_DEPTH)


@dataclass(frozen=True)
class LshForest:
    """An LSH forest sized so that two sets at the Jaccard `threshold` share no region with probability at most `miss`."""

    threshold: Fraction
    miss: float

    @property
    def trees(self) -> int:
        """The number of trees needed to keep the false negative rate within `miss`."""
        miss_per_tree = 1 - self.threshold**MIN_DEPTH
        return (
            math.ceil(math.log(self.miss) / math.log(miss_per_tree))
            if miss_per_tree
            else 1
        )

    def sign(self, hashes: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """Compute each set's signature (its concatenated labels) from a flat array of element hashes."""
        elements = (hashes >> 32).astype(np.uint32)
        starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
        seeds = mix64(np.arange(1, self.trees * MAX_DEPTH + 1, dtype=np.uint64))
        min_hashes = np.zeros((len(seeds), len(sizes)), np.uint64)
        permuted = np.empty_like(elements)
        for row, mask, factor in zip(
            min_hashes, seeds.astype(np.uint32), (seeds >> 32).astype(np.uint32) | 1
        ):
            np.bitwise_xor(elements, mask, out=permuted)
            permuted *= factor
            row[sizes > 0] = np.minimum.reduceat(permuted, starts)
        labels = np.empty((len(sizes), self.trees, 1 + MAX_DEPTH), ">u2")
        labels[:, :, 0] = np.arange(self.trees)
        labels[:, :, 1:] = (mix64(min_hashes.T) >> 48).reshape(
            len(sizes), self.trees, MAX_DEPTH
        )
        return pa.array([signature.tobytes() for signature in labels], pa.binary())

    def search(self, sets: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return candidate pairs and the members of open regions, given sets with a `node`, `size` and `signature`.

        Each set is paired (`source`, `target`) with the other sets in its leaf and its two neighbours in the region,
        unless their sizes rule out a match. A `region` is open if some of its pairs may have been skipped, because it
        is oversized or touches a batch boundary.
        """
        signature = col("signature")
        labels = transform(
            sequence(lit(0), lit(self.trees - 1)),
            lambda tree: signature.substr(tree * _LABEL_BYTES + 1, lit(_LABEL_BYTES)),
        )
        # Break ties by node so that range partitioning can split a heavily skewed label.
        entries = sets.select(explode(labels).alias("label"), "node", "size").orderBy(
            "label", "node"
        )
        results = materialize(
            entries.mapInArrow(self._walk, "source long, target long, region long")
        )
        pairs = (
            results.filter(col("region").isNull()).select("source", "target").distinct()
        )
        return pairs, results.filter(col("region").isNotNull()).select(
            "region", col("source").alias("node")
        )

    def _walk(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            labels = np.frombuffer(b"".join(batch["label"].to_pylist()), ">u2").reshape(
                len(batch), -1
            )
            nodes = batch["node"].to_numpy()
            sizes = batch["size"].to_numpy()
            prefix_lengths = (
                np.cumprod(labels[1:] == labels[:-1], axis=1).sum(axis=1) - 1
            )
            depths = leaf_depths(prefix_lengths)
            left, right = candidate_pairs(prefix_lengths, depths)
            smaller = np.minimum(sizes[left], sizes[right])
            larger = np.maximum(sizes[left], sizes[right])
            size_mask = (
                smaller * self.threshold.denominator
                >= larger * self.threshold.numerator
            )
            endpoints = np.sort(
                [nodes[left[size_mask]], nodes[right[size_mask]]], axis=0
            )
            yield pa.record_batch(
                {
                    "source": endpoints[0],
                    "target": endpoints[1],
                    "region": pa.nulls(len(endpoints[0]), pa.int64()),
                }
            )

            regions = hash_rows(list(labels[:, : 1 + MIN_DEPTH].T)).view(np.int64)
            is_open = (
                (depths > MIN_DEPTH)
                | (regions == regions[0])
                | (regions == regions[-1])
            )
            null_targets = pa.nulls(is_open.sum(), pa.int64())
            yield pa.record_batch(
                {
                    "source": nodes[is_open],
                    "target": null_targets,
                    "region": regions[is_open],
                }
            )


def leaf_depths(prefix_lengths: np.ndarray) -> np.ndarray:
    """Return each sorted label's smallest depth >= `MIN_DEPTH` at which at most `LEAF_SIZE` labels share its prefix.

    `prefix_lengths` holds the length of the longest common prefix of each label and the next.
    """
    overflow_depths = sliding_window_view(
        np.pad(prefix_lengths, LEAF_SIZE, constant_values=-1), LEAF_SIZE
    ).min(axis=1)
    return np.maximum(
        sliding_window_view(overflow_depths, LEAF_SIZE + 1).max(axis=1) + 1, MIN_DEPTH
    )


def candidate_pairs(
    prefix_lengths: np.ndarray, depths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs of labels that share a leaf or are adjacent within a region."""
    left_indices = [np.flatnonzero(prefix_lengths >= MIN_DEPTH)]
    pair_prefix_lengths = prefix_lengths
    for distance in range(2, LEAF_SIZE):
        pair_prefix_lengths = np.minimum(
            pair_prefix_lengths[:-1], prefix_lengths[distance - 1 :]
        )
        left_indices.append(np.flatnonzero(pair_prefix_lengths >= depths[:-distance]))
    return np.concatenate(left_indices), np.concatenate(
        [left + distance for distance, left in enumerate(left_indices, 1)]
    )
