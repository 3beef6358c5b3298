"""Bags of word shingles and their BagMinHash signatures (Ertl, 2018).

Each integer unit of an element's weight is a level with its own Poisson process, whose points map
to random signature components. A component keeps the earliest point across all levels that the bag
covers. Two bags match on a component if and only if the earliest point of their union lies in their
intersection, so the fraction of matches is an unbiased estimate of weighted Jaccard similarity.
"""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from creditroll.llm.text_arrays import concat_ranges, splitmix64, split_words

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
# Bounds memory use, since even a single-element bag needs on the order of a thousand points.
_BAG_BATCH_SIZE = 48


class Bag(NamedTuple):
    """A multiset of distinct 64-bit `elements`, with their positive integer counts in `weights`."""

    elements: np.ndarray
    weights: np.ndarray


def build_shingle_bags(texts: pa.Array, shingle_size: int) -> list[Bag]:
    """Build a bag of lower-case word shingles per text. Short or empty texts yield one shingle."""
    words = split_words(pc.utf8_lower(texts))
    word_bytes = words.distinct.cast(pa.large_binary()).to_numpy(False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)
    padded_counts = np.maximum(words.counts, shingle_size)
    offsets = np.concatenate([[0], np.cumsum(padded_counts)])
    padded_hashes = np.zeros(offsets[-1] + shingle_size, np.uint64)
    padded_hashes[concat_ranges(offsets[:-1], words.counts)] = word_hashes[words.ids]
    shingles = np.zeros(offsets[-1], np.uint64)
    for shift in range(shingle_size):
        shingles = (
            shingles * _GOLDEN_RATIO + padded_hashes[shift : shift + len(shingles)]
        )
    return [
        Bag(*np.unique(shingles[start : end - shingle_size + 1], return_counts=True))
        for start, end in pairwise(offsets)
    ]


def compute_signatures(bags: Sequence[Bag], signature_size: int) -> np.ndarray:
    """Return one row of `signature_size` components per bag, independent of the other bags."""
    batch_starts = range(0, len(bags), _BAG_BATCH_SIZE)
    return np.vstack(
        [
            _compute_batch_signatures(
                bags[start : start + _BAG_BATCH_SIZE], signature_size
            )
            for start in batch_starts
        ]
    )


def compute_lsh_buckets(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into bands, and hash each band with its index to a signed 64-bit key."""
    buckets = np.arange(num_bands, dtype=np.uint64)
    for components in np.split(signatures, signatures.shape[1] // num_bands, axis=1):
        buckets = splitmix64(buckets + components)
    return buckets.view(np.int64)


def _compute_batch_signatures(bags: Sequence[Bag], signature_size: int) -> np.ndarray:
    """Sample points in time order, stopping each process once it can no longer update the signature.

    Levels form a binary hierarchy with the branches (0, 1], (1, 2], (2, 4] and so on. Each branch
    runs one process at the combined rate of its levels, and random bits assign each point to a
    level. The cost is therefore logarithmic in an element's weight.
    """
    elements, weights = map(np.concatenate, zip(*bags))
    bag_ids = np.repeat(np.arange(len(bags)), [len(bag.elements) for bag in bags])
    branch_counts = np.frexp(weights - 1)[1] + 1
    branches = concat_ranges(np.zeros(len(weights), np.int64), branch_counts)
    elements, weights, bag_ids = (
        np.repeat(array, branch_counts) for array in (elements, weights, bag_ids)
    )
    lower_bounds = (1 << branches) >> 1
    level_counts = np.maximum(lower_bounds, 1)
    covered_levels = weights - lower_bounds
    seeds = splitmix64(splitmix64(elements) + branches.astype(np.uint64))
    last_times = np.zeros(len(seeds))

    min_times = np.full(len(bags) * signature_size, np.inf)
    signatures = np.zeros(len(min_times), np.uint64)
    num_draws = 0
    while len(seeds):
        draw_indices = np.arange(
            num_draws + 1, num_draws + num_draws // 2 + 2, dtype=np.uint64
        )
        points = splitmix64(seeds + draw_indices[:, None] * _GOLDEN_RATIO)
        uniform = ((points >> np.uint64(11)).view(np.int64) + 1) * 2.0**-53
        times = last_times - np.cumsum(np.log(uniform), axis=0) / level_counts
        random_bits = (splitmix64(points) >> np.uint64(1)).view(np.int64)
        slots = bag_ids * signature_size + ((random_bits >> 32) * signature_size >> 31)
        is_candidate = (times < min_times[slots]) & (
            (random_bits & (level_counts - 1)) < covered_levels
        )
        slots = slots[is_candidate]
        points = points[is_candidate]
        arrival_times = times[is_candidate]
        np.minimum.at(min_times, slots, arrival_times)
        is_earliest = arrival_times == min_times[slots]
        signatures[slots[is_earliest]] = points[is_earliest]

        active = np.flatnonzero(
            times[-1] < min_times.reshape(-1, signature_size).max(axis=1)[bag_ids]
        )
        state = (seeds, times[-1], level_counts, covered_levels, bag_ids)
        seeds, last_times, level_counts, covered_levels, bag_ids = (
            array[active] for array in state
        )
        num_draws += len(draw_indices)
    return signatures.reshape(-1, signature_size)
