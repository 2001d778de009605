"""Weighted word shingles and their DartMinHash signatures (Christiani 2020), for one slice of texts."""

import itertools
import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyray.llm.batches import expand_counts, splitmix_hash, run_starts, split_words

# CDF of the number of darts in a unit-area region (Poisson with mean 1), scaled to 2**64.
_POISSON_CDF = (
    np.cumsum([math.exp(-1) / math.factorial(n) for n in range(14)]) * 2.0**64
).astype(np.uint64)


class WeightedSets(NamedTuple):
    """Non-empty sets with positive ``weights``. Set ``i`` is ``elements[bounds[i]:bounds[i + 1]]``, sorted ascending."""

    elements: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the set index of each element."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def unit_strips(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split weights into unit strips. Return each strip's hash, set index and the weight remaining at its start."""
        indices, levels = expand_counts(np.ceil(self.weights).astype(np.int64))
        return (
            splitmix_hash(self.elements[indices], levels),
            self.owners()[indices],
            self.weights[indices] - levels,
        )


def weighted_shingles(texts: pa.Array, shingle_size: int) -> WeightedSets:
    """Return each text's hashed shingles of ``shingle_size`` lowercased words, weighted by frequency.

    A text with fewer words, including an empty one, produces a single shingle.
    """
    words = split_words(pc.utf8_lower(texts))
    vocab_bytes = words.vocabulary.cast(pa.large_binary()).to_pylist()
    n_words = np.bincount(words.owner, minlength=len(texts))
    # Pad each text with ``shingle_size`` zeros so that no shingle spans two texts.
    padded = np.zeros(len(words.codes) + shingle_size * len(texts), np.uint64)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )
    padded[np.arange(len(words.codes)) + shingle_size * words.owner] = hashes[
        words.codes
    ]

    n_shingles = np.maximum(n_words - shingle_size + 1, 1)
    text_ids, positions = expand_counts(n_shingles)
    positions += (np.cumsum(n_words + shingle_size) - n_words - shingle_size)[text_ids]
    shingles = np.zeros(len(positions), np.uint64)
    for offset in range(shingle_size):
        shingles = splitmix_hash(shingles ^ padded[positions + offset])
    bounds = np.r_[0, np.cumsum(n_shingles)]
    for start, end in itertools.pairwise(bounds):
        shingles[start:end].sort()
    starts = run_starts(shingles, text_ids)
    return WeightedSets(
        shingles[starts],
        np.diff(np.r_[starts, len(shingles)]),
        np.searchsorted(starts, bounds),
    )


def weighted_jaccard(left: WeightedSets, right: WeightedSets) -> np.ndarray:
    """Compute the weighted Jaccard similarity of each pair of sets: sum of min weights over sum of max weights."""
    overlaps = []
    for (a_start, a_end), (b_start, b_end) in zip(
        itertools.pairwise(left.bounds), itertools.pairwise(right.bounds)
    ):
        idx = np.minimum(
            b_start
            + np.searchsorted(
                right.elements[b_start:b_end], left.elements[a_start:a_end]
            ),
            b_end - 1,
        )
        min_weights = np.minimum(left.weights[a_start:a_end], right.weights[idx])
        overlaps.append(
            min_weights[right.elements[idx] == left.elements[a_start:a_end]].sum()
        )
    total_weights = sum(
        np.add.reduceat(side.weights, side.bounds[:-1]) for side in (left, right)
    )
    return np.array(overlaps) / (total_weights - overlaps)


def dart_minhash_signatures(sets: WeightedSets, n_hashes: int) -> np.ndarray:
    """Compute a DartMinHash signature of ``n_hashes`` values for each set.

    Two signatures agree at each coordinate with probability equal to the sets' weighted Jaccard similarity.

    Each element has a weight-by-rank plane, tiled with unit regions whose darts are determined by
    hashing. A dart hits a set if it falls below the element's weight in that set. Each dart maps to one
    coordinate, which keeps its minimum-rank hit. Only the rank range expected to fill all coordinates is
    searched, so a set costs its total weight plus ``n_hashes * log(n_hashes)`` darts, not their product.
    """
    strips, set_ids, remaining_weight = sets.unit_strips()
    total_weights = np.add.reduceat(sets.weights, sets.bounds[:-1])
    rank_steps = np.ceil(n_hashes * (math.log(n_hashes) + 1) / total_weights).astype(
        np.int64
    )
    min_ranks = np.full((len(total_weights), n_hashes), np.inf)
    for iteration in itertools.count():
        strip_idx, base_ranks = expand_counts(rank_steps[set_ids])
        base_ranks += (iteration * rank_steps[set_ids])[strip_idx]
        regions = splitmix_hash(strips[strip_idx], base_ranks)
        region_idx, dart_idx = expand_counts(np.searchsorted(_POISSON_CDF, regions))
        darts = splitmix_hash(regions[region_idx], dart_idx)
        strip_idx = strip_idx[region_idx]
        ranks = (
            base_ranks[region_idx] + (splitmix_hash(darts) >> np.uint64(11)) * 2.0**-53
        )
        ranks[(darts >> np.uint64(32)) * 2.0**-32 >= remaining_weight[strip_idx]] = (
            np.inf
        )
        coordinates = darts.astype(np.uint32).astype(np.int64) * n_hashes >> 32
        np.minimum.at(
            min_ranks.reshape(-1), set_ids[strip_idx] * n_hashes + coordinates, ranks
        )

        unfilled = np.isinf(min_ranks).any(axis=1)[set_ids]
        if not unfilled.any():
            return min_ranks.view(np.uint64)
        strips = strips[unfilled]
        set_ids = set_ids[unfilled]
        remaining_weight = remaining_weight[unfilled]


def band_hashes(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Split each signature into ``n_bands`` equal LSH bands and hash them. Different bands never share a bucket."""
    bands = signatures.reshape(len(signatures), n_bands, -1)
    hashes = np.zeros(bands.shape[:2], np.uint64)
    for row in range(bands.shape[2]):
        hashes = splitmix_hash(hashes ^ bands[:, :, row], np.arange(n_bands))
    return hashes.view(np.int64)
