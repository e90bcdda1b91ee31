"""Bottom-k sketches of shingle sets (Cohen and Kaplan, 2007) and small-batch set comparison.

A sketch holds the k smallest values of one hash function over a set, which form a uniform sample
of it. A set of at most k shingles is its own sketch, so its estimates are exact.
"""

import hashlib
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from fleetloom.llm.words import Words


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and sketch parameters for near-duplicate detection.

    Texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at
    least ``percent``. A pair is pruned only if its sketch estimate is ``sigmas`` standard
    deviations below that. With the defaults, the false negative rate at the threshold is under
    one in a million.
    """

    shingle_words: int = 5
    percent: int = 75
    sketch_size: int = 64
    sigmas: float = 5.3

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted shingle hashes; the first ``sketch_size`` form its sketch."""
        return Words(texts, string.whitespace.encode()).shingle_sets(self.shingle_words)

    def profiles(self, texts: pa.Array) -> list[list]:
        """Return three columns: each text's shingle count, shingle set fingerprint and sketch."""
        sets = self.shingle_sets(texts)
        fingerprints = [
            hashlib.blake2b(hashes.tobytes(), digest_size=16).digest()
            for hashes in sets
        ]
        return [
            [len(hashes) for hashes in sets],
            fingerprints,
            [hashes[: self.sketch_size] for hashes in sets],
        ]

    def fewest_shared(
        self, sample_size: np.ndarray, population_size: np.ndarray
    ) -> np.ndarray:
        """Return the lower confidence bound on a matching pair's overlap within a sample."""
        threshold = self.percent / 100
        unsampled_fraction = np.maximum(1 - sample_size / population_size, 0)
        return (
            threshold * sample_size
            - self.sigmas
            * np.sqrt(sample_size * threshold * (1 - threshold) * unsampled_fraction)
            - 1e-9
        )

    def least_overlaps(self) -> list[int]:
        """Return the minimum sketch overlap with a matching set, for each set size from 1 up.

        The last entry applies to all larger sets.
        """
        k = self.sketch_size
        sizes = np.append(np.arange(1, 4 * self.sketch_size), np.inf)
        sample_bounds = self.fewest_shared(
            np.full(len(sizes), k), sizes * 100 / self.percent
        )
        overlaps = np.ceil(np.minimum(sizes * self.percent / 100, sample_bounds))
        return np.maximum(overlaps, 1).astype(int).tolist()


class _Tile:
    """A bounded batch of sets, with values encoded as dense, order-preserving IDs from 0."""

    def __init__(self, sets: list[np.ndarray], rule: SimilarityConfig):
        self.rule = rule
        self.sizes = np.array([len(shingles) for shingles in sets])
        _, shingle_ids, doc_freqs = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        sets = np.split(shingle_ids, np.cumsum(self.sizes)[:-1])
        padding_id, k = len(doc_freqs), rule.sketch_size
        self.sketches = np.full((len(sets), k), padding_id)
        for sketch, shingles in zip(self.sketches, sets):
            sketch[: len(shingles)] = shingles[:k]
        self.known_up_to = np.where(
            self.sizes > k, self.sketches[:, -1], padding_id - 1
        )
        self.shared = [shingles[doc_freqs[shingles] > 1] for shingles in sets]
        self.shared_sizes = np.array([len(shingles) for shingles in self.shared])
        self._marks = np.zeros(padding_id + 1, bool)

    def _enough(
        self, overlaps: np.ndarray, index: int, others: np.ndarray
    ) -> np.ndarray:
        return 100 * overlaps >= self.rule.percent * (
            self.sizes[index] + self.sizes[others] - overlaps
        )

    def candidates(self, index: int, others: np.ndarray) -> np.ndarray:
        """Prune ``others`` to candidate matches for set ``index`` by size and union sketch."""
        max_overlaps = np.minimum(self.shared_sizes[index], self.shared_sizes[others])
        others = others[self._enough(max_overlaps, index, others)]
        sketch = self.sketches[index, : self.sizes[index]]
        other_sketches = self.sketches[others]
        self._marks[sketch] = True
        overlaps = self._marks[other_sketches].sum(axis=1)
        self._marks[sketch] = False
        cutoffs = np.minimum(self.known_up_to[index], self.known_up_to[others])
        sample_sizes = (
            np.searchsorted(sketch, cutoffs, "right")
            + (other_sketches <= cutoffs[:, None]).sum(axis=1)
            - overlaps
        )
        max_union_sizes = (self.sizes[index] + self.sizes[others]) / (
            1 + self.rule.percent / 100
        )
        return others[
            overlaps >= self.rule.fewest_shared(sample_sizes, max_union_sizes)
        ]

    def confirmed(self, index: int, others: np.ndarray) -> np.ndarray:
        """Return ``others`` whose exact Jaccard similarity to set ``index`` meets the threshold."""
        self._marks[self.shared[index]] = True
        overlaps = [
            np.count_nonzero(self._marks[self.shared[other]]) for other in others
        ]
        self._marks[self.shared[index]] = False
        return others[self._enough(np.array(overlaps, int), index, others)]


def merge_similar_groups(
    sets: list[np.ndarray], group_ids: np.ndarray, rule: SimilarityConfig
) -> np.ndarray:
    """Return each set's group ID after merging the groups of similar sets into the lowest ID.

    Sets already in the same group are not compared, so n duplicates cost n comparisons.
    """
    tile = _Tile(sets, rule)
    group_ids = group_ids.copy()
    for index in range(len(sets) - 1):
        others = index + 1 + np.flatnonzero(group_ids[index + 1 :] != group_ids[index])
        if len(others) == 0:
            break
        if len(matches := tile.confirmed(index, tile.candidates(index, others))):
            ids_to_merge = np.append(group_ids[matches], group_ids[index])
            group_ids[np.isin(group_ids, ids_to_merge)] = ids_to_merge.min()
    return group_ids
