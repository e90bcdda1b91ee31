"""Multi-probe locality-sensitive hashing (LSH) for inner products, using a p-stable hash family.

A hash is floor((dot(a, v) + b) / width) for a Gaussian a (Datar et al., 2004), and a bucket is a
tuple of hashes. Indexed vectors are scaled into the unit ball and augmented with one component to
give them unit norm, which reduces maximum inner product search to nearest neighbour search
(Neyshabur and Srebro, 2015). A query also probes adjacent buckets, in descending order of estimated
success probability (Lv et al., "Multi-Probe LSH", 2007).
"""

import heapq
import math
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np

MAX_HASHES, MAX_PROBES = 32, 256


@dataclass(frozen=True)
class StableHashing:
    """LSH index parameters. With zero hashes there is a single bucket and search is exhaustive."""

    dimension: int
    max_norm: float
    tables: int = 1
    hashes: int = 0
    width: float = 1.0
    probes: int = 1
    seed: int = 0

    def _positions(self, augmented: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return random projections in units of ``width``, and each hash's bucket key multiplier."""
        # Draw from separate RNG streams in table order, so adding tables leaves earlier ones intact.
        direction_rng, offset_rng, multiplier_rng = np.random.default_rng(
            self.seed
        ).spawn(3)
        shape = self.tables, self.hashes
        directions = direction_rng.standard_normal(
            (math.prod(shape), self.dimension + 1)
        )
        projections = (augmented @ directions.T).reshape(
            len(augmented), *shape
        ) / self.width
        return (
            projections + offset_rng.random(shape),
            multiplier_rng.integers(-(2**63), 2**63, shape) | 1,
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket keys of indexed vectors, with shape (vectors, tables)."""
        scaled = vectors / self.max_norm
        extra_component = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))
        projections, multipliers = self._positions(
            np.column_stack([scaled, extra_component])
        )
        return (np.floor(projections).astype(np.int64) * multipliers).sum(axis=2)

    def probed(self, queries: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe per query and table, by descending success probability."""
        scaled = queries / np.abs(queries).max(axis=1, keepdims=True)
        normalised = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
        projections, multipliers = self._positions(
            np.column_stack([normalised, np.zeros(len(normalised))])
        )
        slots = np.floor(projections)
        base_keys = (slots.astype(np.int64) * multipliers).sum(axis=2, keepdims=True)
        distances = np.concatenate(
            [projections - slots, slots + 1 - projections], axis=2
        )
        key_deltas = np.broadcast_to(
            np.concatenate([-multipliers, multipliers], axis=1), distances.shape
        )
        sorted_deltas = np.take_along_axis(
            key_deltas, np.argsort(distances, axis=2), axis=2
        )
        return (
            base_keys
            + sorted_deltas @ generate_perturbations(self.hashes, self.probes).T
        )


def generate_perturbations(hashes: int, count: int) -> np.ndarray:
    """Generate up to ``count`` perturbation sets as rows of 0 and 1, lowest score first.

    Column j represents a query's j-th nearest slot boundary. A set's score is the sum of expected
    squared distances to the boundaries it crosses. No set crosses both boundaries of one hash.
    """
    rank = np.arange(1, hashes + 1)
    near_costs = rank * (rank + 1) / (4 * (hashes + 1) * (hashes + 2))
    costs = np.concatenate(
        [near_costs, (1 - rank / (hashes + 1) + near_costs)[::-1]]
    ).tolist()
    last = len(costs) - 1
    perturbations = [()]
    heap = [(costs[0], (0,))] if hashes else []
    while heap and len(perturbations) < count:
        _, candidate = heapq.heappop(heap)
        if not any(last - boundary in candidate for boundary in candidate):
            perturbations.append(candidate)
        if candidate[-1] < last:
            for prefix in (candidate[:-1], candidate):
                successor = (*prefix, candidate[-1] + 1)
                heapq.heappush(
                    heap, (sum(costs[boundary] for boundary in successor), successor)
                )
    return np.array(
        [[j in candidate for j in range(len(costs))] for candidate in perturbations],
        np.int64,
    )


def tune_index(
    index: StableHashing,
    queries: np.ndarray,
    neighbours: np.ndarray,
    buckets: float,
    recall: float,
    table_cost: Callable[[int], float] = float,
) -> StableHashing:
    """Return index parameters that reach the target ``recall`` on (query, true neighbour) pairs.

    The width is proportional to the neighbour distance. The hash count is chosen to give about
    ``buckets`` buckets, and is reduced if ``MAX_PROBES`` cannot reach the target. Tables, capped at
    ``index.tables``, are then traded off against probes to minimise total cost, where
    ``table_cost`` gives the cost of one table for a given number of probes.
    """
    cosines = (
        (queries * neighbours).sum(axis=1)
        / np.linalg.norm(queries, axis=1)
        / index.max_norm
    )
    width = 2.5 * math.sqrt(max(2 - 2 * np.quantile(cosines, 0.25), 1e-4))
    # Single-hash collision probability for two unrelated unit vectors, which are sqrt(2) apart.
    ratio = width / 2
    collision_prob = math.erf(ratio) - (1 - math.exp(-(ratio**2))) / (
        ratio * math.sqrt(math.pi)
    )
    max_hashes = min(
        max(round(math.log(max(buckets, 1)) / -math.log(collision_prob)), 2), MAX_HASHES
    )
    unique_queries, query_indices = np.unique(queries, axis=0, return_inverse=True)
    for hashes in range(max_hashes, 0, -1):
        trial = replace(index, hashes=hashes, width=width, probes=MAX_PROBES)
        probe_keys, neighbour_keys = trial.probed(unique_queries), trial.buckets(
            neighbours
        )
        hits = np.array(
            [
                probe_keys[q] == keys[:, None]
                for q, keys in zip(query_indices, neighbour_keys)
            ]
        )
        recalls = np.maximum.accumulate(
            np.maximum.accumulate(hits, axis=1), axis=2
        ).mean(axis=0)
        candidates = [
            replace(trial, tables=tables, probes=int(meets_target.argmax()) + 1)
            for tables, meets_target in enumerate(recalls >= recall, 1)
            if meets_target.any()
        ]
        if candidates:
            return min(
                candidates, key=lambda config: config.tables * table_cost(config.probes)
            )
    return replace(index, tables=1, hashes=0, probes=1)
