"""Multi-probe locality-sensitive hashing (LSH) with 2-stable (Gaussian) projections.

Based on Datar et al., "Locality-Sensitive Hashing Scheme Based on p-Stable Distributions", 2004, and Lv et al.,
"Multi-Probe LSH", 2007. For unit vectors, Euclidean and cosine distance give the same nearest neighbours.
"""

import heapq

import numpy as np

# Quantization cell width, and the resulting per-projection collision probability of two orthogonal unit vectors.
CELL_WIDTH = 3.0
COLLISION_PROBABILITY = 0.63

# Maximum probes for a single table, as a multiple of the per-table average.
_PROBE_SKEW_FACTOR = 4


class StableHash:
    """Hash functions for ``tables`` LSH tables, each using ``projections`` random projections."""

    def __init__(
        self, dimensions: int, tables: int, projections: int, probes: int, seed: int = 0
    ):
        rng = np.random.default_rng(seed)
        self.projections = projections
        self.probes = probes
        self._directions = (
            rng.normal(size=(dimensions, tables, projections)) / CELL_WIDTH
        )
        self._shifts = rng.uniform(size=(tables, projections))
        # Bucket ids are linear in the cell coordinates, so computing an adjacent bucket's id takes one addition.
        self._multipliers = rng.integers(1 << 62, size=(tables, projections))
        self._salts = rng.integers(1 << 62, size=tables)
        self._perturbations = perturbation_sets(
            projections, -(-_PROBE_SKEW_FACTOR * probes // tables)
        )

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the bucket id of each unit vector in each table."""
        return self._locate(unit_vectors)[0]

    def probe_sequences(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each query's buckets to probe across all tables, starting with the most likely to hold a neighbour.

        The probability decreases with the sum of squared distances to the cell boundaries crossed to reach a bucket.
        """
        base_buckets, cell_offsets = self._locate(unit_vectors)
        distances = np.concatenate([cell_offsets, 1 - cell_offsets], axis=2)
        deltas = np.broadcast_to(
            np.hstack([-self._multipliers, self._multipliers]), distances.shape
        )
        boundary_order = np.argsort(distances, axis=2, kind="stable")
        costs = (
            np.take_along_axis(distances, boundary_order, 2) ** 2
            @ self._perturbations.T
        )
        buckets = (
            base_buckets[:, :, None]
            + np.take_along_axis(deltas, boundary_order, 2) @ self._perturbations.T
        )
        probe_order = np.argsort(
            costs.reshape(len(unit_vectors), -1), axis=1, kind="stable"
        )[:, : self.probes]
        return np.take_along_axis(
            buckets.reshape(len(unit_vectors), -1), probe_order, 1
        )

    def _locate(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cells, cell_offsets = np.divmod(
            np.tensordot(unit_vectors, self._directions, 1) + self._shifts, 1
        )
        return (cells.astype(np.int64) * self._multipliers).sum(
            axis=2
        ) + self._salts, cell_offsets


def perturbation_sets(projections: int, count: int) -> np.ndarray:
    """Return the perturbation sets with the lowest expected cost, as 0/1 rows over cell boundaries, nearest first."""
    ranks = np.arange(1, projections + 1)
    near_costs = ranks * (ranks + 1) / (4 * (projections + 1) * (projections + 2))
    costs = np.concatenate(
        [near_costs, (1 - ranks / (projections + 1) + near_costs)[::-1]]
    ).tolist()
    last_index = len(costs) - 1
    valid_sets, heap = [()], [(costs[0], (0,))]
    while heap and len(valid_sets) < count:
        _, boundaries = heapq.heappop(heap)
        # Boundaries i and last_index - i are opposite sides of a cell, so a valid set cannot contain both.
        if not any(last_index - i in boundaries for i in boundaries):
            valid_sets.append(boundaries)
        if boundaries[-1] < last_index:
            for successor in (
                (*boundaries[:-1], boundaries[-1] + 1),
                (*boundaries, boundaries[-1] + 1),
            ):
                heapq.heappush(heap, (sum(costs[i] for i in successor), successor))
    return np.array(
        [[i in boundaries for i in range(len(costs))] for boundaries in valid_sets],
        np.int64,
    )
