"""Batch scoring and training for a hashed maximum-entropy model with a class-factored softmax.

The softmax is hierarchical, with ``width`` outcomes per node (Goodman, "Classes for Fast Maximum Entropy Training",
2001). Each outcome of a node is a *slot*, which is either a token or a link to a child node. A feature is a fingerprint
of some of the tokens preceding the target. Hashing it with the node selects a row of weights, one per outcome, so each
token accesses only a few rows of the weight table.
"""

from collections.abc import Iterator

import numpy as np

# Sentinel for the root node's parent slot.
NO_SLOT = -1

# Knuth's multiplier for hashing 32-bit integers.
_HASH_MULTIPLIER = 2654435761
_BATCH_TOKENS = 2048
# Added to each row's update count to limit its initial step size.
_WARMUP = 200

# Strata for sampling: one sample is drawn from each half of the distribution.
_STRATA = np.array([[0], [1]], np.float32)


class MaxentModel:
    """Hashed feature weights applied to the prior probabilities in ``shares[node, outcome]``.

    Slots index ``shares`` in row-major order, and ``parents`` holds each node's parent slot. Tokens are passed as
    ``slots`` and ``contexts[feature, token]``, which are 32-bit hashes. Weights are stored exponentiated in
    ``factors[row, outcome]``, so the softmax needs only products. Each feature has its own block of rows, whose size
    is a power of two.
    """

    def __init__(self, masses: np.ndarray, parents: np.ndarray, weights: np.ndarray):
        self.parents = parents
        self.shares = (masses / masses.sum(axis=1, keepdims=True)).astype(np.float32)
        self.factors = np.exp(weights.astype(np.float32))

    def hashed_rows(self, contexts: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return the weight row index for each context at its node, with shape ``[feature, token]``."""
        bits = (len(self.factors) // len(contexts)).bit_length() - 1
        hashes = contexts ^ nodes.astype(np.uint32) * _HASH_MULTIPLIER
        hashes *= _HASH_MULTIPLIER
        hashes >>= 32 - bits
        hashes += np.arange(len(contexts), dtype=np.uint32)[:, None] << bits
        return hashes.astype(np.intp)

    def log_probabilities(self, slots: np.ndarray, contexts: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each slot given its context."""
        probs = np.ones(len(slots))
        ones = np.ones(self.shares.shape[1], np.float32)
        for token_indices, _, scores, targets in self._predictions(slots, contexts):
            probs[token_indices] *= scores[np.arange(len(scores)), targets] / (
                scores @ ones
            )
        return np.log(probs)

    def learn(
        self,
        slots: np.ndarray,
        contexts: np.ndarray,
        update_counts: np.ndarray,
        rate: float,
        min_batches: int = 1,
    ) -> None:
        """Apply one gradient step per batch, in place. ``update_counts[row]`` is incremented and decays the step size.

        A token's gradient is its observed outcome minus the expected outcome. Two stratified samples from the model
        give an unbiased estimate of the expectation, so each step updates three weights rather than the whole row.
        """
        width = self.shares.shape[1]
        rng = np.random.default_rng(len(slots))
        cumsum_matrix = np.tril(np.ones((width, width), np.float32))
        outcome_dtype = np.min_scalar_type(width)
        # Shuffle the tokens so that no single document dominates a batch.
        order = rng.permutation(len(slots))
        batch_size = min(len(slots) // min_batches + 1, _BATCH_TOKENS)
        for _, rows, scores, targets in self._predictions(
            slots.take(order), contexts.take(order, axis=1), batch_size
        ):
            cumulative = cumsum_matrix @ scores.T
            cutoffs = (rng.random(len(scores), np.float32) + _STRATA) * (
                cumulative[-1] / len(_STRATA)
            )
            samples = [
                (cumulative[:-1] < cutoff)
                .view(np.uint8)
                .sum(axis=0, dtype=outcome_dtype)
                for cutoff in cutoffs
            ]
            old_counts = update_counts.take(rows)
            np.add.at(update_counts, rows.ravel(), update_counts.dtype.type(1))
            new_counts = update_counts.take(rows)
            row_offsets = rows * width
            # Cap each row's update at its mean gradient, however often the row occurs in the batch.
            penalty = (
                np.exp(
                    -0.5
                    / (np.sqrt(new_counts + _WARMUP) / rate + new_counts - old_counts)
                )
                .astype(np.float32)
                .ravel()
            )
            for outcomes, factor in zip(
                [targets, *samples], [1 / (penalty * penalty), penalty, penalty]
            ):
                np.multiply.at(
                    self.factors.ravel(),
                    (row_offsets + outcomes.astype(np.intp)).ravel(),
                    factor,
                )

    def _predictions(
        self, slots: np.ndarray, contexts: np.ndarray, batch_size: int = _BATCH_TOKENS
    ) -> Iterator[tuple]:
        """Yield batches of (token indices, weight rows, unnormalized scores, target outcomes), from leaf to root."""
        width = self.shares.shape[1]
        token_indices = np.arange(len(slots))
        while len(active := np.flatnonzero(slots != NO_SLOT)):
            token_indices = token_indices.take(active)
            slots = slots.take(active)
            nodes = slots // width
            for batch in (
                slice(start, start + batch_size)
                for start in range(0, len(nodes), batch_size)
            ):
                rows = self.hashed_rows(
                    contexts.take(token_indices[batch], axis=1), nodes[batch]
                )
                scores = self.shares.take(nodes[batch], axis=0)
                for feature_rows in rows:
                    scores *= self.factors.take(feature_rows, axis=0)
                yield token_indices[batch], rows, scores, slots[batch] - nodes[
                    batch
                ] * width
            slots = self.parents.take(nodes)


def build_class_tree(masses: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-node masses and parent slots of a two-level tree that predicts a class, then a slot within it."""
    classes = masses.reshape(width, width)
    return np.vstack([classes, classes.sum(axis=1)]), np.append(
        width * width + np.arange(width), NO_SLOT
    )


def build_huffman_tree(
    masses: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the per-node masses, parent slots and leaf slots of a ``width``-ary Huffman tree.

    A tree with a single leaf has no internal nodes.
    """
    n_nodes = -(-(len(masses) - 1) // (width - 1))
    n_leaves = n_nodes * (width - 1) + 1
    all_masses = np.append(masses, np.zeros(n_leaves + n_nodes - len(masses)))
    queue, merged = np.arange(n_leaves), np.arange(0)
    while len(queue) > 1:
        queue = queue[np.argsort(all_masses[queue], kind="stable")]
        # All entries no heavier than the lightest new node can be merged in the same iteration.
        n_groups = (
            np.searchsorted(all_masses[queue], all_masses[queue[:width]].sum(), "right")
            // width
        )
        children = queue[: n_groups * width]
        nodes = n_leaves + len(merged) // width + np.arange(n_groups)
        all_masses[nodes] = all_masses[children].reshape(-1, width).sum(axis=1)
        queue = np.append(queue[len(children) :], nodes)
        merged = np.append(merged, children)
    slots = np.full(len(all_masses), NO_SLOT)
    slots[merged] = np.arange(len(merged))
    return (
        all_masses[merged].reshape(-1, width),
        slots[n_leaves:].copy(),
        slots[: len(masses)],
    )
