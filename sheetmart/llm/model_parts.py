"""In-memory representations of the language model's two components, as used within a task.

The fixed-size ``Trunk`` predicts a class and then a slot. Three quarters of its slots hold the most frequent tokens.
Each remaining slot represents all rare tokens with the same *shape*, a hash of their first and last letters. Rare
tokens are partitioned into *shards*, and each shard's ``Branch`` predicts one of its own tokens from the context.
Branches grow with the vocabulary, first in size and then in number, and a task holds only one at a time.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa

from sheetmart.llm.arrays import lengths_to_offsets, segment_positions, mix64
from sheetmart.llm.maxent import MaxentModel, build_class_tree, build_huffman_tree
from sheetmart.llm.words import Words

# Additive smoothing applied to every count, including that of unknown tokens.
PSEUDO_COUNT = 0.5
N_TRUNK_FEATURES = 5

_END_TOKEN = 0
_START_PADDING_TOKEN = 2**32 - 1
_MIN_BRANCH_ROWS = 64


def count_shapes(width: int) -> int:
    return width * width // 4


def tokenize(
    texts: pa.Array, n_shapes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's 64-bit fingerprint, each token's shape, and the token offsets of the texts."""
    words = Words(texts)
    data = np.frombuffer(words.data, np.uint8)
    last = words.ends - 1
    letters = data[
        [
            words.starts,
            np.minimum(words.starts + 1, last),
            np.maximum(last - 1, words.starts),
            last,
        ],
    ]
    shapes = mix64(
        np.ascontiguousarray(letters.T).view("<u4").ravel().astype(np.uint64)
    ) % np.uint64(n_shapes)
    text_ends = words.bounds[1:]
    tokens = np.insert(words.fingerprints().view(np.int64), text_ends, _END_TOKEN)
    return (
        tokens,
        np.insert(shapes.astype(np.int32), text_ends, 0),
        words.bounds + np.arange(len(words.bounds)),
    )


@dataclass(frozen=True)
class Trunk:
    """Top-level model: the ``common`` tokens by slot, smoothed counts per slot, and half-precision ``weights``."""

    common: pd.Index
    masses: np.ndarray
    shards_per_shape: int
    weights: np.ndarray

    @property
    def width(self) -> int:
        return self.weights.shape[1]

    @property
    def first_shape_slot(self) -> int:
        return len(self.masses) - count_shapes(self.width)

    @property
    def n_shards(self) -> int:
        return count_shapes(self.width) * self.shards_per_shape

    @cached_property
    def maxent(self) -> MaxentModel:
        """The cached model. It is shared across a worker's tasks, so it must not be trained."""
        return self.new_maxent()

    def new_maxent(self) -> MaxentModel:
        return MaxentModel(*build_class_tree(self.masses, self.width), self.weights)


class TokenizedBatch:
    """Texts encoded for a trunk: ``tokens``, their ``slots``, text offsets (``bounds``) and ``rare`` token indices."""

    def __init__(self, texts: pa.Array, trunk: Trunk):
        self.tokens, shapes, self.bounds = tokenize(texts, count_shapes(trunk.width))
        self.slots = trunk.common.get_indexer(self.tokens)
        self.rare = np.flatnonzero(self.slots < 0)
        self.slots[self.rare] = trunk.first_shape_slot + shapes[self.rare]
        self._trunk = trunk

    def shards(self, rare_indices: np.ndarray) -> np.ndarray:
        shapes = self.slots[rare_indices] - self._trunk.first_shape_slot
        shards_per_shape = self._trunk.shards_per_shape
        return shapes * shards_per_shape + self.tokens[rare_indices] % shards_per_shape

    def branch_contexts(self, rare_indices: np.ndarray) -> np.ndarray:
        """Return the bigram and distance-2 skip-gram features, with shape ``[token, feature]``."""
        return self.contexts[: Branch.N_FEATURES].take(rare_indices, axis=1).T

    @cached_property
    def contexts(self) -> np.ndarray:
        """Features: a bigram, two skip-grams, a trigram, and the previous slot (informative for unknown tokens too)."""
        lag1, lag2, lag3 = (self._back(self.tokens, distance) for distance in (1, 2, 3))
        return np.stack(
            [
                lag1,
                lag2,
                lag3,
                lag1 ^ (lag2 << 13 | lag2 >> 19),
                self._back(self.slots, 1),
            ]
        )

    def _back(self, values: np.ndarray, distance: int) -> np.ndarray:
        """Return the low 32 bits of ``values`` lagged by ``distance``, padded at the start of each text."""
        lagged = np.roll(values.astype(np.uint32), distance)
        pad_lengths = np.minimum(np.diff(self.bounds), distance)
        lagged[
            np.repeat(self.bounds[:-1], pad_lengths)
            + segment_positions(lengths_to_offsets(pad_lengths))
        ] = _START_PADDING_TOKEN
        return lagged


class Branch:
    """A deterministic Huffman tree model over a shard's tokens, plus a single outcome for all unknown tokens."""

    N_FEATURES = 2

    def __init__(self, tokens: np.ndarray, counts: np.ndarray, width: int):
        order = np.argsort(tokens)
        self._tokens = pd.Index(tokens[order])
        self._counts = np.append(counts[order], 0)
        masses, parents, self._slots = build_huffman_tree(
            self._counts + PSEUDO_COUNT, width
        )
        self.mass = (self._counts + PSEUDO_COUNT).sum()
        # The number of distinct contexts keeps growing with the corpus, even when the vocabulary does not.
        n_rows = 1 << round(
            np.log2(_MIN_BRANCH_ROWS + len(masses) + np.sqrt(self.mass))
        )
        self.maxent = MaxentModel(
            masses, parents, np.zeros((self.N_FEATURES * n_rows, width), np.float32)
        )

    def counts(self, tokens: np.ndarray) -> np.ndarray:
        return self._counts[self._tokens.get_indexer(tokens)]

    def choices(
        self, tokens: np.ndarray, contexts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the slots and contexts in the format that ``maxent`` expects."""
        return self._slots[self._tokens.get_indexer(tokens)], contexts.T.astype(
            np.uint32, order="C"
        )
