"""An Aho-Corasick automaton over word IDs, stored in three arrays at 16 bytes per state."""

import numpy as np

from sheetmart.llm.arrays import lengths_to_offsets

# ID for words that appear in no pattern. Also used as the separator between texts.
UNKNOWN_WORD = -1

_ROOT_STATE = 0
_WORDS_PER_LANE = 64


class WordAutomaton:
    """Matches the patterns ``words[start:start + length]``, which may overlap or contain duplicates.

    States are numbered breadth-first and keyed by ``parent * n_words + word``, so the keys are sorted and a
    transition is a binary search. ``endings`` holds the terminal state of each pattern.
    """

    def __init__(self, words: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        self._n_words = int(words.max(initial=0)) + 1
        self.endings = np.zeros(len(starts), np.int64)
        levels = [np.array([UNKNOWN_WORD])]
        for depth in range(lengths.max(initial=0)):
            active_patterns = np.flatnonzero(lengths > depth)
            transition_keys = (
                self.endings[active_patterns] * self._n_words
                + words[starts[active_patterns] + depth]
            )
            unique_keys, inverse = np.unique(transition_keys, return_inverse=True)
            self.endings[active_patterns] = sum(map(len, levels)) + inverse
            levels.append(unique_keys)
        self._level_bounds = lengths_to_offsets(list(map(len, levels)))
        self._keys = np.concatenate(levels)
        levels.clear()

        # Failure links point to the longest proper suffix that is a state; output links to the longest
        # suffix that is a pattern.
        self._failures, self._outputs = np.zeros((2, len(self._keys)), np.int32)
        self._outputs[self.endings] = self.endings
        for level in map(slice, self._level_bounds[2:-1], self._level_bounds[3:]):
            parents, last_words = np.divmod(self._keys[level], self._n_words)
            self._failures[level] = self._step(self._failures[parents], last_words)
            direct_outputs = self._outputs[level]
            self._outputs[level] = np.where(
                direct_outputs != _ROOT_STATE,
                direct_outputs,
                self._outputs[self._failures[level]],
            )

    def occurrences(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the last word and the terminal state of every pattern match."""
        last_idx = np.arange(len(words))
        end_states = self._outputs[self._scan(words)]
        matches = []
        while not matches or len(last_idx):
            last_idx = last_idx[end_states != _ROOT_STATE]
            end_states = end_states[end_states != _ROOT_STATE]
            matches.append((last_idx, end_states))
            end_states = self._outputs[self._failures[end_states]]
        return tuple(map(np.concatenate, zip(*matches)))

    def lengths(self, states: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._level_bounds, states, "right") - 1

    def _scan(self, words: np.ndarray) -> np.ndarray:
        """Return the state after each word.

        A state depends only on the last N words, where N is the longest pattern length. The input is therefore split
        into lanes that overlap enough to provide that context, and all lanes advance in one vectorized step.
        """
        overlap = max(len(self._level_bounds) - 3, 0)
        n_lanes = -(-len(words) // _WORDS_PER_LANE)
        padded = np.pad(
            words,
            (overlap, -len(words) % _WORDS_PER_LANE),
            constant_values=UNKNOWN_WORD,
        )
        states = [np.full(n_lanes, _ROOT_STATE)]
        for offset in range(overlap + _WORDS_PER_LANE):
            states.append(
                self._step(states[-1], padded[offset::_WORDS_PER_LANE][:n_lanes])
            )
        return np.column_stack(states[-_WORDS_PER_LANE:]).ravel()[: len(words)]

    def _step(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the next state for each state and word, following failure links as needed."""
        next_states = np.full(len(states), _ROOT_STATE)
        pending = np.flatnonzero(words != UNKNOWN_WORD)
        states = states[pending]
        while len(pending):
            transition_keys = states.astype(np.int64) * self._n_words + words[pending]
            candidates = np.searchsorted(self._keys, transition_keys)
            has_transition = self._keys.take(candidates, mode="clip") == transition_keys
            next_states[pending[has_transition]] = candidates[has_transition]
            needs_fallback = ~has_transition & (states != _ROOT_STATE)
            pending = pending[needs_fallback]
            states = self._failures[states[needs_fallback]]
        return next_states
