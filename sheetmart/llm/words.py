"""Vectorized word tokenization for batches of text, without allocating a Python object per word."""

import re

import numpy as np
import pyarrow as pa

from sheetmart.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    from_binary_array,
    segment_positions,
    mix64,
    to_binary_array,
)


def byte_class(pattern: bytes) -> bytes:
    """Build a ``byte_class_mask`` lookup table that flags the bytes matching a regular expression."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


def byte_class_mask(data: bytes, table: bytes) -> np.ndarray:
    return np.frombuffer(data.translate(table), bool)


# Byte classes that define word characters. Non-ASCII characters always count as word characters.
NON_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9a-z\x80-\xFF]")
ALPHABETIC = byte_class(rb"[a-z\x80-\xFF]")

_UTF8_CONTINUATION = byte_class(rb"[\x80-\xBF]")


class Words:
    """A batch of texts tokenized into words, with ASCII letters lowercased.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` spans word indices ``bounds[t]:bounds[t + 1]``.
    """

    def __init__(self, texts: pa.Array, word_bytes: bytes = NON_SPACE):
        data, self._text_bounds = from_binary_array(texts)
        self.data = data.lower()
        is_word_byte = byte_class_mask(self.data, word_bytes)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self._text_bounds] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self._text_bounds)

    def spellings(self) -> pa.LargeBinaryArray:
        offsets = np.append(
            np.column_stack([self.starts, self.ends]).ravel(), len(self.data)
        )
        return to_binary_array(self.data, offsets).take(
            np.arange(0, len(offsets) - 1, 2)
        )

    def fingerprints(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in 8-byte chunks."""
        byte_windows = np.ndarray(
            len(self.data), "<u8", self.data + bytes(8), strides=1
        )

        def hash_chunks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            remaining = remaining.view(np.uint64)
            chunks = byte_windows[starts] << (
                np.uint64(64) - np.uint64(8) * np.minimum(remaining, np.uint64(8))
            )
            return mix64(chunks + remaining * GOLDEN_RATIO_64)

        lengths = self.ends - self.starts
        hashes = hash_chunks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        extra_chunk_counts = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_chunk_counts)
        starts = self.starts[word_indices] + 8 * (
            segment_positions(lengths_to_offsets(extra_chunk_counts)) + 1
        )
        np.add.at(
            hashes, word_indices, hash_chunks(starts, self.ends[word_indices] - starts)
        )
        return hashes

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def character_spans(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and exclusive end of each word range in its original text, as code point offsets."""
        byte_offsets = np.stack(
            [
                self._text_bounds[self.text_of(first)],
                self.starts[first],
                self.ends[last],
            ]
        )
        text_start, start, end = byte_offsets - np.searchsorted(
            np.flatnonzero(byte_class_mask(self.data, _UTF8_CONTINUATION)), byte_offsets
        )
        return start - text_start, end - text_start


def extend_ngram_hashes(
    ngram_hashes: np.ndarray, word_hashes: np.ndarray
) -> np.ndarray:
    """Return the hash of each n-gram after appending one more word."""
    return mix64(ngram_hashes * GOLDEN_RATIO_64 + word_hashes)
