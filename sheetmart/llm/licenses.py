"""Detect licenses in documents using the Dice coefficient of word bigrams, 2 |P & T| / (|P| + |T|).

A license is usually a small part of a document, so each template T is compared with passages P. To reach a
threshold t, a passage needs between |T| t / (2 - t) and |T| (2 - t) / t bigrams, and the overlap must reach the
lower bound. These size bounds prune nearly every template for a document and limit the search window for the rest.
"""

from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from sheetmart.llm.arrays import (
    lengths_to_offsets,
    from_list_array,
    segment_ids,
    segment_positions,
    to_list_array,
)
from sheetmart.llm.license_texts import TEMPLATES, LicenseTemplate
from sheetmart.llm.tasks import annotate_documents
from sheetmart.llm.words import Words, byte_class, extend_ngram_hashes

# Typographic quotes, dashes and spaces must delimit words just like their ASCII equivalents.
_ASCII_ALPHANUMERIC = byte_class(rb"[0-9a-z]")
_MATCH_TYPE = (
    "struct<license: string, category: string, score: double, start: long, end: long>"
)
# Prevents floating-point error from rounding an exact integer bound to the adjacent integer.
_EPSILON = 1e-9


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    threshold: float = 0.85,
    keep: Sequence[str] = ("doc_id",),
    text: str = "text",
) -> DataFrame:
    """Return each document's ``keep`` columns, ``matches``, and top match's ``license``, ``category`` and ``score``.

    Texts are normalized to lowercase runs of ASCII letters and digits. A match is a passage whose distinct bigrams
    score at least ``threshold`` against a template's, reported with character offsets (end exclusive). Overlaps are
    resolved by highest score, then larger template, then earlier template. Matches are sorted by template size
    descending, then by position, so a license ranks above an "All rights reserved" line that precedes it.

    A text with no match, including a null or empty one, gets empty ``matches`` and nulls in the other result columns.
    There is one output row per input row, including duplicates; empty input gives empty output. Texts are never
    truncated, and result columns overwrite ``keep`` columns with the same name.
    """
    index = _TemplateIndex(templates, threshold)

    def scan_batch(texts: pa.Array) -> list[list]:
        matches = index.matches(texts)
        top_matches = [
            text_matches[0] if text_matches else (None,) * 3 for text_matches in matches
        ]
        return [
            *([match[field] for match in top_matches] for field in range(3)),
            matches,
        ]

    result_schema = (
        f"license string, category string, score double, matches array<{_MATCH_TYPE}>"
    )
    return annotate_documents(documents, text, keep, result_schema, scan_batch)


class _TemplateIndex:
    """Inverted index from bigrams to the templates that contain them."""

    def __init__(self, templates: Sequence[LicenseTemplate], threshold: float):
        self._names = [(template.license, template.category) for template in templates]
        self._threshold = threshold
        words = Words(
            pa.array([template.text for template in templates], pa.string()),
            _ASCII_ALPHANUMERIC,
        )
        bigrams, is_valid = _bigrams(words)
        codes, unique_bigrams = pd.factorize(bigrams[is_valid])
        bigram_ids, template_ids = np.unique(
            np.stack([codes, segment_ids(words.bounds)[is_valid]]), axis=1
        )
        self._bigrams = pd.Index(unique_bigrams)
        self._holders = to_list_array(
            template_ids, lengths_to_offsets(np.bincount(bigram_ids))
        )
        self._sets = [
            bigram_ids[template_ids == template_id]
            for template_id in range(len(templates))
        ]
        self._sizes = np.bincount(template_ids, minlength=len(templates))
        self._fewest = np.ceil(
            self._sizes * threshold / (2 - threshold) - _EPSILON
        ).astype(np.int64)
        # Long texts repeat many bigrams, so the maximum passage length uses the template's total count, not its distinct count.
        self._lengths = np.maximum(np.diff(words.bounds) - 1, 1)
        self._most = np.floor(
            self._lengths * (2 - threshold) / threshold + _EPSILON
        ).astype(np.int64)

    def matches(self, texts: pa.Array) -> list[list[tuple]]:
        words = Words(texts, _ASCII_ALPHANUMERIC)
        bigrams, is_valid = _bigrams(words)
        bigram_ids = np.where(is_valid, self._bigrams.get_indexer(bigrams), -1)
        passages = []
        for text_id, candidates in groupby(
            self._candidates(words, bigram_ids), lambda candidate: candidate[0]
        ):
            start, end = words.bounds[text_id : text_id + 2]
            prev_positions = _previous_occurrences(bigrams[start:end])
            for _, template_id in candidates:
                for score, first, last in self._passages(
                    prev_positions, bigram_ids[start:end], template_id
                ):
                    passages.append(
                        (
                            -score,
                            -self._sizes[template_id],
                            template_id,
                            start + first,
                            start + last + 1,
                        )
                    )

        is_covered = np.zeros(len(bigrams), bool)
        selected = []
        for negated_score, negated_size, template_id, first, last in sorted(passages):
            if not is_covered[first:last].any():
                is_covered[first:last] = True
                selected.append(
                    (negated_size, first, last, template_id, -negated_score)
                )

        matches = [[] for _ in range(len(texts))]
        if selected:
            _, first, last, template_ids, scores = map(np.array, zip(*sorted(selected)))
            starts, ends = words.character_spans(first, last)
            for text_id, template_id, *score_and_span in zip(
                words.text_of(first), template_ids, scores, starts, ends
            ):
                matches[text_id].append((*self._names[template_id], *score_and_span))
        return matches

    def _candidates(
        self, words: Words, bigram_ids: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Return the (text, template) index pairs that share the minimum number of bigrams required for a match."""
        hits = np.flatnonzero(bigram_ids >= 0)
        distinct_hits = pd.unique(
            words.text_of(hits) * len(self._bigrams) + bigram_ids[hits]
        )
        text_ids, hit_bigram_ids = np.divmod(distinct_hits, len(self._bigrams))
        postings, offsets = from_list_array(self._holders.take(hit_bigram_ids))
        pairs, overlaps = np.unique(
            text_ids[segment_ids(offsets)] * len(self._sets) + postings,
            return_counts=True,
        )
        text_ids, template_ids = np.divmod(pairs, len(self._sets))
        is_candidate = overlaps >= self._fewest[template_ids]
        return zip(text_ids[is_candidate].tolist(), template_ids[is_candidate].tolist())

    def _passages(
        self, prev_positions: np.ndarray, bigram_ids: np.ndarray, template_id: int
    ) -> Iterator[tuple[float, int, int]]:
        """Yield (score, first bigram, last bigram) for the best passage from each start, if it reaches the threshold.

        Adding a shared bigram never lowers the score, so the only starts to check are the beginning of each run of
        shared bigrams and multiples of the template length into that run.
        """
        is_shared = np.isin(bigram_ids, self._sets[template_id], kind="table")
        hits = np.flatnonzero(is_shared)
        hits_in_window = np.searchsorted(
            hits, hits + self._most[template_id]
        ) - np.arange(len(hits))
        run_offsets = segment_positions(
            np.append(np.flatnonzero(np.diff(hits, prepend=-2) > 1), len(hits))
        )
        for first in hits[
            (hits_in_window >= self._fewest[template_id])
            & (run_offsets % self._lengths[template_id] == 0)
        ].tolist():
            window = slice(first, first + self._most[template_id])
            is_new = prev_positions[window] < first
            scores = (
                2
                * np.cumsum(is_new & is_shared[window])
                / (np.cumsum(is_new) + self._sizes[template_id])
            )
            best_offset = scores.argmax()
            if scores[best_offset] >= self._threshold:
                yield scores[best_offset], first, first + best_offset


def _previous_occurrences(values: np.ndarray) -> np.ndarray:
    """Return the index of each value's previous occurrence, or -1. It is new to any passage starting after that index."""
    order = np.argsort(values, kind="stable")
    is_duplicate = values[order[1:]] == values[order[:-1]]
    prev_positions = np.full(len(values), -1)
    prev_positions[order[1:][is_duplicate]] = order[:-1][is_duplicate]
    return prev_positions


def _bigrams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the bigram starting at each word, and a mask of those that do not cross a text boundary."""
    word_hashes = words.fingerprints()
    is_valid = np.ones(len(word_hashes) + 1, bool)
    is_valid[words.bounds] = False
    return extend_ngram_hashes(word_hashes, np.roll(word_hashes, -1)), is_valid[1:]
