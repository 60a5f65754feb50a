"""Detect benchmark contamination in a corpus with an Aho-Corasick automaton.

Benchmark items and documents are tokenized the same way, into runs of letters and digits with A-Z lowercased, and
each word is mapped to its ID in the benchmark vocabulary. The automaton holds every window (word n-gram) of every item
and scans each document once. Documents are not shuffled.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_list,
    explode,
    expr,
    flatten,
    lit,
    octet_length,
    pmod,
    sha2,
    xxhash64,
)

from sheetmart.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    segment_positions,
    to_list_array,
)
from sheetmart.llm.automaton import UNKNOWN_WORD, WordAutomaton
from sheetmart.llm.frames import named, text_or_empty, exclude_columns
from sheetmart.llm.tasks import annotate_documents, cache_per_worker
from sheetmart.llm.words import ALPHANUMERIC, Words
from sheetmart.operators.skew import force_shuffle_join, allow_skew_join_split

_SPAN_TYPE = "struct<first_word: long, end_word: long, start: long, end: long>"
_RESULT_COLUMNS = ["n_words", "n_hit", "item_ids", "spans"]

# Sorts the spans from multiple automata and merges those that overlap or are adjacent.
_MERGE_SPANS_SQL = f"""
    aggregate(array_sort(concat(spans, coalesce(more_spans, array()))), cast(array() AS array<{_SPAN_TYPE}>), (done, next) ->
        CASE WHEN size(done) = 0 OR element_at(done, -1).end_word < next.first_word THEN array_append(done, next)
             WHEN element_at(done, -1).end_word >= next.end_word THEN done
             ELSE array_append(slice(done, 1, size(done) - 1), named_struct(
                 'first_word', element_at(done, -1).first_word, 'end_word', next.end_word,
                 'start', element_at(done, -1).start, 'end', next.end))
        END)
"""


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    keep: Sequence[str] = ("doc_id",),
    text: str = "text",
    item_id: str = "item_id",
    item_texts: Sequence[str] = ("text",),
    automaton_bytes: int = 128 << 20,
) -> DataFrame:
    """Return each document's ``keep`` columns and its overlap with the benchmark.

    A window is ``window_words`` consecutive words from one of an item's texts, such as its question or answer;
    a shorter text forms a single window. The result columns are ``n_words``, ``n_hit`` (words covered by any
    matching window), ``item_ids`` (sorted strings) and ``spans`` (ranges of matched words, as end-exclusive word
    indices and character offsets into the original text).

    Each automaton holds about ``automaton_bytes`` of windows, which by default is 13 MB of benchmark text, and uses
    about twice ``automaton_bytes`` of memory per worker. Only larger benchmarks are sharded across multiple automata.
    Each shard costs one scan of the documents, and sharding does not change the result.

    Null and empty texts have no words and match nothing, and an empty benchmark produces no matches. Items with the
    same ID are treated as one item; items with a null ID still match words but are omitted from ``item_ids``. Every
    input row produces a result, including duplicates, and texts are never truncated. Result columns replace ``keep``
    columns of the same name.
    """
    texts = array(*map(text_or_empty, item_texts))
    items = benchmark.select(
        named(item_id).cast("string").alias("item_id"), explode(texts).alias("text")
    ).distinct()
    total_bytes = items.agg(
        F.sum(
            window_words * octet_length("text") + expr("nvl(octet_length(item_id), 0)")
        )
    ).first()[0]
    n_shards = (total_bytes or 0) // automaton_bytes + 1
    first_shard, *other_shards = (
        items.filter(pmod(xxhash64("item_id", "text"), lit(n_shards)) == n)
        for n in range(n_shards)
    )

    keep_cols = exclude_columns(keep, _RESULT_COLUMNS)
    keep_aliases = [f"kept_{position}" for position in range(len(keep_cols))]
    source = documents.select(*map(named, keep_cols), text_or_empty(text)).toDF(
        *keep_aliases, "text"
    )
    if other_shards:
        source = source.withColumn("digest", sha2("text", 256))
        other_matches = [
            _scan(source, ["digest"], shard, window_words) for shard in other_shards
        ]
        matches = _merge_matches(
            _scan(source, [*keep_aliases, "digest"], first_shard, window_words),
            other_matches,
        )
    else:
        matches = _scan(source, keep_aliases, first_shard, window_words)
    n_hit = expr(
        "aggregate(spans, 0L, (total, span) -> total + span.end_word - span.first_word)"
    )
    return (
        matches.withColumn("n_hit", n_hit)
        .select(*keep_aliases, *_RESULT_COLUMNS)
        .toDF(*keep_cols, *_RESULT_COLUMNS)
    )


def _scan(
    documents: DataFrame, keep: Sequence[str], items: DataFrame, window_words: int
) -> DataFrame:
    item_data = items.toArrow().to_pydict()
    get_matcher = cache_per_worker(
        documents.sparkSession,
        lambda: _BenchmarkMatcher(
            item_data["item_id"], item_data["text"], window_words
        ),
    )
    result_schema = f"n_words long, item_ids array<string>, spans array<{_SPAN_TYPE}>"
    return annotate_documents(
        documents,
        "text",
        keep,
        result_schema,
        lambda texts: get_matcher().describe(texts),
    )


def _merge_matches(matches: DataFrame, other_matches: Sequence[DataFrame]) -> DataFrame:
    """Merge in the matches from the other shards, deduplicating identical texts before aggregating."""
    hits = reduce(DataFrame.union, other_matches).filter("size(spans) > 0").distinct()
    hits_by_digest = hits.groupBy("digest").agg(
        flatten(collect_list("item_ids")).alias("more_ids"),
        flatten(collect_list("spans")).alias("more_spans"),
    )
    return matches.join(
        force_shuffle_join(allow_skew_join_split(hits_by_digest)), "digest", "left"
    ).withColumns(
        {
            "item_ids": expr(
                "array_sort(array_union(item_ids, coalesce(more_ids, array())))"
            ),
            "spans": expr(_MERGE_SPANS_SQL),
        }
    )


class _BenchmarkMatcher:
    """An automaton for one benchmark shard, with an index from each window to the items that contain it."""

    def __init__(self, item_ids: list[str | None], texts: list[str], window_words: int):
        words = Words(pa.array(texts, pa.string()), ALPHANUMERIC)
        encoded = words.spellings().dictionary_encode()
        word_counts = np.diff(words.bounds)
        window_offsets = lengths_to_offsets(
            np.maximum(word_counts - window_words + 1, word_counts > 0)
        )
        text_idx = segment_ids(window_offsets)
        starts = words.bounds[text_idx] + segment_positions(window_offsets)
        lengths = np.minimum(word_counts, window_words)[text_idx]
        self._vocabulary = encoded.dictionary
        self._automaton = WordAutomaton(encoded.indices.to_numpy(), starts, lengths)
        order = np.argsort(self._automaton.endings)
        self._endings = self._automaton.endings[order]
        self._item_ids = np.array(item_ids, object)[text_idx[order]]

    def describe(self, texts: pa.Array) -> tuple[np.ndarray, list[list[str]], pa.Array]:
        words = Words(texts, ALPHANUMERIC)
        last_idx, end_states = self._occurrences(words)
        matched_ids = [set() for _ in range(len(texts))]
        item_bounds = (
            np.searchsorted(self._endings, end_states, side).tolist()
            for side in ("left", "right")
        )
        for text_idx, start, end in set(
            zip(words.text_of(last_idx).tolist(), *item_bounds)
        ):
            matched_ids[text_idx].update(self._item_ids[start:end])
        spans = _merge_word_ranges(
            words, last_idx - self._automaton.lengths(end_states) + 1, last_idx
        )
        return (
            np.diff(words.bounds),
            [sorted(ids - {None}) for ids in matched_ids],
            spans,
        )

    def _occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the last word index and terminal state of every match. Matches never cross text boundaries."""
        word_ids = (
            pc.index_in(words.spellings(), self._vocabulary)
            .fill_null(UNKNOWN_WORD)
            .to_numpy()
        )
        last_idx, end_states = self._automaton.occurrences(
            np.insert(word_ids, words.bounds, UNKNOWN_WORD)
        )
        return (
            last_idx
            - np.searchsorted(words.bounds + np.arange(len(words.bounds)), last_idx),
            end_states,
        )


def _merge_word_ranges(
    words: Words, first_idx: np.ndarray, last_idx: np.ndarray
) -> pa.Array:
    """Merge overlapping or adjacent word ranges into maximal spans for each text."""
    size = len(words.starts) + 1
    is_hit = (
        np.cumsum(
            np.bincount(first_idx, minlength=size)
            - np.bincount(last_idx + 1, minlength=size)
        )
        > 0
    )
    continues_span = is_hit & np.roll(is_hit, 1)
    continues_span[words.bounds] = False
    first_idx = np.flatnonzero(is_hit & ~continues_span)
    last_idx = np.flatnonzero(is_hit[:-1] & ~continues_span[1:])
    text_starts = words.bounds[words.text_of(first_idx)]
    spans = pa.StructArray.from_arrays(
        [
            first_idx - text_starts,
            last_idx + 1 - text_starts,
            *words.character_spans(first_idx, last_idx),
        ],
        ["first_word", "end_word", "start", "end"],
    )
    return to_list_array(spans, np.searchsorted(first_idx, words.bounds))
