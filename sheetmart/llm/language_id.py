"""Language identification with support for multilingual documents.

Each language is modelled as a distribution over hashed byte n-grams of words. A document is a sequence of short spans,
each drawn from one language, with mixture proportions estimated by expectation-maximisation. Languages are added
greedily in descending order of proportion while each improves the log-likelihood by more than a penalty (based on Lui,
Lau and Baldwin, "Automatic Detection and Language Identification of Multilingual Documents", 2014).

An additional background component, uniform over all n-grams, accounts for spans that match no trained language.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, lit

from sheetmart.llm.arrays import (
    lengths_to_offsets,
    from_binary_array,
    segment_ids,
    segment_positions,
    segment_sums,
    to_list_array,
)
from sheetmart.llm.frames import named, text_or_empty
from sheetmart.llm.tasks import (
    CHUNK_BYTES,
    annotate_documents,
    chunks,
    map_batches,
    map_groups,
    cache_per_worker,
)
from sheetmart.llm.words import ALPHABETIC, Words

UNDETERMINED = "und"
MAX_LANGUAGES = 1024

_NGRAM_ORDERS = (2, 3, 4)
_BUCKET_BITS = 17
# Sentinel bucket for n-grams that would extend past the end of a word.
_NO_NGRAM_BUCKET = 1 << _BUCKET_BITS
# Knuth's multiplier for hashing 32-bit integers.
_HASH_MULTIPLIER = np.uint32(2654435761)
# Weight for interpolating each language's distribution with the mean across all languages.
_SMOOTHING = 0.02
# Minimum probability mass reserved for unseen n-grams, regardless of the amount of training text.
_MIN_UNSEEN_PROBABILITY = 0.02
# Cap, in nats, on how much a single span can count against a language.
_MAX_SPAN_LOG_RATIO = 40.0
# EM has converged for a document when an iteration improves its log-likelihood by fewer nats than this.
_TOLERANCE = 1e-3
_UNITS_PER_NAT = 1024
# Bound per-task memory usage regardless of the number of languages.
_LANGUAGE_BATCH_SIZE = 16
_MAX_CELLS_PER_BLOCK = 1 << 20


@dataclass(frozen=True)
class LanguageProfiles:
    """Hashed n-gram ``log_likelihoods[bucket, language]``, as int16 in units of 1/1024 nat, with ``und`` last."""

    languages: tuple[str, ...]
    log_likelihoods: np.ndarray


def fit_language_profiles(
    labelled_df: DataFrame,
    text: str = "text",
    label: str = "lang",
    max_languages: int = MAX_LANGUAGES,
) -> LanguageProfiles:
    """Fit language profiles from the n-gram counts of each full text, skipping rows with no label or no letters.

    Duplicate rows are all counted, other columns are ignored, and empty input yields no languages. Each profile takes
    256 KiB on every worker, so more than ``max_languages`` distinct labels raises ``ValueError``.
    """
    examples_df = labelled_df.select(
        named(label).cast("string").alias("language"), text_or_empty(text)
    ).dropna()
    languages = sorted(
        language
        for language, in examples_df.select("language")
        .distinct()
        .limit(max_languages + 1)
        .collect()
    )
    if len(languages) > max_languages:
        raise ValueError(
            f"Column {label} holds over {max_languages} labels; raise max_languages if that is meant."
        )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_language = defaultdict(lambda: np.zeros(_NO_NGRAM_BUCKET + 1))

        def flush_counts(language: str) -> pa.RecordBatch:
            bucket_counts = counts_by_language.pop(language)[:_NO_NGRAM_BUCKET]
            buckets = np.flatnonzero(bucket_counts)
            columns = (
                np.full(len(buckets), languages.index(language)),
                buckets,
                bucket_counts[buckets],
            )
            return pa.record_batch(list(columns), names=["language", "bucket", "uses"])

        for batch in batches:
            for language in batch["language"].unique().to_pylist():
                for chunk in chunks(
                    [batch.filter(pc.equal(batch["language"], language))]
                ):
                    vocabulary, tokens, _ = _extract_alphabetic_words(chunk["text"])
                    ngrams, offsets = _hash_ngrams(vocabulary)
                    weights = np.repeat(
                        np.bincount(tokens, minlength=len(vocabulary)), np.diff(offsets)
                    )
                    for buckets in ngrams:
                        counts_by_language[language] += np.bincount(
                            buckets, weights, _NO_NGRAM_BUCKET + 1
                        )
                if len(counts_by_language) > _LANGUAGE_BATCH_SIZE:
                    yield flush_counts(language)
        yield from map(flush_counts, list(counts_by_language))

    def to_dense_counts(groups: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups:
            counts = np.bincount(
                group["bucket"], group["uses"], _NO_NGRAM_BUCKET
            ).astype(np.float32)
            yield pa.record_batch(
                {"language": group["language"][:1], "counts": [counts.tobytes()]}
            )

    partial_counts_df = map_batches(
        examples_df, count_ngrams, "language long, bucket long, uses double"
    )
    total_counts_df = partial_counts_df.groupBy("language", "bucket").agg(
        F.sum("uses").alias("uses")
    )
    count_rows = sorted(
        map_groups(
            total_counts_df,
            ["language"],
            to_dense_counts,
            "language long, counts binary",
        ).collect()
    )
    counts = [np.frombuffer(row.counts, np.float32) for row in count_rows]
    return LanguageProfiles(
        tuple(languages[row.language] for row in count_rows),
        _smoothed_log_likelihoods(counts),
    )


def identify_languages(
    documents: DataFrame,
    profiles: LanguageProfiles,
    keep: Sequence[str] = ("doc_id",),
    text: str = "text",
    span_words: int = 4,
    penalty: float = 12.0,
) -> DataFrame:
    """Classify each full text, returning the ``keep`` columns, ``lang_pred``, ``score`` and the ``languages`` mixture.

    Each additional language must improve the log-likelihood by ``penalty`` nats plus half the log of the span count.
    ``languages`` lists the selected languages and their proportions in descending order, with ties broken by name, and
    ``lang_pred`` is the first. ``score``, from 0 to 1, is its proportion times its probability relative to the
    unselected languages.

    Text that matches no trained language is listed as ``und``, which ``lang_pred`` skips. A text that is entirely
    ``und`` falls back to the most likely trained language with the proportion of half a span, scoring at most 0.25.

    Null texts and texts without letters get ``und``, a score of 0 and no languages, as do all texts if no language was
    trained. There is one output row per input row, including duplicates, so empty input yields empty output. Result
    columns overwrite ``keep`` columns of the same name.
    """
    language_names = np.array([*profiles.languages, UNDETERMINED], object)
    get_profiles = cache_per_worker(documents.sparkSession, lambda: profiles)

    def classify_batch(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        span_log_probs, offsets = _span_log_likelihoods(
            texts, get_profiles(), span_words
        )
        mixtures = np.zeros((len(texts), len(language_names)))
        predictions = np.full(len(texts), -1)
        scores = np.zeros(len(texts))
        if len(span_log_probs) and len(language_names) > 1:
            non_empty = np.flatnonzero(np.diff(offsets))
            mixtures[non_empty], predictions[non_empty], scores[non_empty] = (
                _classify_documents(
                    span_log_probs, np.diff(offsets)[non_empty], penalty
                )
            )
        order = np.argsort(-mixtures, axis=1, kind="stable")
        sorted_mixtures = np.take_along_axis(mixtures, order, axis=1)
        components = pa.StructArray.from_arrays(
            [
                pa.array(language_names[order[sorted_mixtures > 0]], pa.string()),
                sorted_mixtures[sorted_mixtures > 0],
            ],
            ["language", "proportion"],
        )
        return (
            language_names[predictions],
            scores,
            to_list_array(
                components, lengths_to_offsets((sorted_mixtures > 0).sum(axis=1))
            ),
        )

    result_schema = "lang_pred string, score double, languages array<struct<language: string, proportion: double>>"
    return annotate_documents(
        documents,
        text,
        keep,
        result_schema,
        classify_batch,
        CHUNK_BYTES // (1 + len(language_names) // _LANGUAGE_BATCH_SIZE),
    )


def known_language_share(
    languages: Column | str, target_languages: Sequence[str] | None = None
) -> Column:
    """Return the proportion of a text in ``target_languages``, or in any trained language by default.

    ``languages`` is the column of that name produced by ``identify_languages``.
    """
    components = F.filter(
        languages, lambda component: component.language != UNDETERMINED
    )
    if target_languages is not None:
        components = F.filter(
            components, lambda component: component.language.isin(*target_languages)
        )
    return aggregate(
        components, lit(0.0), lambda acc, component: acc + component.proportion
    )


def select_mixtures(
    span_log_probs: np.ndarray, span_counts: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's proportions and score, given ``span_log_probs[span, language]`` and its span count."""
    log_ratios = span_log_probs - span_log_probs.max(axis=1, keepdims=True)
    np.maximum(log_ratios, -_MAX_SPAN_LOG_RATIO, out=log_ratios)
    monolingual_log_probs = _sum_by_group_in_blocks(
        lambda block: log_ratios[block],
        segment_ids(lengths_to_offsets(span_counts)),
        len(span_counts),
        span_log_probs.shape[1],
        float,
    )
    likelihoods = np.exp(log_ratios, out=log_ratios)
    mixtures = 1.0 * (
        np.arange(span_log_probs.shape[1])
        == monolingual_log_probs.argmax(axis=1)[:, None]
    )
    best_log_probs = monolingual_log_probs.max(axis=1)
    min_gain = penalty + 0.5 * np.log(span_counts)

    def fit_mixtures(
        doc_mask: np.ndarray, language_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return _expectation_maximisation(
            likelihoods, span_counts, doc_mask, language_mask
        )

    # The relative log-likelihood cannot exceed 0, so most documents are known to be monolingual without running EM.
    is_active = best_log_probs + min_gain < 0
    ranks = np.zeros(monolingual_log_probs.shape, np.int64)
    ranks[is_active] = np.argsort(
        -fit_mixtures(is_active, ranks == 0)[0], axis=1, kind="stable"
    ).argsort(axis=1)
    for n_languages in range(2, span_log_probs.shape[1] + 1):
        if not is_active.any():
            break
        proportions, log_probs = fit_mixtures(is_active, ranks < n_languages)
        improved = log_probs > (best_log_probs + min_gain)[is_active]
        is_active[is_active] = improved
        mixtures[is_active], best_log_probs[is_active] = (
            proportions[improved],
            log_probs[improved],
        )
        is_active &= best_log_probs + min_gain < 0

    unselected_odds = np.where(
        mixtures > 0,
        0,
        np.exp(np.minimum(monolingual_log_probs - best_log_probs[:, None], 0)),
    ).sum(axis=1)
    return mixtures, mixtures.max(axis=1) / (1 + unselected_odds)


def _classify_documents(
    span_log_probs: np.ndarray, span_counts: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each document's proportions, its dominant trained language, and that language's score."""
    mixtures, scores = select_mixtures(span_log_probs, span_counts, penalty)
    known_proportions = mixtures[:, :-1]
    most_likely = segment_sums(
        span_log_probs[:, :-1], lengths_to_offsets(span_counts)
    ).argmax(axis=1)
    predictions = np.where(
        known_proportions.any(axis=1), known_proportions.argmax(axis=1), most_likely
    )
    top_proportion = np.maximum(known_proportions.max(axis=1), 0.5 / (span_counts + 1))
    return mixtures, predictions, scores / mixtures.max(axis=1) * top_proportion


def _smoothed_log_likelihoods(counts: Sequence[np.ndarray]) -> np.ndarray:
    """Convert each language's counts to smoothed log-likelihoods, using the Witten-Bell estimate for unseen n-grams."""
    table = np.zeros((_NO_NGRAM_BUCKET + 1, len(counts) + 1), np.int16)
    table[:_NO_NGRAM_BUCKET, -1] = np.rint(-np.log(_NO_NGRAM_BUCKET) * _UNITS_PER_NAT)
    mean_probs = sum(
        bucket_counts / bucket_counts.sum() for bucket_counts in counts
    ) / max(len(counts), 1)
    for language, bucket_counts in enumerate(counts):
        seen_probs = (
            1 - _SMOOTHING
        ) * bucket_counts / bucket_counts.sum() + _SMOOTHING * mean_probs
        n_distinct = np.count_nonzero(bucket_counts)
        unseen_prob = max(
            n_distinct / (bucket_counts.sum() + n_distinct), _MIN_UNSEEN_PROBABILITY
        )
        table[:_NO_NGRAM_BUCKET, language] = np.rint(
            np.log((1 - unseen_prob) * seen_probs + unseen_prob / _NO_NGRAM_BUCKET)
            * _UNITS_PER_NAT
        )
    return table


def _expectation_maximisation(
    likelihoods: np.ndarray,
    span_counts: np.ndarray,
    doc_mask: np.ndarray,
    language_mask: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fitted proportions and log-likelihood of each document in ``doc_mask``, limited to ``language_mask``."""
    proportions = language_mask / language_mask.sum(axis=1, keepdims=True)
    log_probs = np.full(len(span_counts), -np.inf)
    span_to_doc, active_spans = segment_ids(
        lengths_to_offsets(span_counts)
    ), np.flatnonzero(np.repeat(doc_mask, span_counts))

    def e_step(block: slice) -> np.ndarray:
        joint = (
            likelihoods[active_spans[block]]
            * proportions[span_to_doc[active_spans[block]]]
        )
        marginal = joint.sum(axis=1, keepdims=True)
        return np.hstack([joint / marginal, np.log(marginal)])

    while len(active_spans):
        active_docs, group_ids = np.unique(
            span_to_doc[active_spans], return_inverse=True
        )
        sums = _sum_by_group_in_blocks(
            e_step, group_ids, len(active_docs), language_mask.shape[1] + 1, float
        )
        gains = sums[:, -1] - log_probs[active_docs]
        proportions[active_docs], log_probs[active_docs] = (
            sums[:, :-1] / sums[:, :-1].sum(axis=1, keepdims=True),
            sums[:, -1],
        )
        active_spans = active_spans[gains[group_ids] > _TOLERANCE]
    return proportions[doc_mask], log_probs[doc_mask]


def _span_log_likelihoods(
    texts: pa.Array, profiles: LanguageProfiles, span_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-likelihood of each span under each language, and each text's offsets into the spans."""
    table, (vocabulary, tokens, offsets) = (
        profiles.log_likelihoods,
        _extract_alphabetic_words(texts),
    )

    def score_words(words: pa.Array) -> np.ndarray:
        def score_bytes(block: slice) -> np.ndarray:
            return sum(
                table.take(buckets[block], axis=0).astype(np.float32)
                for buckets in ngrams
            )

        ngrams, ngram_offsets = _hash_ngrams(words)
        sums = _sum_by_group_in_blocks(
            score_bytes,
            segment_ids(ngram_offsets),
            len(words),
            table.shape[1],
            np.float32,
        )
        # Average across n-gram orders, since they all cover the same bytes.
        return sums / (len(ngrams) * _UNITS_PER_NAT)

    def score_tokens(block: slice) -> np.ndarray:
        codes, unique_tokens = pd.factorize(tokens[block])
        return score_words(vocabulary.take(unique_tokens)).take(codes, axis=0)

    is_span_start = segment_positions(offsets) % span_words == 0
    span_log_probs = _sum_by_group_in_blocks(
        score_tokens,
        np.cumsum(is_span_start) - 1,
        is_span_start.sum(),
        table.shape[1],
        np.float32,
    )
    return span_log_probs, lengths_to_offsets(is_span_start)[offsets]


def _sum_by_group_in_blocks(
    get_rows: Callable[[slice], np.ndarray],
    group_ids: np.ndarray,
    n_groups: int,
    width: int,
    dtype: type,
) -> np.ndarray:
    """Sum rows by ``group_ids``, which must be sorted ascending. Rows are fetched in blocks to bound memory usage."""
    sums = np.zeros((n_groups, width), dtype)
    block_size = max(_MAX_CELLS_PER_BLOCK // width, 1)
    for block in (
        slice(start, start + block_size)
        for start in range(0, len(group_ids), block_size)
    ):
        group_starts = np.flatnonzero(np.diff(group_ids[block], prepend=-1))
        sums[group_ids[block][group_starts]] += np.add.reduceat(
            get_rows(block), group_starts, dtype=dtype
        )
    return sums


def _extract_alphabetic_words(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary, the token ids of words containing a letter (in text order), and each text's offsets."""
    words = Words(texts, ALPHABETIC)
    encoded = words.spellings().dictionary_encode()
    vocabulary = pc.utf8_lower(encoded.dictionary.cast(pa.string()))
    tokens = encoded.indices.to_numpy()
    has_letter = pc.utf8_is_alpha(vocabulary).to_numpy(zero_copy_only=False)
    non_alpha_idx = np.flatnonzero(~has_letter)
    has_letter[non_alpha_idx] = pc.match_substring_regex(
        vocabulary.take(non_alpha_idx), r"\pL"
    )
    token_mask = has_letter[tokens]
    return vocabulary, tokens[token_mask], lengths_to_offsets(token_mask)[words.bounds]


def _hash_ngrams(vocabulary: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the hash bucket at each byte of the space-padded words, per n-gram order, and the words' byte offsets."""
    data, offsets = from_binary_array(
        pc.binary_join_element_wise(" ", vocabulary, " ", "")
    )
    four_grams = np.ndarray(len(data), "<u4", data + bytes(4), strides=1).copy()
    bytes_remaining = offsets[1:][segment_ids(offsets)] - np.arange(len(data))
    hashes = (
        (four_grams & np.uint32(256**order - 1)) * _HASH_MULTIPLIER
        >> np.uint32(32 - _BUCKET_BITS)
        for order in _NGRAM_ORDERS
    )
    return [
        np.where(bytes_remaining >= order, buckets, _NO_NGRAM_BUCKET)
        for order, buckets in zip(_NGRAM_ORDERS, hashes)
    ], offsets
