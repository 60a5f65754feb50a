"""Near-duplicate detection with bottom-k sketches (Broder, "On the Resemblance and Containment of Documents", 1997).

1. Hash each document's shingles with a single hash function, and keep the k smallest hashes as its sketch.
2. Link documents with identical shingle sets directly, and keep one representative of each set.
3. Build an inverted index on sketch values to group overlapping sketches. Prefix filtering drops each sketch's most
   frequent values without losing matches, so shared boilerplate does not produce long posting lists.
4. Within a posting list, estimate similarity from the k smallest values of two sketches' union, and link candidates.
5. Within each connected component of candidates, recompute the full sets and verify with exact Jaccard similarity.
"""

import math
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    min_by,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)

from sheetmart.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    segment_positions,
    to_list_array,
)
from sheetmart.llm.frames import broadcast_if_small, named
from sheetmart.llm.linking import SimilarityCriterion, link_within_groups
from sheetmart.llm.tasks import annotate_documents
from sheetmart.llm.words import Words, extend_ngram_hashes
from sheetmart.operators.components import contract_local_edges, with_components
from sheetmart.operators.skew import force_shuffle_join, allow_skew_join_split
from sheetmart.sinks.stored import stash
from sheetmart.workspace import checkpoint

# Shingle hashes use 63 bits so that NumPy and Spark sort them in the same order.
_MAX_HASH_SENTINEL = np.iinfo(np.int64).max

_LINKS_PER_TASK = 1_000_000


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    doc_id: str = "doc_id",
    text: str = "text",
    sketch_size: int = 128,
    miss_probability: float = 1e-9,
    block_rows: int = 512,
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    A document's shingle set contains its distinct n-grams of ``shingle_words`` words, or its whole text if that is
    shorter. Words are split on ASCII whitespace, and only A to Z are lowercased. Documents whose sets have a Jaccard
    similarity of at least ``threshold`` are linked. ``component_id`` is the smallest id in the connected component,
    and that document is kept. The false negative rate is at most ``miss_probability`` for a pair at the threshold,
    and lower above it. ``block_rows`` limits the work per task and does not affect the result.

    A text that is null or has no words has an empty set and is never linked. A row with a null id has no component
    and is kept. Rows that share an id each get an output row, and are treated as one document that can be linked
    through any of its texts. Empty input gives empty output, texts are never truncated, and other columns are ignored.
    Ids must be integers or integer strings.
    """
    estimated = _estimated_similarity(
        sketch_size, _min_shared_hashes(sketch_size, threshold, miss_probability)
    )
    exact = _exact_similarity(Fraction(threshold).limit_denominator())
    texts = documents.select(
        named(doc_id).cast("long").alias("doc_id"), named(text).alias("text")
    )

    def compute_sketches(chunk: pa.Array) -> tuple[list[int], list[bytes], pa.Array]:
        sets = shingle_sets(chunk, shingle_words)
        return (
            list(map(len, sets)),
            list(map(xxhash.xxh3_128_digest, sets)),
            _sets_to_list_array([s[:sketch_size] for s in sets]),
        )

    def compute_full_sets(chunk: pa.Array) -> list[pa.Array]:
        return [_sets_to_list_array(shingle_sets(chunk, shingle_words))]

    sketch_schema = "n_shingles long, digest binary, values array<long>"
    sketches = annotate_documents(
        texts, "text", ["doc_id"], sketch_schema, compute_sketches
    )
    sketches = stash(sketches.withColumn("node", monotonically_increasing_id()))
    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    exact_duplicates = stash(_link_exact_duplicates(valid_sketches))
    representatives = valid_sketches.join(
        broadcast_if_small(exact_duplicates.select("node")), "node", "left_anti"
    )

    index = _build_inverted_index(
        representatives,
        _required_overlap(sketch_size, estimated.least_overlap, exact.least_overlap),
    )
    candidate_links = _compress_to_stars(
        link_within_groups(index, estimated, block_rows)
    )
    endpoints = candidate_links.selectExpr("explode(array(node, other)) AS node")
    candidate_nodes = valid_sketches.select("node", "doc_id").join(
        force_shuffle_join(endpoints.distinct()), "node"
    )
    groups = stash(
        with_components(candidate_nodes, candidate_links, "node").selectExpr(
            "component AS group", "doc_id"
        )
    )

    candidates = (
        texts.join(broadcast_if_small(groups), "doc_id")
        .distinct()
        .withColumnRenamed("doc_id", "node")
    )
    sets = annotate_documents(
        candidates, "text", ["group", "node"], "values array<long>", compute_full_sets
    )
    links = _compress_to_stars(
        link_within_groups(sets, exact, block_rows).union(
            exact_duplicates.select("doc_id", "other")
        )
    )
    return with_components(
        sketches.select("doc_id", "n_shingles"), links.toDF("doc_id", "other"), "doc_id"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "component AS component_id",
        "doc_id <=> component AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame, doc_id: str = "doc_id", **options
) -> DataFrame:
    """Return the documents that ``find_near_duplicates`` keeps with the same options, preserving all columns.

    If several rows share a kept id, one is chosen deterministically, regardless of the column types.
    """
    clusters = find_near_duplicates(documents, doc_id=doc_id, **options).filter(
        "doc_id IS NOT NULL"
    )
    duplicate_ids = stash(
        clusters.groupBy("doc_id", "kept").count().filter("NOT kept OR count > 1")
    )
    rows = documents.select(
        named(doc_id).alias("doc_id"),
        struct(*map(named, documents.columns)).alias("row"),
    )
    deduplicated = rows.join(
        broadcast_if_small(duplicate_ids.select("doc_id")), "doc_id", "left_anti"
    )
    repeated_ids = duplicate_ids.filter("kept").select("doc_id")
    if not repeated_ids.isEmpty():
        min_hash_row = min_by("row", xxhash64(col("row").cast("string")))
        deduplicated = deduplicated.union(
            rows.join(broadcast_if_small(repeated_ids), "doc_id")
            .groupBy("doc_id")
            .agg(min_hash_row)
        )
    return deduplicated.select("row.*")


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = Words(texts)
    ngrams = fingerprints = words.fingerprints()
    words_remaining = words.bounds[1:][segment_ids(words.bounds)] - np.arange(
        len(fingerprints)
    )
    for shift in range(1, shingle_words):
        ngrams = np.where(
            shift < words_remaining,
            extend_ngram_hashes(ngrams, np.roll(fingerprints, -shift)),
            ngrams,
        )
    hashes = (ngrams >> np.uint64(1)).view(np.int64)
    sets = []
    for start, end in pairwise(words.bounds.tolist()):
        sorted_hashes = np.sort(
            hashes[start : min(end, max(end - shingle_words, start) + 1)]
        )
        sets.append(
            np.concatenate(
                [
                    sorted_hashes[:1],
                    sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
                ]
            )
        )
    return sets


def _sets_to_list_array(sets: list[np.ndarray]) -> pa.Array:
    return to_list_array(np.concatenate(sets), lengths_to_offsets(list(map(len, sets))))


def _link_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Return all but the first row for each shingle set, with the first row's ``doc_id`` as ``other``."""
    digests = sketches.select("node", "doc_id", "digest")
    groups = digests.groupBy("digest").agg(
        expr("min(struct(doc_id, node)) AS original"), count("*").alias("rows")
    )
    duplicates = digests.join(
        force_shuffle_join(allow_skew_join_split(groups.filter(col("rows") > 1))),
        "digest",
    )
    return duplicates.filter("node != original.node").selectExpr(
        "node", "doc_id", "original.doc_id AS other"
    )


def _compress_to_stars(links: DataFrame) -> DataFrame:
    """Shorten paths while preserving connectivity. Larger partitions save more iterations downstream."""
    edges = checkpoint(links.toDF("child", "parent"))
    return checkpoint(
        contract_local_edges(edges.coalesce(edges.count() // _LINKS_PER_TASK + 1))
    ).toDF("node", "other")


def _required_overlap(
    sketch_size: int, min_estimate: Fraction, threshold: Fraction
) -> Column:
    """Return the minimum number of values a sketch must share with the sketch of any similar document.

    Short documents allow a tighter bound than the estimate gives, because only a few shingles can differ. This keeps
    documents that are mostly boilerplate out of the boilerplate's posting lists.
    """

    def ceil_multiply(size_expr: str, ratio: Fraction) -> Column:
        return expr(
            f"({size_expr} * {ratio.numerator}L + {ratio.denominator - 1}) DIV {ratio.denominator}"
        )

    max_differing = ceil_multiply("n_shingles", 1 / threshold - 1)
    guaranteed_overlap = least(
        sketch_size - max_differing, ceil_multiply("n_shingles", threshold)
    )
    return greatest(
        ceil_multiply("size(values)", min_estimate), guaranteed_overlap
    ).cast("int")


def _build_inverted_index(sketches: DataFrame, min_overlap: Column) -> DataFrame:
    """Return ``group``, ``node`` and ``values`` rows such that any two sketches with enough overlap share a group.

    Uses prefix filtering: if two sketches share n values, the rarest of them is not among the n - 1 most frequent
    values of either sketch.
    """
    postings = sketches.select(
        "node", (min_overlap - 1).alias("spare"), explode("values").alias("value")
    )
    shared_values = (
        postings.groupBy("value").agg(count("*").alias("holders")).filter("holders > 1")
    )
    prefix_postings = stash(
        postings.join(force_shuffle_join(allow_skew_join_split(shared_values)), "value")
        .groupBy("node", "spare")
        .agg(sort_array(collect_list(struct("holders", "value"))).alias("rarest_first"))
        .filter("size(rarest_first) > spare")
        .selectExpr(
            "node",
            "explode(slice(rarest_first.value, 1, size(rarest_first) - spare)) AS group",
        )
    )
    # Near duplicates co-occur in many posting lists, so deduplicate lists that have the same members.
    distinct_groups = (
        prefix_postings.groupBy("group")
        .agg(count("*").alias("size"), bit_xor(xxhash64("node")).alias("members"))
        .filter("size > 1")
        .groupBy("size", "members")
        .agg(F.min("group").alias("group"))
    )
    entries = stash(
        prefix_postings.join(
            force_shuffle_join(allow_skew_join_split(distinct_groups.select("group"))),
            "group",
        )
    )
    return sketches.select("node", "values").join(broadcast_if_small(entries), "node")


def _min_shared_hashes(
    sketch_size: int, threshold: float, miss_probability: float
) -> int:
    """Return the union sketch overlap that a pair at the threshold reaches, except with ``miss_probability``."""
    binomial_pmf = (
        math.comb(sketch_size, n_shared)
        * threshold**n_shared
        * (1 - threshold) ** (sketch_size - n_shared)
        for n_shared in range(sketch_size)
    )
    min_shared = sum(cdf <= miss_probability for cdf in accumulate(binomial_pmf))
    if not min_shared:
        raise ValueError(
            f"Sketches of {sketch_size} values are too small for a threshold of {threshold}."
        )
    return min_shared


def _estimated_similarity(sketch_size: int, min_shared: int) -> SimilarityCriterion:
    def verify_pairs(values, offsets, left, right, overlaps) -> np.ndarray:
        sizes = np.diff(offsets)
        padded = np.full((len(sizes), sketch_size), _MAX_HASH_SENTINEL)
        padded[segment_ids(offsets), segment_positions(offsets)] = values
        merged = np.sort(np.hstack([padded[left], padded[right]]))
        is_shared = merged[:, 1:] == merged[:, :-1]
        in_union_sketch = (np.cumsum(~is_shared, axis=1) < sketch_size) & (
            merged[:, 1:] != _MAX_HASH_SENTINEL
        )
        union_size = np.minimum(sizes[left] + sizes[right] - overlaps, sketch_size)
        return (is_shared & in_union_sketch).sum(
            axis=1
        ) * sketch_size >= min_shared * union_size

    return SimilarityCriterion(Fraction(min_shared, sketch_size), verify_pairs)


def _exact_similarity(threshold: Fraction) -> SimilarityCriterion:
    def verify_pairs(_, offsets, left, right, overlaps) -> np.ndarray:
        sizes = np.diff(offsets)
        return (
            overlaps * threshold.denominator
            >= (sizes[left] + sizes[right] - overlaps) * threshold.numerator
        )

    return SimilarityCriterion(threshold, verify_pairs, is_jaccard=True)
