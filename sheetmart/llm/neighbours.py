"""Approximate nearest neighbour search by cosine similarity, using multi-probe LSH and exact reranking.

Each vector is shuffled to its bucket in every hash table, and each query to the buckets in its probe sequence, so
neither side is broadcast. Skewed buckets are salted on both sides into cells of bounded size. Each cell ranks its
vectors exactly, and the per-cell top-k results are merged for each query.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    dense_rank,
    desc,
    explode_outer,
    expr,
    lit,
    size,
    xxhash64,
)

from sheetmart.llm.arrays import from_list_array, to_list_array
from sheetmart.llm.frames import broadcast_if_small, named
from sheetmart.llm.stable_hashing import COLLISION_PROBABILITY, StableHash
from sheetmart.llm.tasks import map_groups
from sheetmart.operators.skew import force_shuffle_join
from sheetmart.sinks.stored import stash

_MIN_MEAN_BUCKET_SIZE = 32
_QUERY_BATCH_SIZE = 256
_PAIR_BATCH_SIZE = 8192
# Well above the floating-point error of a cosine computed by matrix multiplication.
_ROUNDING_TOLERANCE = 1e-12


def find_nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    recall: float = 0.98,
    tables: int = 4,
    max_probes: int = 128,
    sample_rows: int = 200,
    cell_rows: int = 4096,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and exact cosine ``score`` for each query's approximate top ``k``.

    All vectors are indexed, and a query never matches its own id. Ties are broken by the smaller id. The index is
    tuned to reach ``recall`` on a sample of ``sample_rows`` vectors. A query whose buckets contain fewer than ``k``
    candidates falls back to brute-force search. Cosine similarity requires equal dimensions, so each dimension has
    its own index. A dimension uses a single bucket if it has too few vectors to split or no index reaches the recall.

    Ids are cast to integers. Rows are skipped if their id is null, or their vector is null, empty, all zeros, or
    contains a null or non-finite value. Duplicate rows count once. Different vectors with the same id are separate
    candidates, but share one result as queries. Either input may be empty, and other columns are ignored.
    """
    queries, vectors = (
        _select_valid_vectors(rows, vec_id, vector) for rows in (queries, vectors)
    )
    indexes = fit_indexes(vectors, k, recall, tables, max_probes, sample_rows)
    bucketed_queries = _assign_buckets(
        queries, {dim: index.probe_sequences for dim, index in indexes.items()}
    )
    bucketed_vectors = _assign_buckets(
        vectors, {dim: index.buckets for dim, index in indexes.items()}
    )
    neighbours = _search_buckets(bucketed_queries, bucketed_vectors, k, cell_rows)
    if not indexes:
        return neighbours

    neighbours = stash(neighbours)
    complete_ids = neighbours.filter(col("rank") == k).selectExpr("query_id AS id")
    fallback_queries = queries.filter(size("vector").isin(*indexes)).join(
        force_shuffle_join(complete_ids), "id", "left_anti"
    )
    if fallback_queries.isEmpty():
        return neighbours
    return _top_k_candidates(
        neighbours.union(
            _search_buckets(
                _bucket_by_length(fallback_queries),
                _bucket_by_length(vectors),
                k,
                cell_rows,
            )
        ),
        k,
    )


def fit_indexes(
    vectors: DataFrame,
    k: int,
    recall: float,
    tables: int,
    max_probes: int,
    sample_rows: int,
) -> dict[int, StableHash]:
    """Return the most selective index that reaches ``recall``, for each dimension with enough vectors to bucket."""
    indexes = {}
    dim_counts = vectors.groupBy(size("vector")).count()
    for dim, n_vectors in dim_counts.filter(
        col("count") >= _MIN_MEAN_BUCKET_SIZE / COLLISION_PROBABILITY
    ).collect():
        max_projections = int(
            math.log(n_vectors / _MIN_MEAN_BUCKET_SIZE, 1 / COLLISION_PROBABILITY)
        )
        options = (
            StableHash(dim, tables, projections, max_probes)
            for projections in range(max_projections, 0, -1)
        )
        ground_truth = _sample_ground_truth_pairs(
            vectors.filter(size("vector") == dim), k, sample_rows
        )
        if index := _select_index_for_recall(recall, options, *ground_truth):
            indexes[dim] = index
    return indexes


def _select_valid_vectors(rows: DataFrame, vec_id: str, vector: str) -> DataFrame:
    # Spark orders NaN above infinity, and array_contains returns null if the array has a null and no match.
    return (
        rows.select(
            named(vec_id).cast("long").alias("id"), named(vector).alias("vector")
        )
        .filter(
            "id IS NOT NULL AND array_max(vector) < float('inf') AND NOT array_contains(vector, float('-inf')) "
            "AND (array_max(vector) != 0 OR array_min(vector) != 0)"
        )
        .withColumn("tag", xxhash64("id", "vector"))
    )


def _sample_ground_truth_pairs(
    vectors: DataFrame, k: int, sample_rows: int
) -> tuple[pa.Array, pa.Array]:
    """Pair each sampled vector with its ``k`` exact nearest neighbours, found in one pass over all vectors."""
    sample = (
        vectors.orderBy("tag")
        .limit(sample_rows)
        .toArrow()
        .combine_chunks()
        .to_batches()[0]
    )

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            query_idx, candidate_idx, scores = _exact_knn(sample, batch, k)
            yield pa.record_batch(
                {
                    "query_id": query_idx,
                    "vec_id": batch["id"].take(candidate_idx),
                    "score": scores,
                    "vector": batch["vector"]
                    .take(candidate_idx)
                    .cast(pa.list_(pa.float64())),
                }
            )

    candidates = vectors.mapInArrow(
        search_batches, "query_id long, vec_id long, score double, vector array<double>"
    )
    pairs = _top_k_candidates(candidates, k).toArrow()
    return (
        sample["vector"].take(pairs["query_id"].combine_chunks()),
        pairs["vector"].combine_chunks(),
    )


def _select_index_for_recall(
    recall: float,
    options: Iterator[StableHash],
    queries: pa.Array,
    neighbours: pa.Array,
) -> StableHash | None:
    """Return the first index that reaches ``recall``, with its probe count reduced to the minimum needed."""
    for index in options if len(queries) else ():
        probed_buckets = index.probe_sequences(_l2_normalize(queries))
        target_buckets = index.buckets(_l2_normalize(neighbours))
        hits = (probed_buckets[:, :, None] == target_buckets[:, None, :]).any(axis=2)
        cumulative_recall = np.logical_or.accumulate(hits, axis=1).mean(axis=0)
        if cumulative_recall[-1] >= recall:
            index.probes = int(np.searchsorted(cumulative_recall, recall)) + 1
            return index
    return None


def _search_buckets(
    queries: DataFrame, vectors: DataFrame, k: int, cell_rows: int
) -> DataFrame:
    """Return each query's ``k`` nearest neighbours among the vectors that share a ``bucket`` with it."""
    entries = vectors.withColumn("asks", lit(False)).union(
        queries.withColumn("asks", lit(True))
    )
    salt_counts = entries.groupBy("bucket").agg(
        expr(f"greatest(ceil(count_if(NOT asks) / {cell_rows}), 1) AS shares"),
        expr(f"greatest(ceil(count_if(asks) / {cell_rows}), 1) AS lanes"),
    )
    cells = (
        entries.join(
            broadcast_if_small(stash(salt_counts.filter("shares * lanes > 1"))),
            "bucket",
            "left",
        )
        .fillna(1, ["shares", "lanes"])
        .withColumn(
            "share",
            expr(
                "explode(if(asks, sequence(0, shares - 1), array(pmod(tag, shares))))"
            ),
        )
        .withColumn(
            "lane",
            expr("explode(if(asks, array(pmod(tag, lanes)), sequence(0, lanes - 1)))"),
        )
    )

    def rank_cells(groups: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in groups:
            is_query = cell["asks"].to_numpy(zero_copy_only=False)
            if is_query.any() and not is_query.all():
                cell_queries = cell.filter(is_query)
                candidates = cell.filter(~is_query)
                query_idx, candidate_idx, scores = _exact_knn(
                    cell_queries, candidates, k
                )
                ids = {
                    "query_id": cell_queries["id"].take(query_idx),
                    "vec_id": candidates["id"].take(candidate_idx),
                }
                yield pa.record_batch({**ids, "score": scores})

    keys = ["bucket", "share", "lane"]
    ranked = map_groups(
        cells.drop("shares", "lanes"),
        keys,
        rank_cells,
        "query_id long, vec_id long, score double",
    )
    return _top_k_candidates(ranked, k).select("query_id", "rank", "vec_id", "score")


def _assign_buckets(
    rows: DataFrame, hash_fns: Mapping[int, Callable[[np.ndarray], np.ndarray]]
) -> DataFrame:
    """Bucket rows with the hash function for their dimension. A dimension without one gets a single bucket."""
    dim_col = size("vector")
    hashed = (
        _bucket_by_hash(rows.filter(dim_col == dim), hash_fn)
        for dim, hash_fn in hash_fns.items()
    )
    bucketed = reduce(
        DataFrame.union,
        hashed,
        _bucket_by_length(rows.filter(~dim_col.isin(*hash_fns))),
    )
    return bucketed.withColumn("bucket", xxhash64(dim_col, "bucket"))


def _bucket_by_length(rows: DataFrame) -> DataFrame:
    return rows.withColumn("bucket", size("vector").cast("long"))


def _bucket_by_hash(
    rows: DataFrame, hash_fn: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    @arrow_udf("array<long>")
    def compute_buckets(vectors: pa.Array) -> pa.Array:
        starts = range(0, len(vectors), _QUERY_BATCH_SIZE)
        bucket_ids = np.vstack(
            [
                hash_fn(_l2_normalize(vectors.slice(start, _QUERY_BATCH_SIZE)))
                for start in starts
            ]
        )
        return to_list_array(
            bucket_ids.ravel(), np.arange(len(bucket_ids) + 1) * bucket_ids.shape[1]
        )

    # With a plain explode, Spark would evaluate the UDF a second time to filter out empty arrays.
    return rows.withColumn("bucket", explode_outer(compute_buckets("vector")))


def _top_k_candidates(candidates: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` distinct candidates per query. Spark applies the limit in each task before the shuffle."""
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.withColumn("rank", rank).filter(col("rank") <= k).distinct()


def _exact_knn(
    queries: pa.RecordBatch, candidates: pa.RecordBatch, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, candidate indices and cosine scores for each query's ``k`` nearest candidates.

    A matrix multiplication produces a shortlist. Its rounding depends on the matrix shapes, so shortlisted pairs are
    rescored individually to give each pair the same score in every cell.
    """
    unique_idx = np.unique(candidates["tag"].to_numpy(), return_index=True)[1]
    query_matrix = _l2_normalize(queries["vector"])
    candidate_matrix = _l2_normalize(candidates["vector"])[unique_idx]
    query_ids = queries["id"].to_numpy()
    candidate_ids = candidates["id"].to_numpy()[unique_idx]
    results = []
    for batch_start in range(0, len(query_matrix), _QUERY_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _QUERY_BATCH_SIZE)
        approx_scores = query_matrix[batch] @ candidate_matrix.T
        approx_scores[query_ids[batch, None] == candidate_ids] = -np.inf
        kth = max(len(candidate_matrix) - k, 0)
        query_idx, candidate_idx = np.nonzero(
            approx_scores
            > np.partition(approx_scores, kth)[:, [kth]] - _ROUNDING_TOLERANCE
        )
        query_idx += batch_start
        scores = np.empty(len(query_idx))
        for pairs in (
            slice(start, start + _PAIR_BATCH_SIZE)
            for start in range(0, len(query_idx), _PAIR_BATCH_SIZE)
        ):
            scores[pairs] = (
                query_matrix[query_idx[pairs]] * candidate_matrix[candidate_idx[pairs]]
            ).sum(axis=1)
        order = np.lexsort((candidate_ids[candidate_idx], -scores, query_idx))
        top_k = order[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
        ]
        results.append(
            (query_idx[top_k], unique_idx[candidate_idx[top_k]], scores[top_k])
        )
    return tuple(map(np.concatenate, zip(*results)))


def _l2_normalize(vectors: pa.Array) -> np.ndarray:
    """Return unit vectors in double precision. Prescaling by a power of two prevents overflow when squaring."""
    matrix = from_list_array(vectors)[0].reshape(len(vectors), -1).astype(np.float64)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))
