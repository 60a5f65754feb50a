"""Hard negative mining with exact inner products, computed using the Method of Four Russians.

Each vector is stored once as bit planes, with eight dimensions per byte. For each group of eight dimensions, an anchor
has a lookup table of all 256 subset sums of its entries. A candidate's bytes index these tables, and shifting and
adding the results across planes yields the full inner product.

Anchors are hash-partitioned by id into blocks, and candidates into shards, so the size of a tile (one block and one
shard) is bounded regardless of label skew or duplicate vectors. Each tile emits only its top k rows for Spark to merge.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, collect_list, desc, lit, row_number, struct
from pyspark.sql.types import StructType

from sheetmart.llm.arrays import (
    lengths_to_offsets,
    from_binary_array,
    from_list_array,
    segment_positions,
    to_binary_array,
)
from sheetmart.llm.frames import named
from sheetmart.llm.quantizing import (
    to_bit_planes,
    pad_segments,
    quantize_embeddings,
    to_matrix,
)
from sheetmart.llm.tasks import map_batches, map_numbered_groups
from sheetmart.operators.precedence import keep_first
from sheetmart.operators.skew import force_shuffle_join
from sheetmart.sinks.stored import stash

_GROUP_SIZE = 8
# Batch sizes are chosen so that the anchors' lookup tables and the candidates' scores fit in the CPU cache.
_ANCHOR_BATCH_SIZE = 64
_CANDIDATE_BATCH_SIZE = 1024

_POSITIVE_SCHEMA = "anchor_id long, positive_id long, positive_score long"
_NEGATIVE_SCHEMA = f"{_POSITIVE_SCHEMA}, negative_id long, negative_score long"


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 5,
    band_percent: tuple[int, int] = (80, 100),
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    scale: int = 256,
    tile: tuple[int, int] = (16_384, 32_768),
) -> DataFrame:
    """For each anchor-positive pair, find rows with a different label that score almost as high as the positive.

    The score is the inner product of two vectors quantized as ``floor(scale * c)``. Rows are ranked by descending
    score, with ties broken by the smaller id. An anchor's positives are the top ``n_positives`` other rows with the
    same label. A positive's negatives are the top ``n_negatives`` whose score is within ``band_percent`` (inclusive)
    of the positive's score, so a positive scoring below zero has none. The output columns are ``anchor_id``,
    ``positive_id``, ``rank`` (1-based), ``negative_id``, ``positive_score`` and ``negative_score``. ``tile`` sets the
    approximate number of anchors and candidates a task holds in memory and does not affect the result.

    Ids must be integers. Rows are dropped if their id, label or vector is null, or if any entry is null or non-finite.
    Rows are deduplicated by id deterministically, shorter vectors are zero-padded, and other columns are ignored.
    Entries large enough that a score could overflow a long raise an error. The result is empty if the input is empty
    or has no anchors.
    """
    metadata_cols = (
        named(vec_id).try_cast("long").alias("id"),
        named(label).alias("label"),
        is_anchor.alias("is_anchor"),
    )
    quantized_df = quantize_embeddings(
        embeddings, vector, scale, *metadata_cols
    ).filter("id IS NOT NULL AND label IS NOT NULL")
    tiling = _Tiling.of(quantized_df, *tile)
    packed_df = stash(
        keep_first(
            _pack_bit_planes(quantized_df, tiling.width),
            ["id"],
            ["label", "low", "planes", "is_anchor"],
        )
    )
    anchors_df = packed_df.filter("is_anchor")

    matches_df = tiling.search(
        anchors_df, packed_df, _top_k_positives, n_positives, _POSITIVE_SCHEMA
    )
    positives_df = (
        _rank_top_k(matches_df, ["anchor_id"], "positive", n_positives)
        .groupBy(col("anchor_id").alias("id"))
        .agg(collect_list(struct("positive_id", "positive_score")).alias("positives"))
        .select("id", "positives.positive_id", "positives.positive_score")
    )
    select_negatives = partial(_top_k_negatives, band_percent=band_percent)
    matches_df = tiling.search(
        anchors_df.join(force_shuffle_join(positives_df), "id"),
        packed_df,
        select_negatives,
        n_negatives,
        _NEGATIVE_SCHEMA,
    )
    return _rank_top_k(
        matches_df, ["anchor_id", "positive_id"], "negative", n_negatives
    ).select(
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    )


@dataclass(frozen=True)
class PackedVectors:
    """Integer vectors stored as their minimums, ``lows``, and bit-packed residuals, ``planes[plane, group, vector]``."""

    lows: np.ndarray
    planes: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "PackedVectors":
        """Pack a matrix whose width is a multiple of eight."""
        lows = vectors.min(axis=1)
        return cls(
            lows,
            to_bit_planes((vectors - lows[:, None]).view(np.uint64)).transpose(0, 2, 1),
        )

    def __getitem__(self, index: slice | np.ndarray) -> "PackedVectors":
        return PackedVectors(self.lows[index], self.planes[:, :, index])

    def entries(self) -> np.ndarray:
        """Unpack the vectors into a matrix indexed by ``[dimension, vector]``."""
        bits = np.unpackbits(self.planes, axis=1, bitorder="little")
        return (
            sum(plane.astype(np.int64) << shift for shift, plane in enumerate(bits))
            + self.lows
        )


def inner_products(
    anchors: PackedVectors, candidates: PackedVectors, kind: type = np.int64
) -> np.ndarray:
    """Return inner products indexed by ``[candidate, anchor]``.

    Results are exact if they fit the integer dtype ``kind``, even when intermediate values overflow.
    """
    entries = anchors.entries().astype(kind)
    groups = entries.reshape(-1, _GROUP_SIZE, entries.shape[1])
    lookup_tables = np.zeros((len(groups), 1 << _GROUP_SIZE, entries.shape[1]), kind)
    for bit in range(_GROUP_SIZE):
        lookup_tables[:, 1 << bit : 2 << bit] = (
            lookup_tables[:, : 1 << bit] + groups[:, bit, None]
        )

    scores = np.zeros((len(candidates.lows), entries.shape[1]), kind)
    for start in range(0, len(scores), _CANDIDATE_BATCH_SIZE):
        batch = slice(start, start + _CANDIDATE_BATCH_SIZE)
        batch_scores = scores[batch]
        for plane in candidates.planes[::-1, :, batch]:
            batch_scores <<= 1
            for table, bitmasks in zip(lookup_tables, plane):
                batch_scores += table.take(bitmasks, axis=0)
        batch_scores += np.outer(
            candidates.lows[batch].astype(kind), entries.sum(axis=0, dtype=kind)
        )
    return scores


class _Tile:
    """The ``rows`` of one block and one shard. ``anchors`` and ``candidates`` are row indices sorted by label.

    Duplicate vectors with the same label always have equal scores. Only the ``k + 1`` with the smallest ids can be in
    an anchor's top ``k`` (which excludes the anchor itself), so the rest are pruned before scoring. This makes
    duplicates cheaper to process than the same number of distinct vectors.
    """

    def __init__(self, rows: pa.RecordBatch, width: int, kind: type, k: int):
        self.rows, self._kind = rows, kind
        self.ids = rows["id"].to_numpy()
        self.labels = pc.dictionary_encode(rows["label"]).indices.to_numpy()
        label_order = np.argsort(self.labels, kind="stable")
        is_anchor = rows["is_anchor"].to_numpy(zero_copy_only=False)
        self.anchors, self.candidates = label_order[
            is_anchor[label_order]
        ], self._first_copies(np.flatnonzero(~is_anchor), k + 1)
        data, offsets = from_binary_array(rows["planes"])
        padded = pad_segments(
            np.frombuffer(data, np.uint8), offsets, np.diff(offsets).max()
        )
        planes = padded.reshape(len(rows), -1, width // _GROUP_SIZE).transpose(1, 2, 0)
        self._vectors = PackedVectors(rows["low"].to_numpy(), planes)

    def anchor_batches(self) -> list[np.ndarray]:
        starts = range(0, len(self.anchors), _ANCHOR_BATCH_SIZE)
        return [self.anchors[start : start + _ANCHOR_BATCH_SIZE] for start in starts]

    def scores(self, anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        return inner_products(
            self._vectors[anchors], self._vectors[candidates], self._kind
        )

    def _first_copies(self, rows: np.ndarray, max_copies: int) -> np.ndarray:
        plane_codes = pc.dictionary_encode(self.rows["planes"]).indices.to_numpy()
        dedup_keys = np.stack([plane_codes, self.rows["low"].to_numpy(), self.labels])
        rows = rows[np.lexsort((self.ids[rows], *dedup_keys[:, rows]))]
        is_excess = (
            dedup_keys[:, rows[max_copies:]] == dedup_keys[:, rows[:-max_copies]]
        ).all(axis=0)
        return np.delete(rows, max_copies + np.flatnonzero(is_excess))


@dataclass(frozen=True)
class _Tiling:
    n_blocks: int
    n_shards: int
    width: int
    kind: type

    @classmethod
    def of(cls, rows: DataFrame, block_size: int, shard_size: int) -> "_Tiling":
        max_abs = "max(greatest(double(array_max(x)), -double(array_min(x))))"
        stats = rows.selectExpr(
            "count_if(is_anchor)", "count(*)", "max(size(x))", max_abs
        ).first()
        n_anchors, n_rows, width, max_abs = (int(stat or 1) for stat in stats)
        if (score_bound := width * max_abs**2) >= 2**63:
            raise ValueError(
                f"Scores of entries up to {max_abs} might not fit a long. Choose a smaller scale."
            )
        n_blocks = -(-n_anchors // block_size)
        n_shards = max(
            -(-n_rows // shard_size),
            -(-rows.sparkSession.sparkContext.defaultParallelism // n_blocks),
        )
        return cls(
            n_blocks,
            n_shards,
            width + -width % _GROUP_SIZE,
            np.int32 if score_bound < 2**31 else np.int64,
        )

    def search(
        self,
        anchors: DataFrame,
        candidates: DataFrame,
        select_top_k: Callable[..., list],
        k: int,
        schema: str,
    ) -> DataFrame:
        """Assign each anchor-candidate pair to exactly one tile and return each tile's ``select_top_k`` results."""
        width = self.width
        kind = self.kind
        column_names = StructType.fromDDL(schema).names

        def assign_tiles(
            rows: DataFrame,
            is_anchor: bool,
            hash_col: str,
            n_buckets: int,
            replica_col: str,
            n_replicas: int,
        ) -> DataFrame:
            tile_exprs = (
                f"pmod(xxhash64(id), {n_buckets}) AS {hash_col}",
                f"explode(sequence(0L, {n_replicas - 1})) AS {replica_col}",
            )
            return rows.withColumn("is_anchor", lit(is_anchor)).selectExpr(
                "*", *tile_exprs
            )

        def search_tiles(groups: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for tile in (_Tile(rows, width, kind, k) for rows in groups):
                for batch in tile.anchor_batches():
                    yield pa.record_batch(
                        [
                            column.astype(np.int64)
                            for column in select_top_k(tile, batch, k)
                        ],
                        names=column_names,
                    )

        combined_df = assign_tiles(
            anchors, True, "block", self.n_blocks, "shard", self.n_shards
        ).unionByName(
            assign_tiles(
                candidates, False, "shard", self.n_shards, "block", self.n_blocks
            ),
            allowMissingColumns=True,
        )
        tiled_df = combined_df.withColumn(
            "tile", col("block") * self.n_shards + col("shard")
        ).drop("block", "shard")
        return map_numbered_groups(
            tiled_df, "tile", self.n_blocks * self.n_shards, search_tiles, schema
        )


def _pack_bit_planes(rows: DataFrame, width: int) -> DataFrame:
    """Replace ``x`` with ``low`` and ``planes``, least significant plane first so trailing zero planes can be omitted."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            vectors = PackedVectors.of(to_matrix(batch["x"], width))
            planes = vectors.planes.transpose(2, 0, 1)
            plane_mask = np.logical_or.accumulate(planes.any(axis=2)[:, ::-1], axis=1)[
                :, ::-1
            ]
            plane_mask[:, 0] = True
            packed = to_binary_array(
                planes[plane_mask].tobytes(),
                lengths_to_offsets(plane_mask.sum(axis=1) * planes.shape[2]),
            )
            output_batch = batch.drop_columns("x").append_column(
                "low", pa.array(vectors.lows)
            )
            yield output_batch.append_column("planes", packed.cast(pa.binary()))

    return map_batches(
        rows,
        pack_batches,
        StructType(
            [*rows.drop("x").schema, *StructType.fromDDL("low long, planes binary")]
        ),
    )


def _top_k_positives(tile: _Tile, anchors: np.ndarray, k: int) -> list[np.ndarray]:
    labels = tile.labels[anchors]
    candidates = tile.candidates[
        slice(
            *np.searchsorted(tile.labels[tile.candidates], [labels[0], labels[-1] + 1])
        )
    ]
    scores = tile.scores(anchors, candidates)
    is_eligible = (tile.labels[candidates, None] == labels) & (
        tile.ids[candidates, None] != tile.ids[anchors]
    )
    if len(candidates) > k:
        is_eligible &= (
            scores
            >= np.partition(
                np.where(is_eligible, scores, np.iinfo(scores.dtype).min), -k, axis=0
            )[-k]
        )
    candidate_idx, anchor_idx = np.nonzero(is_eligible)
    ids = tile.ids[candidates[candidate_idx]]
    scores = scores[is_eligible]
    top_k = _top_k_indices_per_group(anchor_idx, scores, ids, k)
    return [tile.ids[anchors[anchor_idx[top_k]]], ids[top_k], scores[top_k]]


def _top_k_negatives(
    tile: _Tile, anchors: np.ndarray, k: int, band_percent: tuple[int, int]
) -> list[np.ndarray]:
    positive_ids, offsets = from_list_array(tile.rows["positive_id"].take(anchors))
    positive_scores, _ = from_list_array(tile.rows["positive_score"].take(anchors))
    lower, upper = (
        percent * positive_scores.astype(object) for percent in band_percent
    )
    lower, upper = (
        np.clip(bound, -(2**63), 2**63 - 1).astype(np.int64)
        for bound in (-(-lower // 100), upper // 100)
    )

    scores = tile.scores(anchors, tile.candidates)
    in_range = (scores >= np.minimum.reduceat(lower, offsets[:-1])) & (
        scores <= np.maximum.reduceat(upper, offsets[:-1])
    )
    is_eligible = in_range & (
        tile.labels[tile.candidates, None] != tile.labels[anchors]
    )
    candidate_idx, anchor_idx = np.nonzero(is_eligible)
    ids = tile.ids[tile.candidates[candidate_idx]]
    scores = scores[is_eligible]
    results = []
    for position in range(np.diff(offsets).max()):
        positive_idx = np.minimum(offsets[anchor_idx] + position, len(lower) - 1)
        has_positive = position < np.diff(offsets)[anchor_idx]
        in_band_idx = np.flatnonzero(
            has_positive
            & (scores >= lower[positive_idx])
            & (scores <= upper[positive_idx])
        )
        top_k = in_band_idx[
            _top_k_indices_per_group(
                anchor_idx[in_band_idx], scores[in_band_idx], ids[in_band_idx], k
            )
        ]
        pair_columns = (
            tile.ids[anchors[anchor_idx[top_k]]],
            positive_ids[positive_idx[top_k]],
            positive_scores[positive_idx[top_k]],
        )
        results.append([*pair_columns, ids[top_k], scores[top_k]])
    return list(map(np.concatenate, zip(*results)))


def _top_k_indices_per_group(
    groups: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int
) -> np.ndarray:
    return np.lexsort((ids, -scores, groups))[
        segment_positions(lengths_to_offsets(np.bincount(groups))) < k
    ]


def _rank_top_k(df: DataFrame, keys: list[str], prefix: str, k: int) -> DataFrame:
    """Rank rows by score and keep the top ``k`` per key. Spark also applies the limit before the shuffle."""
    window = Window.partitionBy(*keys).orderBy(desc(f"{prefix}_score"), f"{prefix}_id")
    return df.withColumn("rank", row_number().over(window)).filter(col("rank") <= k)
