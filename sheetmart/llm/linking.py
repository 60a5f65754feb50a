"""Link similar sets within groups of any size, without materializing all pairs.

Sets are compared inside tasks, in tiles of bounded size, and each tile emits only a spanning forest of its connected
components. A group too large for one tile is partitioned into blocks, and one member, the pivot, is replicated to each.
Members connected to the pivot are *settled* and need not be compared with each other, so a group of near-duplicates
takes a single pass. Only the remaining *loose* members are then compared with every block. When there are many, as with
variants of a templated page, prefix filtering first splits the group into posting lists of members sharing a rare value.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from sheetmart.llm.arrays import from_list_array, segment_ids
from sheetmart.llm.frames import broadcast_if_small
from sheetmart.llm.tasks import map_groups
from sheetmart.operators.skew import force_shuffle_join, allow_skew_join_split
from sheetmart.sinks.stored import stash

# A set's weight is its size, with this lower bound so that one limit caps both the row count and the value count.
_MIN_WEIGHT = 1024
_COLUMN_BATCH_SIZE = 2048
_PAIR_BATCH_SIZE = 4096


@dataclass(frozen=True)
class SimilarityCriterion:
    """The condition for linking two sets.

    Candidate pairs must overlap by at least ``least_overlap`` of the larger set. They are then verified by
    ``confirm(values, offsets, left, right, overlaps)``, where ``values`` and ``offsets`` hold the sorted sets.
    ``is_jaccard`` guarantees that it rejects every pair whose Jaccard similarity is below ``least_overlap``.
    """

    least_overlap: Fraction
    confirm: Callable[..., np.ndarray]
    is_jaccard: bool = False

    def overlaps_enough[T: (np.ndarray, Column)](self, overlap: T, size: T) -> T:
        return (
            overlap * self.least_overlap.denominator
            >= size * self.least_overlap.numerator
        )

    def may_link(
        self, max_overlap: Column, larger_size: Column, smaller_size: Column
    ) -> Column:
        """Return whether sets of these sizes can be linked if they share at most ``max_overlap`` values."""
        meets_threshold = self.overlaps_enough(max_overlap, larger_size)
        return (
            meets_threshold
            & self.overlaps_enough(
                max_overlap, larger_size + smaller_size - max_overlap
            )
            if self.is_jaccard
            else meets_threshold
        )


def link_within_groups(
    sets: DataFrame,
    similarity: SimilarityCriterion,
    block_rows: int,
    max_split_depth: int = 2,
) -> DataFrame:
    """Return edges (``node``, ``other``) from rows of ``group``, ``node`` and sorted ``values``.

    The edges connect two nodes if and only if a chain of similar pairs, each within a group, joins them.
    ``max_split_depth`` limits how often a group is recursively split into posting lists and does not affect the result.
    """
    weight_limit = block_rows * _MIN_WEIGHT
    weight = least(greatest(F.size("values"), lit(_MIN_WEIGHT)), lit(weight_limit))
    members = stash(
        sets.withColumns({"member": monotonically_increasing_id(), "weight": weight})
    )
    large_groups = stash(
        members.groupBy("group")
        .agg(
            ceil(F.sum("weight") / weight_limit).alias("blocks"),
            min_by("member", _member_hash()).alias("pivot"),
        )
        .filter("blocks > 1")
    )
    if large_groups.isEmpty():
        return _link_tiles(
            members.withColumn("leads", lit(False)), [], similarity
        ).select("node", "other")

    with_pivots = members.join(broadcast_if_small(large_groups), "group", "left")
    is_pivot = col("member").eqNullSafe(col("pivot"))
    assigned_block = array(pmod(_member_hash(), coalesce("blocks", lit(1))))
    block_ids = when(is_pivot, sequence(lit(0), col("blocks") - 1)).otherwise(
        assigned_block
    )
    tiles = with_pivots.withColumn("leads", is_pivot).withColumn(
        "block", explode(block_ids)
    )
    intra_block_edges = stash(_link_tiles(tiles, ["block"], similarity))

    linked_to_pivot = intra_block_edges.filter("led").select("member", "led")
    large_group_members = with_pivots.filter("blocks > 1").join(
        force_shuffle_join(linked_to_pivot), "member", "left"
    )
    large_group_members = stash(
        large_group_members.withColumn("loose", ~is_pivot & isnull("led")).drop(
            "blocks", "pivot", "led"
        )
    )
    block_counts = _count_blocks(large_group_members, weight_limit)
    edges = intra_block_edges.select("node", "other")
    # Comparing one loose block with all other blocks takes linear time. Groups with more are worth splitting first.
    expensive_groups = block_counts.filter("n_loose > 1")
    if max_split_depth and not expensive_groups.isEmpty():
        subgroups, split_groups = _split_by_rare_values(
            large_group_members, expensive_groups, similarity, weight_limit
        )
        edges = edges.union(
            link_within_groups(subgroups, similarity, block_rows, max_split_depth - 1)
        )
        block_counts = stash(block_counts.join(split_groups, "group", "left_anti"))
    cross_block_edges = _link_tiles(
        _assign_block_pairs(large_group_members, block_counts),
        ["block", "partner"],
        similarity,
    )
    return edges.union(cross_block_edges.select("node", "other"))


def _member_hash() -> Column:
    return xxhash64("group", "node")


def _split_by_rare_values(
    large_group_members: DataFrame,
    expensive_groups: DataFrame,
    similarity: SimilarityCriterion,
    weight_limit: int,
) -> tuple[DataFrame, DataFrame]:
    """Return subgroups covering every similar pair with a loose member, and the expensive groups that they replace.

    A group is split only if its posting lists need fewer tiles than the group itself.
    """
    members = large_group_members.join(
        broadcast_if_small(expensive_groups), "group", "left_semi"
    )
    postings = stash(_prefix_filter_values(members, similarity))
    # Deduplicate posting lists: members with the same changed word appear together under every shingle containing it.
    posting_lists = stash(
        postings.groupBy("group", "value")
        .agg(
            count("*").alias("size"),
            bit_xor(xxhash64("member")).alias("members"),
            (F.sum("weight") / weight_limit).alias("blocks"),
            expr(f"ceil(sum(if(loose, weight, 0)) / {weight_limit}) AS n_loose"),
        )
        .filter("size > 1 AND n_loose > 0")
        .groupBy("group", "size", "members", "blocks", "n_loose")
        .agg(F.min("value").alias("value"))
    )
    tile_counts = posting_lists.groupBy("group").agg(
        expr("sum(blocks * n_loose) AS tiles")
    )
    cheaper_to_split = expensive_groups.join(tile_counts, "group", "left").filter(
        "nvl(tiles, 0) < n_loose * (n_loose + n_settled)"
    )
    split_groups = stash(cheaper_to_split.select("group"))
    selected_postings = postings.join(
        allow_skew_join_split(
            posting_lists.join(split_groups, "group").select("group", "value")
        ),
        ["group", "value"],
    )
    assignments = selected_postings.select(
        "member", xxhash64("group", "value").alias("group")
    )
    return (
        assignments.join(
            force_shuffle_join(members.select("member", "node", "values")), "member"
        ).drop("member"),
        split_groups,
    )


def _prefix_filter_values(
    members: DataFrame, similarity: SimilarityCriterion
) -> DataFrame:
    """Return, for each member, the values that could be the rarest one it shares with a similar member of its group.

    With values sorted by frequency, a pair's overlap is bounded by the length of either set's suffix from that value
    (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). The smaller set's bound must meet
    the threshold against a set of its own size, and the larger set's against the smallest set that passes that check.
    """
    postings = members.select(
        "group", "member", "weight", "loose", explode("values").alias("value")
    )
    frequencies = postings.groupBy("group", "value").agg(count("*").alias("holders"))
    size = col("size")
    suffix_length = col("size") - col("place")
    prefixes = stash(
        postings.join(allow_skew_join_split(frequencies), ["group", "value"])
        .groupBy("group", "member", "weight", "loose")
        .agg(
            sort_array(collect_list(struct("holders", "value"))).alias("by_rarity"),
            count("*").alias("size"),
        )
        .selectExpr(
            "* EXCEPT (by_rarity)", "posexplode(by_rarity.value) AS (place, value)"
        )
        .filter(similarity.overlaps_enough(suffix_length, size))
    )
    index_prefixes = prefixes.filter(similarity.may_link(suffix_length, size, size))
    min_sizes = index_prefixes.groupBy("group", "value").agg(
        F.min("size").alias("smallest")
    )
    is_candidate = (size >= col("smallest")) & similarity.may_link(
        suffix_length, size, col("smallest")
    )
    return (
        prefixes.join(allow_skew_join_split(min_sizes), ["group", "value"])
        .filter(is_candidate)
        .drop("size", "place", "smallest")
    )


def _count_blocks(members: DataFrame, weight_limit: int) -> DataFrame:
    """Count the blocks needed for the loose and the settled members of each group that has loose members."""
    counts = members.groupBy("group").agg(
        expr(f"ceil(sum(if(loose, weight, 0)) / {weight_limit}) AS n_loose"),
        expr(f"ceil(sum(if(loose, 0, weight)) / {weight_limit}) AS n_settled"),
    )
    return stash(counts.filter("n_loose > 0"))


def _assign_block_pairs(members: DataFrame, counts: DataFrame) -> DataFrame:
    """Replicate members into one tile per pair of blocks in which at least one block holds loose members."""
    n_loose = col("n_loose")
    n_settled = col("n_settled")
    assigned_block = when(col("loose"), pmod(_member_hash(), n_loose)).otherwise(
        n_loose + pmod(_member_hash(), n_settled)
    )
    partner_blocks = sequence(
        lit(0), when(col("loose"), n_loose + n_settled).otherwise(n_loose) - 1
    )
    return (
        members.join(broadcast_if_small(counts), "group")
        .withColumn("partner", explode(partner_blocks))
        .withColumns(
            {
                "block": least(assigned_block, "partner"),
                "partner": greatest(assigned_block, "partner"),
                "leads": lit(False),
            }
        )
    )


def _link_tiles(
    tiles: DataFrame, keys: list[str], similarity: SimilarityCriterion
) -> DataFrame:
    """Link each member to the root of its component within the tile. ``led`` marks members connected to the pivot."""

    def compute_tile_edges(tile: pa.RecordBatch) -> list[np.ndarray]:
        roots = _connect(*from_list_array(tile["values"]), similarity)
        nodes, members, is_pivot = (
            tile[name].to_numpy(zero_copy_only=False)
            for name in ("node", "member", "leads")
        )
        in_pivot_component = np.bincount(roots, is_pivot)[roots] > 0
        should_emit = in_pivot_component | (roots != np.arange(len(roots)))
        return [
            values[should_emit]
            for values in (nodes, nodes[roots], members, in_pivot_component & ~is_pivot)
        ]

    def emit_edges(groups: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for edge_batch in batched(map(compute_tile_edges, groups), 256):
            yield pa.record_batch(
                list(map(np.concatenate, zip(*edge_batch))),
                names=["node", "other", "member", "led"],
            )

    projected = tiles.select("group", *keys, "node", "member", "leads", "values")
    return map_groups(
        projected,
        ["group", *keys],
        emit_edges,
        "node long, other long, member long, led boolean",
    )


def _connect(
    values: np.ndarray, offsets: np.ndarray, similarity: SimilarityCriterion
) -> np.ndarray:
    """Return the lowest index in each set's connected component, using union-find. Already connected pairs are skipped."""
    sizes = np.diff(offsets)
    overlaps = _pairwise_overlaps(values, offsets)
    meets_threshold = similarity.overlaps_enough(overlaps, sizes)
    candidate_pairs = np.stack(
        np.nonzero(np.triu(meets_threshold & meets_threshold.T, 1))
    )
    roots = np.arange(len(sizes))
    for start in range(0, candidate_pairs.shape[1], _PAIR_BATCH_SIZE):
        edges = candidate_pairs[:, start : start + _PAIR_BATCH_SIZE]
        edges = edges[:, roots[edges[0]] != roots[edges[1]]]
        if edges.size:
            edges = edges[
                :, similarity.confirm(values, offsets, *edges, overlaps[*edges])
            ]
        while (roots[edges[0]] != roots[edges[1]]).any():
            np.minimum.at(roots, roots[edges].max(axis=0), roots[edges].min(axis=0))
            while (roots != roots[roots]).any():
                roots = roots[roots]
    return roots


def _pairwise_overlaps(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the intersection size of each pair of different sets, as the incidence matrix times its transpose."""
    order = np.argsort(values)
    is_duplicate = values[order[1:]] == values[order[:-1]]
    equals_previous = np.append(False, is_duplicate)
    equals_next = np.append(is_duplicate, False)
    is_shared = equals_previous | equals_next
    rows = segment_ids(offsets)[order[is_shared]]
    columns = np.cumsum(~equals_previous[is_shared]) - 1
    n_sets = len(offsets) - 1
    n_columns = columns.max(initial=-1) + 1
    overlaps = np.zeros((n_sets, n_sets), np.int64)
    for start in range(0, n_columns, _COLUMN_BATCH_SIZE):
        batch_slice = slice(
            *np.searchsorted(columns, [start, start + _COLUMN_BATCH_SIZE])
        )
        incidence = np.zeros(
            (n_sets, min(n_columns - start, _COLUMN_BATCH_SIZE)), np.float32
        )
        incidence[rows[batch_slice], columns[batch_slice] - start] = 1
        np.add(overlaps, incidence @ incidence.T, out=overlaps, casting="unsafe")
    return overlaps
