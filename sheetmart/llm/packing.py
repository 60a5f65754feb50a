"""Best-fit bin packing of documents into training sequences, using bulk-synchronous iterations.

Each iteration range-sorts the pending pieces together with the gaps (free space) in the sequences, largest first, and
computes a running sum of +1 per gap and -1 per piece. As in bracket matching, a piece is matched to the last gap that
raised the sum to its level just before that piece. This is the smallest gap that fits and is not already matched to a
higher-ranked piece. Each gap then shrinks by the pieces placed in it, and the next iteration handles the rest.

Pieces and gaps stay distributed as rows of one DataFrame, in which a gap has a null ``piece`` and a placed piece has an
``offset``. Only their counts per size, at most ``capacity`` rows, are collected to the driver.
"""

import uuid
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    lag,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    when,
)

from sheetmart.llm.arrays import (
    lengths_to_offsets,
    segment_positions,
    to_binary_array,
    to_list_array,
)
from sheetmart.llm.frames import named, exclude_columns
from sheetmart.llm.tasks import annotate_documents
from sheetmart.llm.tokenizing import ENCODING_CHUNK_BYTES, ID_TYPE, broadcast_encoder
from sheetmart.operators.ordered import with_range_slices, with_running_sum
from sheetmart.operators.skew import force_shuffle_join
from sheetmart.sinks.stored import stash
from sheetmart.workspace import checkpoint


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it into pieces only if it is longer than ``capacity``.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian unsigned 32-bit integers). A
    null or empty text produces one piece containing only ``end_id``. Rows with null or duplicate ids are included.
    Other columns are ignored.
    """
    encoder = broadcast_encoder(documents.sparkSession, tokenizer_file)

    def encode_and_split(texts: pa.Array) -> list[pa.Array]:
        ids, offsets = encoder().encode(texts, end_id)
        piece_counts = -(-np.diff(offsets) // capacity)
        starts = np.repeat(offsets[:-1], piece_counts) + capacity * segment_positions(
            lengths_to_offsets(piece_counts)
        )
        pieces = to_binary_array(ids, ID_TYPE.itemsize * np.append(starts, len(ids)))
        return [
            to_list_array(pieces.cast(pa.binary()), lengths_to_offsets(piece_counts))
        ]

    texts = documents.select(named(doc_id).alias("doc_id"), named(text).alias("text"))
    return (
        annotate_documents(
            texts,
            "text",
            ["doc_id"],
            "pieces array<binary>",
            encode_and_split,
            ENCODING_CHUNK_BYTES,
        )
        .selectExpr("doc_id", "posexplode(pieces) AS (piece, ids)")
        .selectExpr(
            "doc_id",
            "piece",
            f"piece * {capacity}L AS start",
            f"length(ids) DIV {ID_TYPE.itemsize} AS length",
            "ids",
        )
    )


def pack_pieces(pieces: DataFrame, capacity: int, length: str = "length") -> DataFrame:
    """Pack rows into few sequences, contiguously from offset 0, adding or replacing ``sequence_id`` and ``offset``.

    Rows are shuffled in every iteration, so they should be narrow. Ties in length are broken by the other columns,
    and duplicate rows are each placed. A row whose length is null or not between 1 and ``capacity`` gets nulls.
    Empty input produces no sequences.
    """
    sized_pieces = pieces.select(
        struct(
            *map(named, exclude_columns(pieces.columns, ["sequence_id", "offset"]))
        ).alias("piece"),
        named(length).cast("long").alias("size"),
        monotonically_increasing_id().alias("serial"),
    )
    state = checkpoint(_open_sequences_for_large_pieces(sized_pieces, capacity))
    is_valid_size = coalesce(col("size").between(1, capacity), lit(False))
    results = [
        state.filter("piece IS NOT NULL").filter(
            ~is_valid_size | col("offset").isNotNull()
        )
    ]
    n_opened = 0
    while True:
        active = state.filter(is_valid_size & col("offset").isNull()).drop("offset")
        piece_counts, gap_counts = _count_by_size(active, capacity)
        if not piece_counts.any():
            return reduce(DataFrame.unionByName, results).select(
                "piece.*", "sequence_id", "offset"
            )
        n_needed = min_additional_sequences(piece_counts, gap_counts)
        new_ids = pieces.sparkSession.range(n_opened, n_opened + n_needed)
        new_sequences = new_ids.selectExpr(
            "2 * id + 1 AS sequence_id", f"{capacity}L AS size"
        )
        n_opened += n_needed
        min_length, max_length = np.flatnonzero(piece_counts)[[0, -1]].tolist()
        candidates = active.filter(col("size") >= min_length).unionByName(
            new_sequences, allowMissingColumns=True
        )
        state = checkpoint(
            _update_gaps(
                _match_pieces_to_gaps(_expand_gap_slots(candidates, max_length)),
                capacity,
            )
        )
        results.append(state.filter("offset IS NOT NULL"))


def pack_with_ids(pieces: DataFrame, capacity: int) -> DataFrame:
    """Pack the output of ``tokenize_and_split``, storing ``ids`` during packing and joining them back afterwards.

    All other columns are preserved, regardless of name. Nulls, ties, duplicate rows and empty input are handled as in
    ``pack_pieces``.
    """
    join_key = f"serial_{uuid.uuid4().hex}"
    stored = stash(pieces.withColumn(join_key, monotonically_increasing_id()))
    return (
        pack_pieces(stored.drop("ids"), capacity)
        .join(force_shuffle_join(stored.select(join_key, "ids")), join_key)
        .drop(join_key)
    )


def build_training_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Pack the output of ``tokenize_and_split`` into rows of ``sequence_id``, ``ids`` and ordered ``members``.

    Every piece is placed, including duplicates and those with a null ``doc_id``. Ties in length are broken by the
    other columns. Extra columns are dropped, and empty input produces no sequences.
    """
    return (
        pack_with_ids(pieces, capacity)
        .groupBy("sequence_id")
        .agg(
            expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
            sort_array(
                collect_list(struct("offset", "length", "doc_id", "piece"))
            ).alias("members"),
        )
    )


def min_additional_sequences(piece_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on the number of new sequences needed, given piece and gap counts indexed by size.

    For every size, the pieces at least that large must fit into the gaps at least that large, by volume and by count.
    """
    capacity = len(piece_counts) - 1
    sizes = np.arange(capacity + 1)
    piece_suffix_sums, gap_suffix_sums, excess_volume = (
        np.cumsum(counts[::-1])[::-1]
        for counts in (piece_counts, gap_counts, (piece_counts - gap_counts) * sizes)
    )
    count_bounds = (
        -(
            (gap_suffix_sums[size::size].sum() - piece_suffix_sums[size])
            // (capacity // size)
        )
        for size in np.flatnonzero(piece_counts)
    )
    return int(max(0, -(-excess_volume.max() // capacity), *count_bounds))


def _open_sequences_for_large_pieces(
    sized_pieces: DataFrame, capacity: int
) -> DataFrame:
    """Open an even-numbered sequence and its gap for each piece over half the capacity, as no two can share one."""
    is_large = col("size").between(capacity // 2 + 1, capacity)
    is_gap = col("is_gap")
    size = col("size")
    gap_flags = when(is_large, lit([False, True])).otherwise(lit([False]))
    return sized_pieces.withColumn("is_gap", explode(gap_flags)).select(
        when(~is_gap, col("piece")).alias("piece"),
        when(is_gap, capacity - size).otherwise(size).alias("size"),
        "serial",
        when(is_large, 2 * col("serial")).alias("sequence_id"),
        when(is_large & ~is_gap, 0).cast("long").alias("offset"),
    )


def _count_by_size(active: DataFrame, capacity: int) -> np.ndarray:
    size_counts = (
        active.groupBy("size").agg(count("piece"), count("sequence_id")).toArrow()
    )
    sizes, *counts = (column.to_numpy() for column in size_counts.columns)
    histogram = np.zeros((2, capacity + 1), np.int64)
    histogram[:, sizes] = counts
    return histogram


def _expand_gap_slots(candidates: DataFrame, max_length: int) -> DataFrame:
    """Replicate each gap once per piece it is guaranteed to fit, so short pieces do not need an iteration each."""
    is_gap = col("piece").isNull()
    last_slot = when(
        is_gap, greatest(floor(col("size") / max_length) - 1, lit(0))
    ).otherwise(0)
    return candidates.withColumn(
        "slot", explode(sequence(lit(0), last_slot))
    ).withColumns(
        {
            "falling": -col("size"),
            "is_piece": ~is_gap,
            "step": when(is_gap, 1).otherwise(-1),
        }
    )


def _match_pieces_to_gaps(candidates: DataFrame) -> DataFrame:
    """Assign each piece the ``sequence_id`` of its best-fit gap, if any, and deduplicate the replicated gaps."""
    sort_keys = ["falling", "is_piece", "sequence_id", "piece", "serial"]
    with_depth = with_running_sum(
        with_range_slices(candidates, [], sort_keys), [], sort_keys, "step", "depth"
    )
    # The running sum crosses a level at most twice per size, which bounds these partitions even with skewed lengths.
    level_window = Window.partitionBy(
        col("depth") + col("is_piece").cast("int")
    ).orderBy("falling", "is_piece")
    matched = with_depth.withColumn(
        "sequence_id", coalesce("sequence_id", lag("sequence_id").over(level_window))
    )
    return matched.filter("slot = 0").select(
        "piece", "size", "serial", "sequence_id", "is_piece"
    )


def _update_gaps(matched: DataFrame, capacity: int) -> DataFrame:
    """Set the offsets of matched pieces and subtract their lengths from their gaps."""
    is_piece, size = col("is_piece"), col("size")
    # Each unmatched piece gets its own window partition.
    sequence_window = Window.partitionBy(coalesce("sequence_id", -1 - col("serial")))
    ordered_window = sequence_window.orderBy("is_piece", size.desc(), "piece", "serial")
    free_space = F.sum(when(is_piece, -size).otherwise(size))
    running_free_space = free_space.over(
        ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    final_free_space = free_space.over(
        ordered_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return matched.withColumns(
        {
            "offset": when(
                is_piece & col("sequence_id").isNotNull(),
                capacity - running_free_space - size,
            ),
            "size": when(is_piece, size).otherwise(final_free_space),
        }
    ).drop("is_piece")
