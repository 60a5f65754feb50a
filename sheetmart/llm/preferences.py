"""Format preference pairs as a prompt and two completions with loss masks, using only built-in Spark functions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    zip_with,
)

from sheetmart.llm.frames import broadcast_if_small, named, text_or_empty
from sheetmart.operators.ordered import with_range_slices, with_running_sum
from sheetmart.operators.skew import force_shuffle_join
from sheetmart.sinks.stored import stash

UNKNOWN_ROLE = "unknown"

_SIDES = ("chosen", "rejected")
_CONVERSATION_KEY = ["conv_id", "side"]
_PREFIX_CHARS = 16


@dataclass(frozen=True)
class ChatTemplate:
    """ChatML-style turn format: ``before_role``, role, ``after_role``, text, ``end_of_turn``, ``separator``."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_of_turn: str = "<|im_end|>"
    separator: str = "\n"
    trained_role: str = "assistant"

    def render(self, turns: Column) -> Column:
        def render_turn(turn: Column) -> Column:
            suffix = lit(self.end_of_turn + self.separator)
            return concat(
                lit(self.before_role),
                turn.role,
                lit(self.after_role),
                turn.text,
                suffix,
            )

        return array_join(transform(turns, render_turn), "")

    def mask(self, turns: Column) -> Column:
        """Return the character spans of the trained role's texts in the rendered string, including ``end_of_turn``."""

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = (
                acc.position
                + len(self.before_role + self.after_role)
                + length(turn.role)
            )
            end = start + length(turn.text) + len(self.end_of_turn)
            appended = array_append(
                acc.spans, struct(start.alias("start"), end.alias("end"))
            )
            spans = when(turn.role == self.trained_role, appended).otherwise(acc.spans)
            return struct(
                (end + len(self.separator)).alias("position"), spans.alias("spans")
            )

        acc_type = "struct<position: int, spans: array<struct<start: int, end: int>>>"
        return aggregate(
            turns, struct(lit(0), array()).cast(acc_type), accumulate_spans
        ).spans


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    conv_id: str = "conv_id",
    turns_per_row: int = 1024,
) -> DataFrame:
    """Build preference pairs from two DataFrames with columns ``conv_id``, ``turn``, ``role`` and ``text``.

    The longest common prefix of turns, compared by role and text, is rendered as ``prompt``, and its length is
    ``n_prompt_turns``. The remaining turns of each side become ``chosen`` and ``rejected``. ``chosen_mask`` and
    ``rejected_mask`` hold the end-exclusive character spans of those completions to include in the loss.

    Each pair produces one row with ``part`` 0, unless a side has more than ``turns_per_row`` turns. Longer pairs
    are split into parts so that no conversation has to fit in a single task. Each part's strings continue from the
    previous part, and its mask offsets are relative to its own start. ``turn`` is only a sort key within a side,
    so the two sides may be numbered differently.

    Null text is treated as empty, a null role becomes ``unknown``, and null turns sort first. Duplicate rows are
    removed, and ties on ``turn`` are broken by role, text prefix and then digest. Rows with a null id are dropped.
    Identical sides produce empty completions; a missing side produces an empty completion and an empty prompt.
    Empty input produces empty output, and extra columns are ignored.
    """

    def normalize_side(df: DataFrame, name: str) -> DataFrame:
        role = coalesce(col("role").cast("string"), lit(UNKNOWN_ROLE))
        return df.filter(named(conv_id).isNotNull()).select(
            named(conv_id).alias("conv_id"),
            lit(name).alias("side"),
            struct(
                col("turn").cast("long").alias("turn"),
                role.alias("role"),
                text_or_empty("text"),
            ).alias("said"),
        )

    turns = normalize_side(chosen, "chosen").union(normalize_side(rejected, "rejected"))
    long_sides = (
        turns.groupBy(_CONVERSATION_KEY).count().filter(col("count") > turns_per_row)
    )
    long_conv_ids = stash(long_sides.select("conv_id").distinct())
    if long_conv_ids.isEmpty():
        pairs = _compare_turns(turns, lit(0))
    else:
        lookup_df = broadcast_if_small(long_conv_ids)
        short_df, long_df = (
            turns.join(lookup_df, "conv_id", how) for how in ("left_anti", "left_semi")
        )
        pairs = _compare_turns(short_df, lit(0)).unionByName(
            _compare_turns_in_parts(long_df, turns_per_row)
        )

    completions = {
        name: F.slice(name, col("agreed") + 1, size(name)) for name in _SIDES
    }
    return pairs.select(
        "conv_id",
        "part",
        col("agreed").alias("n_prompt_turns"),
        template.render(F.slice("chosen", 1, col("agreed"))).alias("prompt"),
        *(
            template.render(completion).alias(name)
            for name, completion in completions.items()
        ),
        *(
            template.mask(completion).alias(f"{name}_mask")
            for name, completion in completions.items()
        ),
    )


def _compare_turns(turns: DataFrame, part: Column) -> DataFrame:
    """Collect each side's sorted turns per conversation and part, with the common prefix length as ``agreed``."""

    def collect_sorted_turns(side: str) -> Column:
        messages = collect_set(when(col("side") == side, col("said")))
        return sort_array(
            transform(
                messages, lambda message: struct(_key(message), message.alias("said"))
            )
        ).said

    matches = zip_with(
        *_SIDES, lambda a, b: a.role.eqNullSafe(b.role) & a.text.eqNullSafe(b.text)
    )
    return (
        turns.groupBy("conv_id", part.cast("long").alias("part"))
        .agg(*(collect_sorted_turns(side).alias(side) for side in _SIDES))
        .withColumn(
            "agreed",
            array_position(array_append(matches, False), False).cast("int") - 1,
        )
    )


def _compare_turns_in_parts(turns: DataFrame, turns_per_row: int) -> DataFrame:
    """Apply ``_compare_turns`` to pairs of any length, using only keys to number turns and find the first mismatch."""
    key_cols = [*_CONVERSATION_KEY, "key"]
    keyed = turns.withColumn("key", _key(col("said")))
    sliced = with_range_slices(
        keyed.select(key_cols).distinct(), _CONVERSATION_KEY, ["key"]
    ).withColumn("one", lit(1))
    numbered = with_running_sum(sliced, _CONVERSATION_KEY, ["key"], "one", "place")
    positions = stash(
        numbered.selectExpr(
            *key_cols, "place", f"(place - 1) DIV {turns_per_row} AS part"
        )
    )
    first_mismatches = stash(
        positions.groupBy("conv_id", "part", "place", "key.role", "key.digest")
        .count()
        .filter(col("count") < len(_SIDES))
        .groupBy("conv_id")
        .agg(F.min("part").alias("parting"))
    )
    parts = _compare_turns(
        keyed.dropDuplicates(key_cols).join(force_shuffle_join(positions), key_cols),
        col("part"),
    )
    return (
        parts.join(broadcast_if_small(first_mismatches), "conv_id", "left")
        .withColumn("agreed", expr("if(part > parting, 0, agreed)"))
        .drop("parting")
    )


def _key(message: Column) -> Column:
    """Build a compact sort and deduplication key for a turn. Its size is bounded regardless of text length."""
    return struct(
        message.turn.alias("turn"),
        message.role.alias("role"),
        substring(message.text, 1, _PREFIX_CHARS).alias("opening"),
        unhex(sha2(message.text, 256)).alias("digest"),
    )
