"""Link texts within edit distance two of each other, without pairwise comparison.

The first edit between two such texts is at the end of their common prefix, and the last is at the start of their
common suffix. At such a *branch point* one next character is the most frequent, and at least one of the two texts
has a different one. That text can undo the edit without knowing the other text: it deletes its own character,
inserts the most frequent one, or substitutes it. If neither text has the most frequent character, both mask theirs.

Each text therefore generates variants only at branch points where it is in the minority, with at most one edit
from each end. Two texts are within two edits if and only if they share a variant at a combined cost of at most
two edits. A text is in the minority at no more than log2(n) branch points, regardless of its length or number of
near-duplicates. The approach is based on the errata trees of Cole, Gottlieb and Lewenstein (2004).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    flatten,
    struct,
    when,
)

from sheetmart.functions.literals import record
from sheetmart.operators.skew import force_shuffle_join, allow_skew_join_split

# Costs are measured in half edits, because two masks equal one substitution.
_MASK, _EDIT, TWO_EDITS = 1, 2, 4

# Prefixes are hashed in chunks to avoid rehashing a long text for each of its characters.
_CHUNK_SIZE = 64


def link_similar_texts(texts: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Link distinct texts from ``id_col`` to ``other``, giving the same components as all pairs within two edits.

    A text that matches any other on a variant also matches the lowest-cost one, so only that link is needed.
    """
    variants = generate_edit_variants(texts, id_col, text_col)
    min_cost_variants = (
        variants.filter(col("cost") <= TWO_EDITS / 2)
        .groupBy("respelling")
        .agg(F.min(struct("cost", id_col)).alias("cheapest"))
    )
    candidates = variants.join(
        force_shuffle_join(allow_skew_join_split(min_cost_variants)), "respelling"
    )
    return candidates.filter(f"cost + cheapest.cost <= {TWO_EDITS}").selectExpr(
        id_col, f"cheapest.{id_col} AS other"
    )


def generate_edit_variants(texts: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Return one row per variant of each text, with ``id_col``, its hash (``respelling``) and its edit ``cost``."""

    def make_edit(delete_count: int, insert_text: Column | str, cost: int) -> Column:
        return record(at=col("agreed"), cut=delete_count, put=insert_text, cost=cost)

    def collect_edits(condition: Column, *edits: Column) -> Column:
        return flatten(collect_list(when(condition, array(*edits))))

    majority_char = col("usual")
    is_minority = col("minority")
    is_reversed = col("backwards")
    single_edits = [
        make_edit(1, "", _EDIT),
        make_edit(0, majority_char, _EDIT),
        make_edit(1, majority_char, _EDIT),
        make_edit(1, "", _MASK),
    ]
    no_edit = array(record(at=0, cut=0, put="", cost=0))
    # Two adjacent insertions have no second branch point, so a two-character deletion is tried at every one.
    double_deletions = collect_edits(~is_reversed, make_edit(2, "", TWO_EDITS))
    # Spark cannot predict the fan-out from the shuffle size, so fix the partition count to prevent coalescing.
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = texts.selectExpr(
        id_col, f"{text_col} AS text", f"length({text_col}) AS size"
    ).repartition(num_partitions, id_col)
    edits_by_text = (
        _find_branch_points(texts, id_col)
        .repartition(num_partitions, id_col)
        .groupBy(id_col)
        .agg(
            concat(
                no_edit,
                collect_edits(is_minority & ~is_reversed, *single_edits),
                double_deletions,
            ).alias("heads"),
            concat(
                no_edit, collect_edits(is_minority & is_reversed, *single_edits)
            ).alias("tails"),
        )
    )
    variant_sql = """
        left(text, head.at) || head.put || substr(text, head.at + head.cut + 1, middle)
        || tail.put || right(text, tail.at)
    """
    mask_positions_sql = (
        f"if(head.cost = {_MASK}, head.at, -1), if(tail.cost = {_MASK}, tail.at, -1)"
    )
    return (
        texts.join(force_shuffle_join(edits_by_text), id_col)
        .withColumn("head", explode("heads"))
        .withColumn("tail", explode("tails"))
        .withColumn("middle", expr("size - head.at - head.cut - tail.cut - tail.at"))
        .withColumn("cost", expr("head.cost + tail.cost"))
        .filter(f"middle >= 0 AND cost <= {TWO_EDITS}")
        .selectExpr(
            id_col,
            f"unhex(md5(concat_ws(':', {mask_positions_sql}, {variant_sql}))) AS respelling",
            "cost",
        )
    )


def _find_branch_points(texts: DataFrame, id_col: str) -> DataFrame:
    """Find where texts diverge, with the common prefix length (``agreed``) and majority next character (``usual``)."""
    prefixes = (
        texts.selectExpr(
            id_col,
            "size",
            "stack(2, false, text, true, reverse(text)) AS (backwards, walked)",
        )
        .withColumn("start", expr(f"explode(sequence(0, size, {_CHUNK_SIZE}))"))
        .withColumn("before", expr("xxhash64(backwards, left(walked, start))"))
        .withColumn("chunk", expr(f"substr(walked, start + 1, {_CHUNK_SIZE})"))
        .withColumn(
            "step",
            expr(f"explode(sequence(0, least({_CHUNK_SIZE - 1}, size - start)))"),
        )
        .selectExpr(
            id_col,
            "backwards",
            "start + step AS agreed",
            "xxhash64(before, left(chunk, step)) AS beginning",
            "substr(chunk, step + 1, 1) AS next",
        )
    )
    # A hash collision only merges two branch points, which still share one majority character, so no match is lost.
    prefix_window = Window.partitionBy("beginning")
    branches = (
        prefixes.groupBy("beginning", "next")
        .agg(count("*").alias("texts"))
        .withColumns(
            {
                "usual": F.max(struct("texts", "next")).over(prefix_window)["next"],
                "ways": count("*").over(prefix_window),
            }
        )
        .filter("ways > 1")
    )
    return prefixes.join(
        force_shuffle_join(branches), ["beginning", "next"]
    ).withColumn("minority", expr("next != usual"))
