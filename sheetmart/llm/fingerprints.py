"""FracMinHash text sketches, implemented with built-in Spark functions only.

A sketch holds every shingle hash in the lowest ``fraction`` of the hash range (Irber et al., "Lightweight
compositional analysis of metagenomes with FracMinHash and minimum metagenome covers", 2022). Each shingle is sampled
independently of the surrounding text. As a result, sketch size scales with text length, the sketch of a collection is
the union of its members' sketches, and, unlike with fixed-size sketches, a paragraph can be detected within a book.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    array_union,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    get,
    greatest,
    lit,
    lower,
    lpad,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    transform,
    try_divide,
    when,
    xxhash64,
)

from sheetmart.llm.frames import named, text_or_empty, exclude_columns
from sheetmart.operators.skew import force_shuffle_join, allow_skew_join_split

_WHITESPACE_PATTERN = r"\s+"
_HASH_BITS = 63


@dataclass(frozen=True)
class Sketcher:
    """Builds sketches. To compare or merge them, use one sketcher or downsample them to its fraction with ``thin``."""

    shingle_words: int = 5
    fraction: float = 0.125

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.fraction <= 1:
            raise ValueError(
                "A shingle needs a word, and the fraction must be above 0 and at most 1."
            )

    def sketch(self, text: Column) -> Column:
        """Return the sampled shingle hashes of an entire non-null text, deduplicated and sorted in ascending order.

        The text is lowercased and split on ASCII whitespace. A text with fewer than ``shingle_words`` words yields
        one shingle, and a text with no words yields none.
        """

        def sample_shingle_hashes(word_hashes: Column) -> Column:
            def hash_shingle(start: Column) -> Column:
                shingle = (
                    get(word_hashes, start + offset)
                    for offset in range(self.shingle_words)
                )
                return shiftrightunsigned(xxhash64(*shingle), 64 - _HASH_BITS)

            starts = sequence(
                lit(0), greatest(size(word_hashes) - self.shingle_words, lit(0))
            )
            return when(
                size(word_hashes) > 0, self.thin(transform(starts, hash_shingle))
            ).otherwise(array())

        word_hashes = transform(
            array_remove(split(lower(text), _WHITESPACE_PATTERN), ""),
            lambda word: xxhash64(word),
        )
        return sort_array(
            array_distinct(_bind_once(word_hashes, sample_shingle_hashes))
        )

    def thin(self, sketch: Column) -> Column:
        """Downsample a sketch built with an equal or larger fraction to this sketcher's fraction."""
        return F.filter(
            sketch, lambda value: value <= int(self.fraction * 2**_HASH_BITS) - 1
        )

    def estimated_shingles(self, sketch: Column) -> Column:
        return size(sketch) / self.fraction


def merge(first: Column, second: Column) -> Column:
    """Return the union of two sketches."""
    return sort_array(array_union(first, second))


def resemblance(first: Column, second: Column) -> Column:
    """Estimate the Jaccard similarity of two texts' shingles. Identical sketches score 1, even if they are empty."""
    return coalesce(
        try_divide(_intersection_size(first, second), size(array_union(first, second))),
        lit(1.0),
    )


def containment(part: Column, whole: Column) -> Column:
    """Estimate the fraction of shingles in ``part`` that also occur in ``whole``; null if ``part`` is empty."""
    return try_divide(_intersection_size(part, whole), size(part))


def sketch_to_hex(sketch: Column) -> Column:
    """Encode a sketch as a string of 16 hexadecimal digits per hash."""
    return array_join(transform(sketch, lambda value: lpad(F.hex(value), 16, "0")), "")


def fingerprint_documents(
    documents: DataFrame,
    sketcher: Sketcher = Sketcher(),
    keep: Sequence[str] = ("doc_id",),
    text: str = "text",
) -> DataFrame:
    """Return each row's ``keep`` columns and the ``sketch`` of its text, without a shuffle.

    Texts are never truncated. Null, empty and blank texts produce an empty sketch, and very short texts may too.
    Identical texts produce identical sketches, duplicate rows are preserved, and empty input gives empty output.
    A ``keep`` column named ``sketch`` is replaced.
    """
    keep_cols = map(named, exclude_columns(keep, ["sketch"]))
    return documents.select(
        *keep_cols, sketcher.sketch(text_or_empty(text)).alias("sketch")
    )


def compare_texts(
    df: DataFrame,
    other_texts: Mapping[str, str],
    sketcher: Sketcher = Sketcher(),
    keep: Sequence[str] = ("doc_id",),
    text: str = "text",
) -> DataFrame:
    """Fingerprint each row's text and compare it with the row's ``other_texts``, given as ``{name: column}``.

    Returns the ``keep`` columns, ``sketch``, and for each name ``<name>_sketch``, ``<name>_resemblance`` and
    ``<name>_containment`` (the fraction of the text contained in the other text). Edge cases are handled as in
    ``fingerprint_documents``, and result columns replace ``keep`` columns of the same name.
    """
    text_cols = {
        "sketch": text,
        **{f"{name}_sketch": column for name, column in other_texts.items()},
    }
    metrics = {
        f"{name}_{metric.__name__}": metric(col("sketch"), named(f"{name}_sketch"))
        for name in other_texts
        for metric in (resemblance, containment)
    }
    sketches = (
        sketcher.sketch(text_or_empty(column)).alias(name)
        for name, column in text_cols.items()
    )
    return df.select(
        *map(named, exclude_columns(keep, [*text_cols, *metrics])), *sketches
    ).withColumns(metrics)


def merge_sketches(fingerprints: DataFrame) -> DataFrame:
    """Merge all sketches into one collection sketch. Its size is unbounded, so it has one row per ``hash``."""
    return fingerprints.select(explode("sketch").alias("hash")).distinct()


def compute_containment(
    fingerprints: DataFrame, collection: DataFrame, doc_id: str = "doc_id"
) -> DataFrame:
    """Compute ``n_hashes``, ``n_shared`` and ``containment`` per ``doc_id`` against a ``merge_sketches`` collection.

    Rows with the same ID, including null, are merged into one document. An empty sketch has null containment, and
    an empty collection matches nothing. The join allows skew splitting for hashes shared by very many documents.
    """
    doc_hashes = fingerprints.select(
        named(doc_id).alias("doc_id"), explode_outer("sketch").alias("hash")
    ).distinct()
    collection_hashes = allow_skew_join_split(
        collection.select("hash").distinct().withColumn("held", lit(True))
    )
    return (
        doc_hashes.join(force_shuffle_join(collection_hashes), "hash", "left")
        .groupBy("doc_id")
        .agg(count("hash").alias("n_hashes"), count("held").alias("n_shared"))
        .withColumn("containment", try_divide("n_shared", "n_hashes"))
    )


def _intersection_size(first: Column, second: Column) -> Column:
    return size(array_intersect(first, second))


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Inlined in a lambda, it would be recomputed for every element."""
    return get(transform(array(value), func), 0)
