"""Apply URL allow and block rules using Safe Browsing-style hash prefix lookups.

Each URL is expanded into candidate expressions, each a host suffix followed by a path prefix. Candidates are
equi-joined to the rules on the first four bytes of their SHA-256, matches are verified against the full digest,
and the highest-precedence match is selected. The cost per URL is independent of the number of rules.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    left,
    length,
    lit,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from sheetmart.llm.frames import (
    MAX_BROADCAST_ROWS,
    ascii_lower,
    broadcast_if_small,
    named,
    exclude_columns,
)
from sheetmart.operators.derive import derive_columns
from sheetmart.operators.skew import force_shuffle_join, allow_skew_join_split
from sheetmart.sinks.stored import stash

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_RESULT_COLUMNS = ["host", "path", "rule", "verdict"]


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    keep: Sequence[str] = ("page_id",),
    url: str = "url",
    prefix_bytes: int = 4,
    broadcast_rules: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Return the ``keep`` columns, ``host``, ``path``, matched ``rule`` and ``verdict`` for every page.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path runs
    from there to the next ``?`` or ``#``. ``rules`` has columns ``host``, ``path`` (empty or starting with a slash)
    and ``verdict``. A rule matches its host and all subdomains when its path is a prefix of the URL's path. The
    longest rule takes precedence, with ties going to the longer host and then ``block``. Unmatched pages get
    the ``default`` verdict.

    A URL that is null or lacks ``://`` has an empty host and path and matches no rule. A null rule path is treated
    as empty, and rules with an invalid host, path or verdict are ignored. Duplicate pages are preserved, and result
    columns replace ``keep`` columns of the same name. Either input may be empty.
    """
    passthrough_cols = exclude_columns(keep, _RESULT_COLUMNS)
    aliases = [f"kept_{position}" for position in range(len(passthrough_cols))]
    url_string = coalesce(named(url).cast("string"), lit(""))
    host, path = (
        regexp_extract(url_string, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    parsed_pages = pages.select(
        *map(named, passthrough_cols), ascii_lower(host), path
    ).toDF(*aliases, "host", "path")

    hashed_rules = stash(_hash_rules(rules))
    rule_lookup = hashed_rules.select(
        _digest_prefix("rule_digest", prefix_bytes), "rule_digest", "blocks"
    )
    candidates = _generate_candidate_rules(
        parsed_pages.select("host", "path"), hashed_rules
    )
    prefix_matches = candidates.select(
        "*", _digest_prefix("digest", prefix_bytes)
    ).join(broadcast_if_small(rule_lookup, broadcast_rules), "prefix")
    precedence = struct(length("rule"), length("suffix"), "blocks", "rule")
    verified_match = when(col("digest") == col("rule_digest"), precedence)
    best_matches = prefix_matches.groupBy("host", "path").agg(
        F.max(verified_match).alias("winner")
    )

    verdict = (
        when(col("winner").isNull(), default)
        .when(col("winner.blocks"), BLOCK)
        .otherwise(ALLOW)
    )
    joined = parsed_pages.join(
        force_shuffle_join(allow_skew_join_split(best_matches)),
        ["host", "path"],
        "left",
    )
    return joined.select(*aliases, "host", "path", "winner.rule", verdict).toDF(
        *passthrough_cols, *_RESULT_COLUMNS
    )


def _hash_rules(rules: DataFrame) -> DataFrame:
    """Hash and deduplicate valid rules, keeping the host label count and path length (negated if it ends in ``/``)."""
    host = ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    valid_rules = rules.filter(
        host.rlike("^[^/]+$")
        & path.rlike(r"^(/|\z)")
        & col("verdict").isin(ALLOW, BLOCK)
    )
    return valid_rules.groupBy(
        _digest(concat(host, path)).alias("rule_digest"),
        size(split(host, r"\.")).alias("labels"),
        when(path.endswith("/"), -length(path)).otherwise(length(path)).alias("cut"),
    ).agg(bool_or(col("verdict") == BLOCK).alias("blocks"))


def _generate_candidate_rules(
    parsed_urls: DataFrame, hashed_rules: DataFrame
) -> DataFrame:
    """Explode URLs into candidate ``rule`` and ``digest`` rows, only for label counts and path lengths in the rules."""
    rule_shapes = hashed_rules.agg(collect_set("labels"), collect_set("cut")).first()
    label_counts, path_lengths = (
        lit(sorted(values)).cast("array<int>") for values in rule_shapes
    )
    path = col("path")
    suffixes = transform(
        label_counts,
        lambda n: call_function("substring_index", col("host"), lit("."), -n),
    )
    prefix_lengths = F.filter(
        path_lengths,
        lambda n: when(n < 0, substring(path, -n, 1) == "/").otherwise(
            length(path) >= n
        ),
    )
    exploded = (
        parsed_urls.withColumn("suffix", explode(array_distinct(suffixes)))
        .withColumn("cut", explode(prefix_lengths))
        .withColumn("rule", concat("suffix", left(path, F.abs("cut"))))
    )
    return derive_columns(exploded, digest=_digest(col("rule")))


def _digest(expression: Column) -> Column:
    return unhex(sha2(expression, 256))


def _digest_prefix(digest_col: str, n_bytes: int) -> Column:
    return substring(digest_col, 1, n_bytes).alias("prefix")
