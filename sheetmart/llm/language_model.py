"""Score documents with a maximum-entropy language model trained on the corpus.

    P(token | context) = P(class | context) * P(slot | class, context) * P(token | slot, context)

Every counted token is a separate outcome. The first two factors form the trunk (see ``model_parts``), which has a fixed
size and is broadcast. The last comes from the branches, which stay in a Spark table: rare-token occurrences are packed
into one payload per text block and shard, then shuffled to the task that holds that shard. The vocabulary is therefore
never collected or broadcast, and the texts are never shuffled.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    get,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from sheetmart.llm.arrays import segment_ids, segment_sums, to_list_array
from sheetmart.llm.frames import named, text_or_empty
from sheetmart.llm.model_parts import (
    N_TRUNK_FEATURES,
    PSEUDO_COUNT,
    Branch,
    TokenizedBatch,
    Trunk,
    count_shapes,
    tokenize,
)
from sheetmart.llm.parcels import PayloadFormat
from sheetmart.llm.tasks import (
    BATCH_BYTES,
    chunks,
    map_batches,
    map_groups,
    cache_per_worker,
    release_shuffles,
)
from sheetmart.sinks.stored import stash

_CHUNKS_PER_COUNT = 24
_BALANCING_SAMPLE_FRACTION = 0.05
_TEXTS_PER_BLOCK = 1 << 16
# A single gradient step is not enough, even for a branch with very few training examples.
_MIN_BRANCH_BATCHES = 12
# Maximum number of learners and weight rows per group when averaging deltas.
_LEARNERS_PER_MERGE = 1024
_ROWS_PER_MERGE = 512

# Fields: token, count.
_WORDS_FORMAT = PayloadFormat("i8", "i8")
# Fields: token, context features, text index within the block.
_REQUESTS_FORMAT = PayloadFormat("i8", ("u4", Branch.N_FEATURES), "u2")
# Fields: text index, token count, log probability of the token within its slot.
_RESPONSES_FORMAT = PayloadFormat("u2", "i8", "f4")
# Per-text totals: tokens, common tokens, log smoothed counts of common tokens, slot log probabilities of all tokens.
_TOTALS_FORMAT = PayloadFormat("i8", "i8", "f8", "f8")

# ``share`` is a salt that splits a shard's work across tasks. Trunk rows use the sentinel shard ``_NO_SHARD``.
_DELTA_SCHEMA = "shard long, share long, stretch long, weights binary"
_NO_SHARD = -1


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``branches`` is a materialized table of ``words`` or ``weights`` (delta) payloads by ``shard``."""

    n_tokens: int
    n_distinct: int
    trunk: Trunk
    branches: DataFrame


def train_language_model(
    documents: DataFrame,
    text: str = "text",
    width: int = 32,
    hash_bits: int = 15,
    steps: int = 2,
    rate: float = 0.7,
    tokens_per_learner: int = 1 << 23,
    words_per_shard: int = 1 << 18,
    uses_per_task: int = 1 << 19,
) -> LanguageModel:
    """Count the tokens in the corpus, then train for one epoch.

    Texts are split on ASCII whitespace, A to Z are lowercased, and an end token is appended. A null or empty text has
    only the end token, long texts are not truncated, duplicate rows count each time, and other columns are ignored.
    Ties in token counts are broken by fingerprint. Empty input gives a uniform distribution over slots.

    Each softmax has ``width`` outcomes, and each trunk feature has ``2 ** hash_bits`` weight rows. A branch holds at
    most about ``words_per_shard`` words. The corpus is split into ``steps`` subsets. For each, learners run gradient
    descent from the same weights (McDonald, Hall and Mann, "Distributed Training Strategies for the Structured
    Perceptron", 2010): one per ``tokens_per_learner`` tokens for the trunk and one per ``uses_per_task`` occurrences
    for a branch, regardless of the number of cores. Learners emit only the rows they updated, and each row's deltas
    are averaged, weighted by update count. Weights depend slightly on input order; counts do not.
    """
    texts = documents.select(text_or_empty(text))
    counts = stash(_count_tokens(texts, count_shapes(width)))
    n_distinct, n_tokens = counts.selectExpr("count(*)", "nvl(sum(count), 0)").first()
    trunk, rare_tokens, shard_load = _initialize_model(
        counts, n_distinct, width, hash_bits, words_per_shard
    )
    model = LanguageModel(
        n_tokens, n_distinct, trunk, stash(_build_word_payloads(rare_tokens))
    )

    n_learners = n_tokens // (steps * tokens_per_learner) + 1
    salt_counts = shard_load // (steps * uses_per_task) + 1
    for step in range(steps):
        step_texts = texts.where(pmod(xxhash64("text"), lit(steps)) == step).coalesce(
            n_learners
        )
        deltas = _average_deltas(
            _compute_weight_deltas(step_texts, model, salt_counts, rate),
            max(n_learners, salt_counts.max()),
            width,
        )
        model = _apply_deltas(model, stash(deltas))
        release_shuffles(documents.sparkSession)
    return model


def score_documents(
    documents: DataFrame,
    model: LanguageModel,
    doc_id: str = "doc_id",
    text: str = "text",
    uses_per_task: int = 1 << 19,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` for each document.

    ``score`` is the log10 probability of the full text under the model, which has one unknown token per shard.
    ``base_score`` uses only the smoothed unigram counts. A null or empty text is scored as its end token.
    There is one output row per input row, even for null or duplicate ids; empty input gives empty output. Other
    columns are ignored. A shard with more than ``uses_per_task`` token occurrences in these texts is salted across
    several tasks, which does not affect the results.
    """
    texts = documents.select(named(doc_id).alias("doc_id"), text_or_empty(text))
    trunk = model.trunk
    get_trunk = cache_per_worker(documents.sparkSession, lambda: trunk)
    salt_counts = (
        _estimate_shard_load(texts, get_trunk, trunk.n_shards) // uses_per_task + 1
    )
    # Responses are matched to texts by position within a block, so a retried task must produce the same blocks.
    requests = _ask(
        texts.sortWithinPartitions(xxhash64("doc_id", "text")), get_trunk, salt_counts
    )
    responses = _score_branch_requests(
        requests.unionByName(
            _replicate_branches(model.branches, salt_counts), allowMissingColumns=True
        ),
        trunk,
    )
    scored = _aggregate_scores(
        responses, model.n_tokens + PSEUDO_COUNT * (model.n_distinct + 1)
    )
    return scored.withColumn("perplexity", expr("power(10, -score / n_tokens)"))


def load_branch(payloads: pa.RecordBatch, width: int) -> Branch:
    """Deserialize a shard's branch from its vocabulary and weight delta payloads."""
    branch = Branch(*_WORDS_FORMAT.unwrap(payloads["words"].drop_null()), width)
    rows, _, deltas = _weight_format(width).unwrap(payloads["weights"].drop_null())
    flat_indices = rows[:, None] * width + np.arange(width)
    np.multiply.at(
        branch.maxent.factors.ravel(),
        flat_indices.ravel(),
        np.exp(deltas.astype(np.float32)).ravel(),
    )
    return branch


def _count_tokens(texts: DataFrame, n_shapes: int) -> DataFrame:
    def aggregate_counts(
        tokens: np.ndarray, shapes: np.ndarray, counts: np.ndarray | None = None
    ) -> tuple[np.ndarray, ...]:
        codes, unique_tokens = pd.factorize(tokens)
        token_shapes = np.empty(len(unique_tokens), np.int32)
        token_shapes[codes] = shapes
        return unique_tokens, token_shapes, np.bincount(codes, counts).astype(np.int64)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_counts = (
            aggregate_counts(*tokenize(chunk["text"], n_shapes)[:2])
            for chunk in chunks(batches)
        )
        for count_batch in batched(chunk_counts, _CHUNKS_PER_COUNT):
            yield pa.record_batch(
                list(aggregate_counts(*map(np.concatenate, zip(*count_batch)))),
                names=["token", "shape", "count"],
            )

    partial_counts = map_batches(
        texts, count_partition, "token long, shape int, count long"
    )
    return partial_counts.groupBy("token").agg(
        F.min("shape").alias("shape"), F.sum("count").alias("count")
    )


def _initialize_model(
    counts: DataFrame, n_distinct: int, width: int, hash_bits: int, words_per_shard: int
) -> tuple[Trunk, DataFrame, np.ndarray]:
    """Return a trunk of the most frequent tokens, the other tokens with their ``shard``, and occurrences per shard."""
    n_shapes = count_shapes(width)
    shards_per_shape = n_distinct // (n_shapes * words_per_shard) + 1
    top_tokens = counts.orderBy(desc("count"), "token").limit(width * width - n_shapes)
    shard = (
        col("shape").cast("long") * shards_per_shape
        + pmod("token", lit(shards_per_shape))
    ).alias("shard")
    rare_tokens = counts.join(broadcast(top_tokens), "token", "left_anti").select(
        shard, "token", "count"
    )

    common_tokens = top_tokens.toArrow()
    shard_stats = rare_tokens.groupBy("shard").agg(count("*"), F.sum("count")).toArrow()
    n_words, n_occurrences = (
        np.bincount(shard_stats["shard"], column, n_shapes * shards_per_shape)
        for column in shard_stats.columns[1:]
    )
    masses = np.full(width * width, PSEUDO_COUNT)
    masses[: len(common_tokens)] += common_tokens["count"].to_numpy()
    masses[-n_shapes:] = (
        (n_occurrences + PSEUDO_COUNT * (n_words + 1))
        .reshape(n_shapes, shards_per_shape)
        .sum(axis=1)
    )
    weights = np.zeros((N_TRUNK_FEATURES << hash_bits, width), np.float16)
    return (
        Trunk(
            pd.Index(common_tokens["token"].to_numpy()),
            masses,
            shards_per_shape,
            weights,
        ),
        rare_tokens,
        n_occurrences.astype(np.int64),
    )


def _build_word_payloads(rare_tokens: DataFrame) -> DataFrame:
    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shards, payloads = _WORDS_FORMAT.deal(
                *(column.to_numpy() for column in batch.columns)
            )
            yield pa.record_batch({"shard": shards, "words": payloads})

    words = map_batches(
        rare_tokens.sortWithinPartitions("shard"), serialize, "shard long, words binary"
    )
    return words.withColumn("weights", lit(None).cast("binary"))


def _compute_weight_deltas(
    texts: DataFrame, model: LanguageModel, salt_counts: np.ndarray, rate: float
) -> DataFrame:
    """Return all learners' weight deltas. Each text partition trains the trunk and sends rare tokens to the branches."""
    trunk, width = model.trunk, model.trunk.width
    get_trunk = cache_per_worker(texts.sparkSession, lambda: trunk)
    schema = f"{_DELTA_SCHEMA}, block long, uses binary"
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    delta_columns = StructType.fromDDL(_DELTA_SCHEMA).names

    def train_trunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = get_trunk().new_maxent()
        update_counts = np.zeros(len(local_model.factors), np.float32)
        for block_id, chunk in _iter_text_blocks(batches):
            tokenized = TokenizedBatch(chunk["text"], get_trunk())
            local_model.learn(tokenized.slots, tokenized.contexts, update_counts, rate)
            yield _rows(
                arrow_schema,
                _build_request_payloads(
                    tokenized, block_id, salt_counts, numbered=False
                ),
            )
        deltas = np.log(local_model.factors) - get_trunk().weights
        yield _rows(
            arrow_schema,
            _serialize_updated_rows(
                _NO_SHARD, TaskContext.get().partitionId(), update_counts, deltas
            ),
        )

    def train_branches(groups: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups:
            shard, salt = (group[name][0].as_py() for name in ("shard", "share"))
            if shard == _NO_SHARD:
                yield pa.record_batch({name: group[name] for name in delta_columns})
                continue
            branch, (tokens, contexts, _) = load_branch(
                group, width
            ), _REQUESTS_FORMAT.unwrap(group["uses"].drop_null())
            initial_factors = branch.maxent.factors.copy()
            update_counts = np.zeros(len(branch.maxent.factors), np.float32)
            branch.maxent.learn(
                *branch.choices(tokens, contexts),
                update_counts,
                rate,
                _MIN_BRANCH_BATCHES,
            )
            yield pa.record_batch(
                _serialize_updated_rows(
                    shard,
                    salt,
                    update_counts,
                    np.log(branch.maxent.factors / initial_factors),
                )
            )

    trunk_output = map_batches(texts, train_trunk, schema)
    branch_input = trunk_output.unionByName(
        _replicate_branches(model.branches, salt_counts), allowMissingColumns=True
    )
    return map_groups(branch_input, ["shard", "share"], train_branches, _DELTA_SCHEMA)


def _serialize_updated_rows(
    shard: int, salt: int, update_counts: np.ndarray, deltas: np.ndarray
) -> dict[str, object]:
    rows = np.flatnonzero(update_counts)
    columns = rows, update_counts[rows], deltas[rows]
    row_buckets, payloads = _weight_format(deltas.shape[1]).deal(
        rows // _ROWS_PER_MERGE, *columns
    )
    shards, salts = (np.full(len(payloads), value) for value in (shard, salt))
    return {
        "shard": shards,
        "share": salts,
        "stretch": row_buckets,
        "weights": payloads,
    }


def _apply_deltas(model: LanguageModel, deltas: DataFrame) -> LanguageModel:
    """Return the model with the deltas applied. At most one delta per trunk row is collected to the driver."""
    is_trunk = col("shard") == _NO_SHARD
    weights = model.trunk.weights.copy()
    rows, _, trunk_deltas = _weight_format(model.trunk.width).unwrap(
        deltas.where(is_trunk).toArrow()["weights"]
    )
    weights[rows] += trunk_deltas
    branches = model.branches.unionByName(
        deltas.where(~is_trunk), allowMissingColumns=True
    )
    return replace(
        model, trunk=replace(model.trunk, weights=weights), branches=branches
    )


def _average_deltas(deltas: DataFrame, n_learners: int, width: int) -> DataFrame:
    """Average each row's deltas, weighted by update count so that learners that never updated it do not dilute it."""
    weight_format = _weight_format(width)

    def average(groups: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups:
            rows, update_counts, values = weight_format.unwrap(group["weights"])
            order = np.argsort(rows)
            unique_rows, starts = np.unique(rows[order], return_index=True)
            total_counts, weighted_sums = (
                np.add.reduceat(array[order], starts)
                for array in (update_counts, values * update_counts[:, None])
            )
            mean = pa.array(
                [
                    weight_format.wrap(
                        unique_rows, total_counts, weighted_sums / total_counts[:, None]
                    )
                ]
            )
            yield group.slice(0, 1).drop_columns("weights").append_column(
                "weights", mean
            )

    while n_learners > 1:
        bucketed = deltas.withColumn("share", expr(f"share div {_LEARNERS_PER_MERGE}"))
        deltas = map_groups(
            bucketed, ["shard", "share", "stretch"], average, _DELTA_SCHEMA
        )
        n_learners = -(-n_learners // _LEARNERS_PER_MERGE)
    return deltas.select("shard", "weights")


def _estimate_shard_load(
    texts: DataFrame, get_trunk: Callable[[], Trunk], n_shards: int
) -> np.ndarray:
    """Estimate the number of requests per shard. A sample is enough because this is only used for load balancing."""

    def count_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        request_counts = np.zeros(n_shards, np.int64)
        for tokenized in (
            TokenizedBatch(chunk["text"], get_trunk()) for chunk in chunks(batches)
        ):
            request_counts += np.bincount(
                tokenized.shards(tokenized.rare), minlength=n_shards
            )
        yield pa.record_batch({"shard": np.arange(n_shards), "uses": request_counts})

    sample_counts = map_batches(
        texts.select("text").sample(_BALANCING_SAMPLE_FRACTION, seed=0),
        count_requests,
        "shard long, uses long",
    )
    shard_totals = sample_counts.groupBy("shard").sum("uses").toArrow()
    return (
        np.bincount(*shard_totals.columns, n_shards) / _BALANCING_SAMPLE_FRACTION
    ).astype(np.int64)


def _ask(
    texts: DataFrame, get_trunk: Callable[[], Trunk], salt_counts: np.ndarray
) -> DataFrame:
    """For each block, emit per-shard request payloads (``uses``) and a summary row of ``ids`` and trunk ``totals``."""
    schema = StructType.fromDDL(
        "shard long, share long, block long, uses binary, totals binary"
    )
    schema.add("ids", ArrayType(texts.schema["doc_id"].dataType))
    arrow_schema = to_arrow_schema(schema)

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, chunk in _iter_text_blocks(batches):
            tokenized = TokenizedBatch(chunk["text"], get_trunk())
            yield _rows(
                arrow_schema,
                _build_request_payloads(
                    tokenized, block_id, salt_counts, numbered=True
                ),
            )
            is_common = (tokenized.slots < get_trunk().first_shape_slot).astype(
                np.int64
            )
            log_probs = get_trunk().maxent.log_probabilities(
                tokenized.slots, tokenized.contexts
            )
            token_stats = (
                is_common,
                is_common * np.log(get_trunk().masses).take(tokenized.slots),
                log_probs,
            )
            totals = _TOTALS_FORMAT.wrap(
                np.diff(tokenized.bounds),
                *(segment_sums(values, tokenized.bounds) for values in token_stats),
            )
            summary = {
                "totals": [totals],
                "ids": to_list_array(chunk["doc_id"], [0, len(chunk)]),
            }
            yield _rows(
                arrow_schema,
                {
                    "shard": [_NO_SHARD],
                    "share": [block_id],
                    "block": [block_id],
                    **summary,
                },
            )

    return map_batches(texts, build_requests, schema)


def _score_branch_requests(requests: DataFrame, trunk: Trunk) -> DataFrame:
    """Replace the requests in ``uses`` with branch responses. Block summary rows have no shard and pass through."""
    schema = requests.select("block", "uses", "totals", "ids").schema
    arrow_schema = to_arrow_schema(schema)
    width = trunk.width
    slot_masses = np.repeat(
        trunk.masses[trunk.first_shape_slot :], trunk.shards_per_shape
    )

    def score_requests(groups: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups:
            shard = group["shard"][0].as_py()
            request_rows = group.filter(pc.is_valid(group["uses"]))
            if shard == _NO_SHARD:
                yield _rows(
                    arrow_schema, {name: group[name] for name in arrow_schema.names}
                )
            elif len(request_rows):
                branch, (tokens, contexts, text_indices) = load_branch(
                    group, width
                ), _REQUESTS_FORMAT.unwrap(request_rows["uses"])
                log_probs = branch.maxent.log_probabilities(
                    *branch.choices(tokens, contexts)
                )
                responses = (
                    text_indices,
                    branch.counts(tokens),
                    log_probs + np.log(branch.mass / slot_masses[shard]),
                )
                _, payloads = _RESPONSES_FORMAT.deal(
                    np.repeat(
                        np.arange(len(request_rows)),
                        _REQUESTS_FORMAT.sizes(request_rows["uses"]),
                    ),
                    *responses,
                )
                yield _rows(
                    arrow_schema, {"block": request_rows["block"], "uses": payloads}
                )

    return map_groups(requests, ["shard", "share"], score_requests, schema)


def _aggregate_scores(responses: DataFrame, total_mass: float) -> DataFrame:
    schema = StructType().add("doc_id", responses.schema["ids"].dataType.elementType)
    schema = StructType(
        [
            *schema,
            *StructType.fromDDL(
                "n_tokens long, n_known long, base_score double, score double"
            ),
        ]
    )
    column_names = schema.names

    def aggregate_blocks(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks:
            n_tokens, *totals = _TOTALS_FORMAT.unwrap(block["totals"].drop_null())
            text_indices, counts, log_probs = _RESPONSES_FORMAT.unwrap(
                block["uses"].drop_null()
            )
            n_known, log_masses, log_probs = (
                total + np.bincount(text_indices, values, len(total))
                for total, values in zip(
                    totals, (counts > 0, np.log(counts + PSEUDO_COUNT), log_probs)
                )
            )
            scores = (log_masses - n_tokens * np.log(total_mass)) / np.log(
                10
            ), log_probs / np.log(10)
            yield pa.record_batch(
                [block["ids"].flatten(), n_tokens, n_known.astype(np.int64), *scores],
                names=column_names,
            )

    return map_groups(responses, ["block"], aggregate_blocks, schema)


def _iter_text_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split a partition's texts into blocks, each with an id that is unique across partitions."""
    text_chunks = chunks(batches, BATCH_BYTES)
    blocks = (
        chunk.slice(start, _TEXTS_PER_BLOCK)
        for chunk in text_chunks
        for start in range(0, len(chunk), _TEXTS_PER_BLOCK)
    )
    return enumerate(blocks, TaskContext.get().partitionId() << 32)


def _build_request_payloads(
    tokenized: TokenizedBatch, block_id: int, salt_counts: np.ndarray, numbered: bool
) -> dict[str, object]:
    """Pack rare tokens by shard, clustering equal tokens for compression. Text indices are all 0 unless ``numbered``."""
    rare_positions = tokenized.rare
    tokens = tokenized.tokens[tokenized.rare]
    text_indices = (
        segment_ids(np.searchsorted(rare_positions, tokenized.bounds))
        if numbered
        else np.zeros(len(rare_positions), np.uint16)
    )
    columns = tokens, tokenized.branch_contexts(rare_positions), text_indices
    shards, payloads = _REQUESTS_FORMAT.deal(
        tokenized.shards(rare_positions), *columns, then_by=tokens.astype(np.uint16)
    )
    salts = np.random.default_rng(block_id).integers(salt_counts[shards])
    return {
        "shard": shards,
        "share": salts,
        "block": np.full(len(shards), block_id),
        "uses": payloads,
    }


def _replicate_branches(branches: DataFrame, salt_counts: np.ndarray) -> DataFrame:
    """Replicate each shard's rows once per salt, so that every task serving the shard has a copy."""
    n_salts = get(
        expr(f"array({', '.join(map(str, salt_counts))})"), col("shard").cast("int")
    )
    return branches.withColumn(
        "share", explode(sequence(lit(0), n_salts.cast("long") - 1))
    )


def _weight_format(width: int) -> PayloadFormat:
    """Return the payload format for weight deltas: row index, update count and delta vector."""
    return PayloadFormat("i4", "f4", ("f2", width))


def _rows(schema: pa.Schema, columns: dict[str, object]) -> pa.RecordBatch:
    """Build a record batch, filling missing columns with nulls."""
    nulls = {
        field.name: pa.nulls(max(map(len, columns.values())), field.type)
        for field in schema
    }
    return pa.record_batch(nulls | columns, schema=schema)
