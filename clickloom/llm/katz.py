"""A word n-gram language model with Good-Turing discounts and Katz backoff (Katz, 1987).

With c the training count, c* its discounted value and h' the context h without its first word:

    P(w | h) = c*(h w) / c(h)        if h w was seen
             = alpha(h) P(w | h')    otherwise
    alpha(h) = (freed(h) / c(h)) / (1 - covered(h) / c(h'))

Over the words w seen after h, freed(h) sums c(h w) - c*(h w) and covered(h) sums c*(h' w). Discounted counts are
fixed-point integers (thousandths), so both sums are exact regardless of summation order, and every context's
probabilities sum to 1. There is no pruning and no vocabulary size limit.

Each order has a counts table, and each order below the highest also has a backoff table with these two sums. The tables
are bucketed by shard to avoid shuffling them: each text block sends its distinct n-grams as lookup requests and
evaluates the recursion from the responses. A block used for both training and scoring shuffles its n-grams only once,
because its lookups are resolved during counting.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
)

from clickloom.llm.arrays import lengths_to_offsets, reduce_runs
from clickloom.llm.batches import BATCH_BYTES_SETTING
from clickloom.llm.ngram_packets import (
    NgramPartitioner,
    ShardTables,
    apply_per_shard,
    find_ngram_positions,
    flat_map_rows,
    look_up,
    encode_varints,
    packet_schema,
    read_ngrams,
    decode_varints,
    values_at,
)
from clickloom.llm.token_blocks import (
    BLOCK_BYTES,
    VOCABULARY_SCHEMA,
    TokenBlock,
    build_vocabulary,
    with_word_ids,
    build_word_blocks,
)
from clickloom.operators.lookup import Lookup
from clickloom.operators.union import union_all
from clickloom.runtime import (
    configured,
    shuffle_cleanup,
    materialize,
    new_scratch_path,
    get_shuffle_partitions,
    temporarily,
)
from clickloom.storage.files import Folder

# Fixed-point scale for discounted counts.
COUNT_SCALE = 1000
TOKENS_PER_SHARD = 500_000
SHARDS_PER_BUCKET = 8
MAX_BUCKETS = 100_000
# A shard that may receive more lookups than this is replicated, and the lookups are split across the replicas.
LOOKUPS_PER_TASK = 3 * TOKENS_PER_SHARD
# Above this many tokens, scoring runs in multiple passes, each freeing its shuffle files before the next starts.
TOKENS_PER_TURN = 2**24
SCORING_PASSES = 3
_VALUE_COLUMNS = ("count", "freed", "covered")
_BACKOFF_SCHEMA = "shard int, freed binary, covered binary"
_ANSWERS_COLUMN = "answers array<struct<asker: long, count: binary>>"
_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, unigram_score double, score double"
)


def good_turing_discounts(frequencies: Sequence[int]) -> list[int]:
    """Return the discounts, in thousandths, for counts 0, 1, ... k, followed by the discount for any larger count.

    `frequencies[r]` is the number of n-grams seen r times, up to k + 1. If the frequencies are too sparse or irregular
    to give a ratio between 0 and 1, the discount falls back to half an occurrence. Counts above k are discounted by one
    thousandth, so that every context reserves probability mass for unseen words.
    """
    k, discounts = len(frequencies) - 2, [0]
    for r in range(1, k + 1):
        ratio = 0.0
        if frequencies[r] and frequencies[1] > (k + 1) * frequencies[k + 1]:
            tail = (k + 1) * frequencies[k + 1] / frequencies[1]
            ratio = ((r + 1) * frequencies[r + 1] / (r * frequencies[r]) - tail) / (
                1 - tail
            )
        discount = round(COUNT_SCALE * r * (1 - ratio))
        discounts.append(
            discount if 0 < discount < COUNT_SCALE * r else COUNT_SCALE // 2
        )
    return [*discounts, 1]


class KatzModel:
    """A fitted model stored in `folder`. Tokens are ASCII-lowercased words, plus one end token per text."""

    def __init__(self, spark: SparkSession, folder: str):
        settings = json.loads(Folder(spark, folder).read_text("model.json"))
        self.folder = folder
        self.train_tokens: int = settings["tokens"]
        self.vocabulary_size: int = settings["words"]
        self.unseen_words: int = settings["unseen_words"]
        self.order = len(settings["discounts"])
        self._settings = settings
        self._tables = ShardTables(spark, folder, settings["buckets"])

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        folder: str | None = None,
        order: int = 3,
        max_discounted: int = 5,
        text: str = "text",
    ) -> KatzModel:
        """Train on all texts and save the model to a new `folder`, by default in the shared scratch space.

        Null texts are treated as empty, long texts are not truncated, and rows are not deduplicated. The discounted
        unigram mass is split across `unseen_words` out-of-vocabulary words, the smallest number for which none is more
        likely than a word seen once. With empty input, there is one such word and it has probability 1.
        """
        with _large_row_config(docs.sparkSession), temporarily(
            _build_blocks(_select_texts(docs, lit(0), text))
        ) as blocks:
            layout = _create_layout(blocks, folder)
            with temporarily(_encode_blocks(blocks, layout)) as encoded:
                return _fit_model(encoded, layout, order, max_discounted)

    @classmethod
    def fit_and_score(
        cls,
        docs: DataFrame,
        learn_from: Column,
        folder: str | None = None,
        order: int = 3,
        max_discounted: int = 5,
        doc_id: str = "doc_id",
        text: str = "text",
    ) -> tuple[KatzModel, DataFrame]:
        """`fit` on the rows for which `learn_from` is true and `score` all rows.

        Each text is tokenized, and its n-grams are shuffled, only once. To allow this, the counts tables store the
        lookup responses for the training texts in an extra column, which later uses of the model don't read.
        """
        is_training = learn_from.eqNullSafe(True)
        splits = (
            _select_texts(docs.filter(condition), col(doc_id), text)
            for condition in (is_training, ~is_training)
        )
        with _large_row_config(docs.sparkSession), ExitStack() as stack:
            with temporarily(_build_blocks(*splits)) as blocks:
                layout = _create_layout(blocks.filter("part = 0"), folder)
                encoded = stack.enter_context(
                    temporarily(_encode_blocks(blocks, layout))
                )
            model = _fit_model(
                encoded.filter("part = 0"),
                layout,
                order,
                max_discounted,
                answering=True,
            )
            # Training texts never back off, because all of their n-grams were seen.
            flagged = encoded.withColumn("backs_off", col("part") > 0)
            return model, model._score(flagged, per_token=False, with_training=True)

    def score(
        self,
        docs: DataFrame,
        doc_id: str = "doc_id",
        text: str = "text",
        per_token: bool = False,
    ) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known` and `score` (the text's log10 probability) for each input row.

        `unigram_score` is a baseline from a unigram model with add-one smoothing. `per_token` adds each token's log10
        probability as `token_scores`. A null or empty text has only its end token. Ids are integers and are only passed
        through, so they may be null or duplicated. Other columns are ignored, and empty input gives an empty result.
        """
        with _large_row_config(docs.sparkSession), temporarily(
            _build_blocks(_select_texts(docs, col(doc_id), text))
        ) as blocks:
            with temporarily(
                _encode_blocks(blocks, self._settings | {"folder": self.folder})
            ) as encoded:
                return self._score(
                    encoded.withColumn("backs_off", lit(True)), per_token
                )

    def _score(
        self, blocks: DataFrame, per_token: bool, with_training: bool = False
    ) -> DataFrame:
        """Score `blocks`. `with_training` means they include the training blocks, whose lookups are precomputed."""
        schema = _SCORE_SCHEMA + (", token_scores array<double>" if per_token else "")
        settings, results = self._settings, []

        def score_group(block: pa.Table, responses: pa.Table) -> pa.Table:
            scores = _score_block(block, responses, settings)
            return scores if per_token else scores.drop_columns("token_scores")

        num_tokens = _count_tokens(blocks)
        orders = range(self.order, 0, -1)
        blocks = blocks.drop("counts").withColumn("turn", col("block") % SCORING_PASSES)
        precomputed = [
            self._training_answers(order) for order in orders if with_training
        ]
        copies = _replication_factor(
            num_tokens - self.train_tokens if with_training else num_tokens, settings
        )
        with ExitStack() as stack:
            lookups = (
                self._look_up(blocks.filter("backs_off"), order, copies)
                for order in orders
            )
            responses = union_all(
                [
                    *precomputed,
                    *(stack.enter_context(temporarily(df, "turn")) for df in lookups),
                ]
            )
            for pass_ids in (
                [[pass_id] for pass_id in range(SCORING_PASSES)]
                if num_tokens > TOKENS_PER_TURN
                else [range(SCORING_PASSES)]
            ):
                pass_blocks, pass_responses = (
                    df.filter(col("turn").isin(*pass_ids)) for df in (blocks, responses)
                )
                cogrouped = pass_blocks.groupBy("block").cogroup(
                    pass_responses.groupBy("asker")
                )
                results.append(materialize(cogrouped.applyInArrow(score_group, schema)))
        return union_all(results)

    def _look_up(self, blocks: DataFrame, order: int, copies: int) -> DataFrame:
        shards = self._settings["shards"]
        value_columns = _VALUE_COLUMNS if order < self.order else _VALUE_COLUMNS[:1]
        table = self._tables.read(f"counts_{order}", _counts_schema(order)).drop(
            "frequencies", "total", "answers"
        )
        if order < self.order:
            table = table.join(
                self._tables.read(f"backoffs_{order}", _BACKOFF_SCHEMA).hint("merge"),
                "shard",
            )
        projected = blocks.select(
            "block", "lengths", "ids", *(["codes"] if order > 1 else [])
        )
        responses = look_up(
            projected,
            lambda block: TokenBlock(block).dispatch(order, shards),
            table,
            order,
            value_columns,
            copies,
        )
        return _tag_answers(responses, order)

    def _training_answers(self, order: int) -> DataFrame:
        table = self._tables.read(
            f"counts_{order}", _counts_schema(order, answering=True)
        )
        return _tag_answers(table.select("shard", inline("answers")), order)


@contextmanager
def _large_row_config(spark: SparkSession) -> Iterator[None]:
    """Limit the Arrow batch size and clean up shuffle files, since block and packet rows are megabytes each."""
    with shuffle_cleanup(spark), configured(
        spark, {BATCH_BYTES_SETTING: str(BLOCK_BYTES)}
    ):
        yield


def _counts_schema(order: int, answering: bool = False) -> str:
    schema = packet_schema(order, "count") + ", frequencies array<long>, total long"
    return f"{schema}, {_ANSWERS_COLUMN}" if answering else schema


def _tag_answers(responses: DataFrame, order: int) -> DataFrame:
    """Add `order` and the block's scoring pass (`turn`) to responses, filling missing value columns with empty bytes."""
    defaults = {
        name: lit(b"") for name in _VALUE_COLUMNS if name not in responses.columns
    }
    return responses.withColumns(
        {"order": lit(order), "turn": col("asker") % SCORING_PASSES, **defaults}
    )


def _select_texts(docs: DataFrame, doc_id: Column, text: str) -> DataFrame:
    return docs.select(doc_id.cast("long").alias("doc_id"), col(text).alias("text"))


def _build_blocks(*splits: DataFrame) -> DataFrame:
    """Build each split's blocks, tagged by `part`. Materialize them before use: `block` ids are nondeterministic."""
    blocks = union_all(
        build_word_blocks(texts).withColumn("part", lit(index))
        for index, texts in enumerate(splits)
    )
    return blocks.withColumn("block", monotonically_increasing_id())


def _count_tokens(blocks: DataFrame) -> int:
    return blocks.agg(F.sum("size")).first()[0] or 0


def _create_layout(blocks: DataFrame, folder: str | None) -> dict:
    """Choose the model's folder, shard count and bucket count, and write its vocabulary."""
    spark = blocks.sparkSession
    num_tokens = _count_tokens(blocks)
    folder = folder or new_scratch_path(spark, "language-model")
    if Folder(spark, folder).list():
        raise FileExistsError(f"{folder} is not empty")
    cores = spark.sparkContext.defaultParallelism
    shards = max(math.ceil(num_tokens / TOKENS_PER_SHARD), cores)
    buckets = min(
        max(shards // SHARDS_PER_BUCKET, cores),
        get_shuffle_partitions(spark),
        MAX_BUCKETS,
    )
    ShardTables(spark, folder, buckets).write(
        "vocabulary", build_vocabulary(blocks, shards)
    )
    return {
        "folder": folder,
        "tokens": num_tokens,
        "shards": shards,
        "buckets": buckets,
    }


def _replication_factor(tokens: int, layout: dict) -> int:
    """Return the replicas per shard needed to serve a corpus, which may be far larger than the training corpus."""
    return tokens // (layout["shards"] * LOOKUPS_PER_TASK) + 1


def _encode_blocks(blocks: DataFrame, layout: dict) -> DataFrame:
    """Encode the blocks with word ids from the model's vocabulary."""
    tables = ShardTables(blocks.sparkSession, layout["folder"], layout["buckets"])
    vocabulary = tables.read("vocabulary", VOCABULARY_SCHEMA)
    copies = _replication_factor(_count_tokens(blocks), layout)
    return with_word_ids(blocks, vocabulary, layout["shards"], copies)


def _fit_model(
    blocks: DataFrame,
    layout: dict,
    order: int,
    max_discounted: int,
    answering: bool = False,
) -> KatzModel:
    """Write the counts and backoff sums, then publish `model.json` last to mark the model as complete."""
    if order < 1 or max_discounted < 1:
        raise ValueError("order and max_discounted must be at least 1")
    spark = blocks.sparkSession
    num_tokens = layout["tokens"]
    shards = layout["shards"]
    tables = ShardTables(spark, layout["folder"], layout["buckets"])
    orders = range(1, order + 1)
    counts = [
        tables.write(
            f"counts_{n}", _count_ngrams(blocks, n, shards, max_discounted, answering)
        ).drop("answers")
        for n in orders
    ]
    frequencies = [_counts_of_counts(table, max_discounted) for table in counts]
    discounts = [
        good_turing_discounts(order_frequencies[:-1])
        for order_frequencies in frequencies
    ]
    for n, lower_order, higher_order in zip(orders, counts, counts[1:]):
        tables.write(
            f"backoffs_{n}",
            _backoff_sums(higher_order, lower_order, n + 1, shards, discounts),
        )
    freed = sum(
        frequency * discount
        for frequency, discount in zip(
            frequencies[0], [*discounts[0], discounts[0][-1]]
        )
    )
    unseen_words = max(1, math.ceil(freed / (COUNT_SCALE - discounts[0][1])))
    model_params = {
        "words": sum(frequencies[0]),
        "unseen_words": unseen_words,
        "unseen_probability": (
            freed / (COUNT_SCALE * num_tokens * unseen_words) if num_tokens else 1.0
        ),
        "discounts": discounts,
    }
    Folder(spark, layout["folder"]).publish_text(
        "model.json", json.dumps(layout | model_params)
    )
    return KatzModel(spark, layout["folder"])


def _apply_discounts(counts: np.ndarray, discounts: Sequence[int]) -> np.ndarray:
    return np.int64(COUNT_SCALE) * counts - np.take(discounts, counts, mode="clip")


def _count_ngrams(
    blocks: DataFrame, order: int, shards: int, max_discounted: int, answering: bool
) -> DataFrame:
    """Count n-grams within each block, then merge the partial counts by shard.

    If `answering` is set, each shard also records, per block, the total counts of the n-grams that block contributed.
    """

    def count_block(block: pa.RecordBatch) -> pa.RecordBatch:
        packets = TokenBlock(block).counted(order, shards)
        return packets.append_column(
            "asker", pa.repeat(block["block"][0], len(packets))
        )

    def merge_counts(packets: pa.Table) -> pa.Table:
        partitioner = NgramPartitioner(read_ngrams(packets, order), shards)
        merged = partitioner.packets(count=decode_varints(packets["count"]))
        counts = decode_varints(merged["count"])
        frequencies = pa.array([np.bincount(np.minimum(counts, max_discounted + 2))])
        merged = merged.append_column("frequencies", frequencies).append_column(
            "total", [counts.sum()]
        )
        if answering:
            totals = encode_varints(
                counts.take(partitioner.places()), packets["size"].to_numpy()
            )
            responses = pa.StructArray.from_arrays(
                [packets["asker"].combine_chunks(), totals], ["asker", "count"]
            )
            merged = merged.append_column(
                "answers", pa.ListArray.from_arrays([0, len(responses)], responses)
            )
        return pa.table(merged)

    projected = blocks.select(
        "block", "lengths", "ids", "counts" if order == 1 else "codes"
    )
    partial_counts = flat_map_rows(
        projected, count_block, packet_schema(order, "count") + ", asker long"
    )
    shuffle_input = partial_counts if answering else partial_counts.drop("asker")
    return shuffle_input.groupBy("shard").applyInArrow(
        merge_counts, _counts_schema(order, answering)
    )


def _counts_of_counts(counts: DataFrame, max_discounted: int) -> list[int]:
    """Return the number of n-grams seen 0, 1, ... `max_discounted` + 1 times, then the number seen more often."""
    totals = dict(
        counts.select(posexplode("frequencies")).groupBy("pos").sum("col").collect()
    )
    return [totals.get(count, 0) for count in range(max_discounted + 3)]


def _backoff_sums(
    higher_order: DataFrame,
    lower_order: DataFrame,
    order: int,
    shards: int,
    discounts: list,
) -> DataFrame:
    """Compute `freed` and `covered` per context by shuffling the higher-order n-grams by suffix, then by context."""

    def partition_by_suffix(packet: pa.RecordBatch) -> pa.RecordBatch:
        first, *suffix = read_ngrams(packet, order)
        return NgramPartitioner([*suffix, first], shards, dealt_by=order - 1).packets(
            count=decode_varints(packet["count"])
        )

    def compute_partial_sums(requests: pa.Table, stored: pa.Table) -> pa.Table:
        *suffix, first = read_ngrams(requests, order)
        suffix_counts = values_at(
            stored["count"],
            find_ngram_positions(suffix, read_ngrams(stored, order - 1)),
        )
        freed = np.take(
            discounts[order - 1], decode_varints(requests["count"]), mode="clip"
        )
        covered = _apply_discounts(suffix_counts, discounts[order - 2])
        return pa.table(
            NgramPartitioner([first, *suffix[:-1]], shards).packets(
                freed=freed, covered=covered
            )
        )

    def merge_sums(partial_sums: pa.Table, stored: pa.Table) -> pa.Table:
        positions = find_ngram_positions(
            read_ngrams(partial_sums, order - 1), read_ngrams(stored, order - 1)
        )
        sizes = stored["size"].to_numpy()
        sums = {name: np.zeros(sizes.sum(), np.int64) for name in _VALUE_COLUMNS[1:]}
        for name, total in sums.items():
            np.add.at(
                total, positions, decode_varints(partial_sums[name]).astype(np.int64)
            )
        return pa.table(
            {"shard": stored["shard"]}
            | {name: encode_varints(total, sizes) for name, total in sums.items()}
        )

    requests = flat_map_rows(
        higher_order, partition_by_suffix, packet_schema(order, "count")
    )
    # A shard's total count is an upper bound on the number of suffix lookups it receives.
    replication = lower_order.select(
        "shard", ceil(col("total") / LOOKUPS_PER_TASK).alias("copies")
    )
    skewed_shards, sides, copies = (
        Lookup(replication.filter(col("copies") > 1)),
        [requests, lower_order],
        None,
    )
    if skewed_shards.row_count:
        sides = [
            skewed_shards.join(side, ["shard"], "left").fillna({"copies": 1})
            for side in sides
        ]
        copies = col("copies")
    partial_sums = apply_per_shard(
        *sides,
        compute_partial_sums,
        packet_schema(order - 1, *_VALUE_COLUMNS[1:]),
        copies,
    )
    return apply_per_shard(partial_sums, lower_order, merge_sums, _BACKOFF_SCHEMA)


def _score_block(row: pa.Table, responses: pa.Table, settings: dict) -> pa.Table:
    """Evaluate the backoff recursion for every token in a block, and sum the scores per text.

    Tokens near the start of a text use a lower order with no backoff weight, because no full-order n-gram ends there.
    """
    block = TokenBlock(row)
    discounts = dict(enumerate(settings["discounts"], 1))
    ngram_indices = {
        order: block.places(order, settings["shards"]) for order in discounts
    }
    responses_by_order = {
        order: responses.filter(pc.equal(responses["order"], order)).sort_by("shard")
        for order in discounts
    }
    counts = {
        order: values_at(responses_by_order[order]["count"], ngram_indices[order])
        for order in discounts
    }
    counts[0] = np.broadcast_to(settings["tokens"], len(counts[1]))

    def compute_probabilities(order: int, tokens: np.ndarray) -> np.ndarray:
        """Return P(w | h) at the positions in `tokens`. Each context is the (n-1)-gram ending one position earlier."""
        ngram_counts = counts[order][tokens]
        context_counts = counts[order - 1][tokens - 1]
        result = (
            _apply_discounts(ngram_counts, discounts[order])
            / COUNT_SCALE
            / np.maximum(context_counts, 1)
        )
        unseen = tokens[ngram_counts == 0]
        result[ngram_counts == 0] = (
            compute_probabilities(order - 1, unseen)
            if order > 1
            else settings["unseen_probability"]
        )
        if order > 1 and row["backs_off"][0].as_py():
            result[ngram_counts == 0] *= compute_backoff_weights(order - 1, unseen - 1)
        return result

    def compute_backoff_weights(order: int, end_positions: np.ndarray) -> np.ndarray:
        """Return alpha(h) for the contexts ending at `end_positions`. Unseen contexts have weight 1."""
        freed, covered = (
            values_at(
                responses_by_order[order][name], ngram_indices[order][end_positions]
            )
            / COUNT_SCALE
            for name in _VALUE_COLUMNS[1:]
        )
        context_counts, lower_context_counts = (
            np.maximum(counts[n][end_positions], 1) for n in (order, order - 1)
        )
        return np.where(
            freed > 0,
            freed / context_counts / (1 - covered / lower_context_counts),
            1.0,
        )

    scores = np.log10(compute_probabilities(len(discounts), np.arange(len(counts[1]))))
    baseline = np.log10(
        (counts[1] + 1.0) / (settings["tokens"] + settings["words"] + 1)
    )
    token_metrics = {
        "n_known": counts[1] > 0,
        "unigram_score": baseline,
        "score": scores,
    }
    return pa.table(
        {
            "doc_id": pc.list_flatten(row["doc_ids"]),
            "n_tokens": block.lengths.astype(np.int64),
            **{
                name: reduce_runs(np.add, values, block.lengths)
                for name, values in token_metrics.items()
            },
            "token_scores": pa.ListArray.from_arrays(
                lengths_to_offsets(block.lengths), scores
            ),
        }
    )
