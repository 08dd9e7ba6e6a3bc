"""Encode documents as blocks of token ids, from which a language model extracts n-grams.

A block is one row covering a few megabytes of text. It is dictionary-encoded: each distinct word is stored once as a
63-bit hash, and tokens are indices into that list. Only distinct words are counted and looked up in the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, posexplode

from clickloom.llm.arrays import lengths_to_offsets, concat_ranges
from clickloom.llm.batches import Words, chunk_slices, sanitize_texts
from clickloom.llm.frames import with_offsets
from clickloom.llm.ngram_packets import (
    NgramPartitioner,
    Packets,
    apply_per_shard,
    flat_map_rows,
    look_up,
    encode_varints,
    packet_schema,
    read_ngrams,
    decode_varints,
)
from clickloom.runtime import materialize

BLOCK_BYTES = 4 * 2**20
VOCABULARY_SCHEMA = packet_schema(1, "id")
# Hash of the boundary token, which ends every text and also serves as the context before its first word.
_BOUNDARY_TOKEN = 0
_BLOCK_SCHEMA = (
    "doc_ids array<long>, lengths array<int>, codes binary, counts binary, size long"
)


def build_word_blocks(texts: DataFrame) -> DataFrame:
    """Tokenize rows of `doc_id` and `text` into blocks of lowercased words."""

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Allow some headroom: Spark closes a batch only after it has reached the block size.
            for chunk in chunk_slices(
                pc.binary_length(batch["text"]), BLOCK_BYTES * 5 // 4
            ):
                words = Words.of(pc.ascii_lower(sanitize_texts(batch["text"][chunk])))
                codes = np.insert(words.codes + 1, np.cumsum(words.lengths), 0)
                hashes = np.append(
                    _BOUNDARY_TOKEN, (words.vocabulary_hashes() >> 1).view(np.int64)
                )
                doc_columns = (batch["doc_id"][chunk], words.lengths + 1)
                lists = (
                    pa.ListArray.from_arrays([0, len(values)], values)
                    for values in doc_columns
                )
                columns = [
                    *lists,
                    encode_varints(codes),
                    encode_varints(np.bincount(codes)),
                    [len(codes)],
                    encode_varints(hashes),
                ]
                yield pa.record_batch(
                    columns, ["doc_ids", "lengths", "codes", "counts", "size", "hashes"]
                )
        # Release Arrow's pooled memory, since the worker's next tasks allocate through NumPy.
        pa.default_memory_pool().release_unused()

    return texts.select("doc_id", "text").mapInArrow(
        tokenize_batches, f"{_BLOCK_SCHEMA}, hashes binary"
    )


def build_vocabulary(blocks: DataFrame, num_shards: int) -> DataFrame:
    """Return packets of word hashes, each with a 1-based `id`. Frequent words get small ids for shorter varints."""

    def partition_counts(block: pa.RecordBatch) -> pa.RecordBatch:
        return NgramPartitioner([decode_varints(block["hashes"])], num_shards).packets(
            count=decode_varints(block["counts"])
        )

    def frequency_buckets(packet: Packets) -> np.ndarray:
        return np.frexp(decode_varints(packet["count"]))[1].astype(np.uint8)

    def merge_counts(packets: pa.Table) -> pa.Table:
        merged = NgramPartitioner(read_ngrams(packets, 1), num_shards).packets(
            count=decode_varints(packets["count"])
        )
        return pa.table(
            merged.append_column(
                "by_magnitude", pa.array([np.bincount(frequency_buckets(merged))])
            )
        )

    def assign_ids(ranges: pa.Table, packet: pa.Table) -> pa.Table:
        ranges = ranges.sort_by([("rarity", "descending")])
        order = np.argsort(frequency_buckets(packet), kind="stable")
        ids = np.empty_like(order)
        ids[order] = concat_ranges(
            ranges["offset"].to_numpy() + 1, ranges["words"].to_numpy()
        )
        return packet.select(["shard", "size", "word1"]).append_column(
            "id", encode_varints(ids)
        )

    schema = packet_schema(1, "count")
    partial_counts = flat_map_rows(
        blocks.select("hashes", "counts"), partition_counts, schema
    )
    word_counts = materialize(
        partial_counts.groupBy("shard").applyInArrow(
            merge_counts, f"{schema}, by_magnitude array<long>"
        )
    )
    buckets = word_counts.select(
        col("shard").alias("shard"),
        posexplode("by_magnitude").alias("magnitude", "words"),
    )
    id_ranges = with_offsets(
        buckets.withColumn("rarity", -col("magnitude")),
        [],
        ["rarity"],
        "shard",
        col("words"),
    )
    return apply_per_shard(id_ranges, word_counts, assign_ids, VOCABULARY_SCHEMA)


def with_word_ids(
    blocks: DataFrame, vocabulary: DataFrame, num_shards: int, num_replicas: int
) -> DataFrame:
    """Replace `hashes` with vocabulary `ids` in stored blocks, which need a `block` number. Unknown words get 0."""

    def build_partitioner(block: Packets) -> NgramPartitioner:
        return NgramPartitioner([decode_varints(block["hashes"])], num_shards)

    def replace_hashes(block: pa.Table, results: pa.Table) -> pa.Table:
        ids = decode_varints(results.sort_by("shard")["id"]).take(
            build_partitioner(block).places()
        )
        return block.drop_columns("hashes").append_column("ids", encode_varints(ids))

    results = look_up(
        blocks.select("block", "hashes"),
        build_partitioner,
        vocabulary,
        1,
        ["id"],
        num_replicas,
    )
    schema = blocks.drop("hashes").withColumn("ids", lit(None).cast("binary")).schema
    return (
        blocks.groupBy("block")
        .cogroup(results.groupBy("asker"))
        .applyInArrow(replace_hashes, schema)
    )


class TokenBlock:
    """A task-local view of a block with ids. N-grams extend back no further than the boundary before their text."""

    def __init__(self, row: Packets):
        self.lengths = pc.list_flatten(row["lengths"]).to_numpy()
        self._row = row
        self._ids = decode_varints(row["ids"])

    def dispatch(self, order: int, num_shards: int) -> NgramPartitioner:
        """Return a partitioner over the block's n-grams. For unigrams, only distinct words are included."""
        if order == 1:
            return NgramPartitioner([self._ids], num_shards)
        tokens = self._ids.take(decode_varints(self._row["codes"]))
        is_complete = self._complete(order)
        return NgramPartitioner(
            [np.roll(tokens, lag)[is_complete] for lag in reversed(range(order))],
            num_shards,
        )

    def counted(self, order: int, num_shards: int) -> pa.RecordBatch:
        """Return packets of the block's n-grams with their `count`."""
        return self.dispatch(order, num_shards).packets(
            count=decode_varints(self._row["counts"]) if order == 1 else 1
        )

    def places(self, order: int, num_shards: int) -> np.ndarray:
        """Return the position in the block's packets of the n-gram ending at each token, or -1 if there is none."""
        positions = self.dispatch(order, num_shards).places()
        if order == 1:
            return positions.take(decode_varints(self._row["codes"]))
        token_positions = np.full(self.lengths.sum(), -1, np.int32)
        token_positions[self._complete(order)] = positions
        return token_positions

    def _complete(self, order: int) -> np.ndarray:
        is_complete = np.ones(self.lengths.sum(), bool)
        is_complete[
            concat_ranges(
                lengths_to_offsets(self.lengths)[:-1],
                np.minimum(self.lengths, order - 2),
            )
        ] = False
        return is_complete
