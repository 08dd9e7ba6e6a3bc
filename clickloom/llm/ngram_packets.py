"""Compact packet encoding for shuffling and storing n-grams of word ids.

A corpus has nearly as many distinct trigrams as words, so one Spark row per trigram would be ten times the size of the
text. A packet is a single row holding all of a task's n-grams for one `shard`. It stores the n-gram count as `size`,
plus one binary column of base-128 varints per word position and per value. N-grams within a packet are sorted, so the
first word is delta-encoded.
"""

from __future__ import annotations

import gc
import hashlib
from collections.abc import Callable, Iterator, Sequence
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import explode, lit, pmod, sequence, xxhash64

from clickloom.llm.arrays import (
    hash_rows,
    narrow,
    lengths_to_offsets,
    is_run_start,
    reduce_runs,
    argsort_rows,
)
from clickloom.storage.files import Folder

Ngrams = Sequence[np.ndarray]
Packets = pa.Table | pa.RecordBatch

_MAX_DIGITS = 9
# Approximately 2 ** 32 divided by the golden ratio, which mixes bits well in multiplicative hashing.
_MULTIPLIER = 0x9E3779B1
_is_settled = False


def packet_schema(order: int, *value_cols: str) -> str:
    """Return the DDL schema for packets with `order` word columns and the given value columns."""
    return ", ".join(
        [
            "shard int",
            "size int",
            *(f"{name} binary" for name in [*_word_columns(order), *value_cols]),
        ]
    )


def encode_varints(values: np.ndarray, sizes: np.ndarray | None = None) -> pa.Array:
    """Encode each run of non-negative integers as one binary value: seven bits per byte, plus a continuation bit."""
    values, sizes = narrow(values), np.array([len(values)] if sizes is None else sizes)
    max_bytes = max(1, -(-int(values.max(initial=0)).bit_length() // 7))
    encoded = np.empty((len(values), max_bytes), np.uint8)
    is_used = np.empty((len(values), max_bytes), bool)
    has_more = np.ones(len(values), bool)
    lengths = np.zeros(len(values), np.uint8)
    for byte_idx in range(max_bytes):
        is_used[:, byte_idx] = has_more
        lengths += has_more.view(np.uint8)
        has_more = values > 127
        encoded[:, byte_idx] = values.astype(np.uint8) | has_more.view(np.uint8) * 128
        values >>= 7
    offsets = lengths_to_offsets(reduce_runs(np.add, lengths, sizes)).astype(np.int32)
    data = encoded.ravel().compress(is_used.ravel())
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def decode_varints(encoded: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode the output of `encode_varints` into one flat array, using int32 if the values are small."""
    padded = np.frombuffer(
        b"".join([bytes(_MAX_DIGITS), *encoded.to_pylist()]), np.uint8
    )
    ends = np.flatnonzero(padded[_MAX_DIGITS:] < 128)
    values = padded[_MAX_DIGITS:].take(ends).astype(np.int32)
    has_more = np.ones(len(ends), np.uint8)
    for lookback in range(1, _MAX_DIGITS):
        digits = padded[_MAX_DIGITS - lookback :].take(ends)
        has_more &= digits >> 7
        if not has_more.any():
            break
        values = values.astype(np.int32 if lookback < 4 else np.int64, copy=False)
        values <<= 7 * has_more
        values |= (digits & 127) * has_more
    return values


def read_ngrams(packets: Packets, order: int) -> Ngrams:
    """Decode the n-grams in the packets into one array per word position."""
    deltas, *other_words = (
        decode_varints(packets[name]) for name in _word_columns(order)
    )
    starts = lengths_to_offsets(packets["size"].to_numpy())[:-1]
    deltas = deltas.astype(np.int64)
    deltas[starts[1:]] -= np.add.reduceat(deltas, starts)[:-1]
    return [np.cumsum(deltas, out=deltas), *other_words]


def find_ngram_positions(query_ngrams: Ngrams, stored_ngrams: Ngrams) -> np.ndarray:
    """Return the index of each query n-gram among a shard's distinct n-grams, or -1 if missing. Matches by hash."""
    for seed in count():
        index = pd.Index(hash_rows(stored_ngrams, seed))
        if index.is_unique:
            return index.get_indexer(hash_rows(query_ngrams, seed))


def values_at(encoded: pa.ChunkedArray, indices: np.ndarray) -> np.ndarray:
    """Return the decoded values at the given indices, with 0 for index -1."""
    return np.append(decode_varints(encoded), np.int32(0)).take(indices)


class NgramPartitioner:
    """Deduplicates n-grams and hash-partitions them into `shards`, keyed on all words or the first `dealt_by` words.

    This spreads a frequent word or context across all shards. Packets are deterministic, so values returned in packet
    order need no join keys: `places` maps each input n-gram to the index of its value.
    """

    def __init__(self, ngrams: Ngrams, shards: int, dealt_by: int | None = None):
        _tune_worker()
        hashes = np.zeros(len(ngrams[0]), np.uint32)
        for column in (*ngrams[:dealt_by], np.uint32(1)):
            hashes += column.astype(np.uint32)
            hashes *= _MULTIPLIER
            hashes ^= hashes >> 16
        shard_ids, *columns = map(narrow, [hashes - hashes // shards * shards, *ngrams])
        self._order = argsort_rows([shard_ids, *columns])
        self._targets, self._ngrams = shard_ids.take(self._order), [
            column.take(self._order) for column in columns
        ]
        self._opens = np.logical_or.reduce(
            [is_run_start(column) for column in self._ngrams]
        )

    def places(self) -> np.ndarray:
        """Return the index of each input n-gram in packet order."""
        indices = np.empty(len(self._order), np.int32)
        indices[self._order] = np.cumsum(self._opens, dtype=np.int32) - 1
        return indices

    def packets(self, **values: np.ndarray | int) -> pa.RecordBatch:
        """Build one packet per shard. Values are given per input n-gram and summed over duplicates."""
        run_starts = np.flatnonzero(self._opens)
        shard_ids, first_words, *other_words = (
            column.take(run_starts) for column in (self._targets, *self._ngrams)
        )
        shard_starts = np.flatnonzero(is_run_start(shard_ids))
        sizes = np.diff(shard_starts, append=len(shard_ids))
        deltas = first_words - np.roll(first_words, 1)
        deltas[shard_starts] = first_words[shard_starts]
        columns = dict(zip(_word_columns(1 + len(other_words)), [deltas, *other_words]))
        bounds = np.append(run_starts, len(self._order))
        for name, value in values.items():
            prefix_sums = (
                bounds * value
                if np.isscalar(value)
                else lengths_to_offsets(narrow(value).take(self._order)).take(bounds)
            )
            columns[name] = np.diff(prefix_sums)
        header = {
            "shard": shard_ids[shard_starts].astype(np.int32),
            "size": sizes.astype(np.int32),
        }
        return pa.record_batch(
            header
            | {name: encode_varints(column, sizes) for name, column in columns.items()}
        )


def flat_map_rows(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply `func` to each block or packet as a single-row batch and concatenate the results."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            func(batch.slice(row_idx, 1))
            for batch in batches
            for row_idx in range(len(batch))
        )

    return df.mapInArrow(map_batches, schema)


def apply_per_shard(
    packets_df: DataFrame,
    table: DataFrame,
    func: Callable,
    schema: str,
    copies: Column | None = None,
) -> DataFrame:
    """Cogroup each shard's incoming packets with its stored packet and apply `func`.

    If packets are independent and may be too many for one task, salt them across `copies` replicas of the shard.
    """
    keys = ["shard"]
    if copies is not None:
        keys.append("copy")
        packets_df = packets_df.withColumn(
            "copy", pmod(xxhash64(*packets_df.columns), copies)
        )
        table = table.withColumn(
            "copy", explode(sequence(lit(0).cast("long"), copies - 1))
        )
    return (
        packets_df.groupBy(keys).cogroup(table.groupBy(keys)).applyInArrow(func, schema)
    )


def look_up(
    blocks: DataFrame,
    make_partitioner: Callable,
    table: DataFrame,
    order: int,
    value_cols: Sequence[str],
    copies: int,
) -> DataFrame:
    """Look up `value_cols` for each block's n-grams, defaulting to 0. Return one row per block (`asker`) and `shard`."""

    def build_requests(block: pa.RecordBatch) -> pa.RecordBatch:
        packets = make_partitioner(block).packets()
        return packets.append_column(
            "asker", pa.repeat(block["block"][0], len(packets))
        )

    def resolve_requests(requests: pa.Table, stored: pa.Table) -> pa.Table:
        indices = find_ngram_positions(
            read_ngrams(requests, order), read_ngrams(stored, order)
        )
        sizes = requests["size"].to_numpy()
        responses = requests.select(["asker", "shard"])
        for name in value_cols:
            responses = responses.append_column(
                name, encode_varints(values_at(stored[name], indices), sizes)
            )
        return responses

    schema = ", ".join(
        ["asker long", "shard int", *(f"{name} binary" for name in value_cols)]
    )
    requests_df = flat_map_rows(
        blocks, build_requests, packet_schema(order) + ", asker long"
    )
    return apply_per_shard(
        requests_df,
        table,
        resolve_requests,
        schema,
        lit(copies) if copies > 1 else None,
    )


class ShardTables:
    """Tables in `folder` with one packet per shard, bucketed by shard so that Spark does not have to shuffle them."""

    def __init__(self, spark: SparkSession, folder: str, buckets: int):
        self.buckets = buckets
        self._spark = spark
        self._folder = Folder(spark, folder)
        self._prefix = f"ngrams_{hashlib.sha256(self._folder.uri_of('').encode()).hexdigest()[:16]}"

    def write(self, name: str, packets_df: DataFrame) -> DataFrame:
        """Save packets as a bucketed table and return it. Each task writes its own shards."""
        writer = (
            packets_df.write.format("parquet")
            .option("compression", "zstd")
            .bucketBy(self.buckets, "shard")
        )
        writer.option("path", self._folder.uri_of(name)).saveAsTable(
            f"{self._prefix}_{name}"
        )
        return self._spark.table(f"{self._prefix}_{name}")

    def read(self, name: str, schema: str) -> DataFrame:
        """Read a table written by this or an earlier session, registering it in the catalog if needed."""
        table_name = f"{self._prefix}_{name}"
        bucket_clause = f"CLUSTERED BY (shard) INTO {self.buckets} BUCKETS"
        ddl = f"CREATE TABLE IF NOT EXISTS {table_name} ({schema}) USING parquet {bucket_clause} LOCATION {{path}}"
        self._spark.sql(ddl, path=self._folder.uri_of(name))
        return self._spark.table(table_name)


def _tune_worker() -> None:
    """Reduce GC and allocation overhead for a worker's many short tasks. No-op outside Spark workers."""
    global _is_settled
    if _is_settled or TaskContext.get() is None:
        return
    # Counting frozen objects traverses all of them, so only do it once per task.
    _is_settled = True
    if not gc.get_freeze_count():
        # Spark runs garbage collection after every task, which would otherwise traverse all imported modules.
        gc.freeze()
        # After freeing a block this large, the C allocator reuses the pages of smaller allocations.
        np.empty(31 * 2**20, np.uint8)


def _word_columns(order: int) -> list[str]:
    return [f"word{i + 1}" for i in range(order)]
