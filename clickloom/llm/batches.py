"""Helpers for Arrow text batches within a task: size-bounded chunking and word tokenization."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from clickloom.llm.arrays import concat_ranges, reduce_runs

# Approximate amount of text a task processes at a time. A single longer text is never split.
CHUNK_BYTES = 2 * 2**20
BATCH_BYTES = 11 * 2**20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def chunk_slices(sizes: pa.Array, limit: int = CHUNK_BYTES) -> list[slice]:
    """Split rows of the given sizes into balanced slices, each exceeding `limit` by at most its last row."""
    sizes = sizes.fill_null(0).to_numpy().astype(np.int64) + 1
    if not len(sizes):
        return []
    total_size = int(sizes.sum())
    chunk_ids = (np.cumsum(sizes) - sizes) * -(-total_size // limit) // total_size
    return [
        slice(*bounds)
        for bounds in pairwise(
            [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(sizes)]
        )
    ]


def sanitize_texts(texts: pa.Array) -> pa.Array:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    raw = texts.cast(pa.binary()).fill_null(b"")
    try:
        return raw.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [text.decode(errors="replace") for text in raw.to_pylist()], pa.string()
        )


def iter_text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield the sanitized texts of a batch in chunks of about `limit` bytes."""
    return (
        sanitize_texts(texts[chunk_slice])
        for chunk_slice in chunk_slices(pc.binary_length(texts), limit)
    )


def apply_text_udf(
    text: Column | str,
    chunk_fn: Callable[[pa.Array], Mapping],
    schema: str,
    limit=CHUNK_BYTES,
) -> Column:
    """Return a `schema` struct per text, using `chunk_fn` to map each chunk of texts to one array per field.

    Also sets the session's Arrow batch byte limit to a value suited to long texts, unless it is already configured.
    """
    conf = SparkSession.active().conf
    conf.set(BATCH_BYTES_SETTING, conf.get(BATCH_BYTES_SETTING, str(BATCH_BYTES)))
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for result in map(chunk_fn, iter_text_chunks(batch, limit)):
                arrays = [
                    pa.array(result[field.name]).cast(field.type) for field in fields
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Mark the UDF nondeterministic so the optimizer doesn't inline it into a later filter and evaluate it twice.
    return arrow_udf(process_batches, return_type).asNondeterministic()(text)


@dataclass(frozen=True)
class Words:
    """A dictionary-encoded chunk of texts: the vocabulary, each word's vocabulary index, and word counts per text."""

    vocabulary: pa.Array
    codes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Tokenize the texts on ASCII whitespace."""
        trimmed = pc.ascii_trim_whitespace(texts)
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = word_lists.flatten().dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            word_lists.value_lengths().fill_null(0).to_numpy(),
        )

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word, stable across chunks."""
        word_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return pd.util.hash_array(word_bytes, categorize=False)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset of each `width`-word n-gram within a text, and the n-gram count per text."""
        counts = np.maximum(self.lengths - width + 1, 0)
        return concat_ranges(np.cumsum(self.lengths) - self.lengths, counts), counts

    def total(self, vocabulary_values: pa.Array | np.ndarray) -> np.ndarray:
        """Sum the values of each text's words, given one value per vocabulary entry."""
        return reduce_runs(
            np.add, np.asarray(vocabulary_values)[self.codes], self.lengths
        )

    def of_texts(self, mask: np.ndarray) -> Words:
        """Return a chunk containing only the texts selected by a boolean mask."""
        return Words(
            self.vocabulary,
            self.codes[np.repeat(mask, self.lengths)],
            self.lengths[mask],
        )
