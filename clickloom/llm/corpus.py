"""Corpus directory access and document preparation settings.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, toxic) for a subset of
the documents, and `pages` (page_id, url), each stored as `<table>.parquet`.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from clickloom.llm.mixing import SourceMix
from clickloom.llm.tokenizer import PieceTokenizer, load_tokenizer
from clickloom.llm.toxicity import ToxicityModel

TOKENIZER_FILE = "piece_bpe_32k.model"
TOXICITY_THRESHOLD = 0.5


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a row is in `fold`. Folds use the CRC-32 of the `doc_id` string, so any tool can reproduce them."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def is_toxicity_test_row() -> Column:
    """Return whether a document is in the 20% holdout set used to evaluate the toxicity classifier."""
    return in_fold(0, 5)


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on `docs` with the corpus labels, excluding the holdout set."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return ToxicityModel.fit(docs, labels.filter(~is_toxicity_test_row()))


def build_training_mix(docs: DataFrame) -> SourceMix:
    """Build a mix 1.5 times the corpus size, with source weights cycling through 3, 1, 2 and at most two epochs."""
    return SourceMix(docs, weights=(3, 1, 2), volume=1.5, max_epochs=2)


def get_tokenizer(tokenizer_dir: str | None = None) -> PieceTokenizer:
    """Load the tokenizer from a directory on the submitting machine, defaulting to `$TOKENIZER_DIR`."""
    return load_tokenizer(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE).read_bytes()
    )
