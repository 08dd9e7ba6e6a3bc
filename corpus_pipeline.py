"""Convert raw documents to training tokens: `spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER`.

Each stage takes the Spark session, the previous stage's output and the corpus directory. Its result is checkpointed
as Parquet under `spark.checkpoint.dir` and read back, so losing an executor recomputes at most part of one stage.

See the operators' docstrings for how nulls, empty texts, ties and duplicate rows are handled. Extra columns pass
through each stage unchanged, regardless of their names, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from clickloom.llm import corpus
from clickloom.llm.boilerplate import drop_boilerplate
from clickloom.llm.frames import restore_columns, set_aside
from clickloom.llm.near_duplicates import drop_near_duplicates
from clickloom.runtime import build_session, shuffle_cleanup, materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not, using a classifier trained on the corpus labels."""
    scored = corpus.train_toxicity_model(docs, corpus_dir).score(
        set_aside(docs, text=col("text"))
    )
    return restore_columns(scored.filter(col("score") < corpus.TOXICITY_THRESHOLD))


def drop_repeated_lines(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Remove each source's boilerplate lines from its documents. No documents are dropped."""
    pages = set_aside(
        docs, doc_id=col("doc_id"), source=col("source"), text=col("text")
    )
    return _recompute_char_counts(
        restore_columns(drop_boilerplate(pages, host="source"), text=col("text"))
    )


def keep_one_of_each(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Drop near-duplicates (80% similarity on five-word shingles), keeping the lowest ID in each cluster."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Resample documents for the training mix, including them twice, once, partially or not at all."""
    return _recompute_char_counts(corpus.build_training_mix(docs).documents())


def tokenize(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Replace `text` with token `ids`, `n_tokens` and `round_trip` (whether the IDs decode back to the text)."""
    encoded = corpus.get_tokenizer().round_trip(
        set_aside(docs, text=coalesce("text", lit("")))
    )
    is_lossless = col("decoded") == col("text")
    return restore_columns(
        encoded,
        ids=col("ids"),
        n_tokens=size("ids").cast("long"),
        round_trip=is_lossless,
    ).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", keep_one_of_each),
    ("source_mixing", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Run all stages on the documents in `corpus_dir`."""
    docs = corpus.read_corpus_table(spark, corpus_dir)
    with shuffle_cleanup(spark):
        for _, stage in STAGES:
            docs = materialize(stage(spark, docs, corpus_dir))
    return docs


def _recompute_char_counts(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a corpus folder into training tokens."
    )
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the result")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus).write.parquet(arguments.output)
