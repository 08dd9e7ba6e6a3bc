"""Named queries that run the corpus operators on a corpus directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    lit,
    sha2,
    size,
    transform,
)

from clickloom.llm import corpus, quality
from clickloom.llm.boilerplate import drop_boilerplate
from clickloom.llm.corpus import read_corpus_table
from clickloom.llm.katz import KatzModel
from clickloom.llm.near_duplicates import near_duplicate_components
from clickloom.llm.secret_ledger import CORE_RULES, SecretLedger
from clickloom.llm.url_filter import apply_url_rules, build_rule_table
from clickloom.runtime import new_scratch_path


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a Katz trigram model trained on six of seven folds.

    `base_score` is the add-one smoothed unigram baseline. Only `held_out` rows are valid for evaluating either model.
    """
    docs_df = read_corpus_table(spark, data_dir)
    is_held_out = corpus.in_fold(2, 7)
    model, scores_df = KatzModel.fit_and_score(docs_df, learn_from=~is_held_out)
    return scores_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return basic metrics for each document and whether it passes all quality rules.

    `base_failed` flags documents that are too short or too repetitive.
    """
    docs_df = read_corpus_table(spark, data_dir).select("doc_id", "text")
    metrics = [
        quality.n_words,
        quality.word_chars,
        quality.n_symbols,
        quality.n_dup_lines,
        quality.n_repeat_words,
    ]
    result_df = quality.Cascade.plan(docs_df, report=metrics).apply(docs_df)
    base_failed = (col("n_words") < 20) | (
        100 * col("n_repeat_words") > 30 * col("n_words")
    )
    return result_df.select(
        "doc_id",
        *(metric.__name__ for metric in metrics),
        base_failed.alias("base_failed"),
        "kept",
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines repeated on more than 2% of a host's pages, using each document's `source` as its host."""
    cleaned_df = drop_boilerplate(
        read_corpus_table(spark, data_dir).select("doc_id", "source", "text"),
        host="source",
    )
    return cleaned_df.select("doc_id", "source", "text", "n_lines", "n_dropped")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans as `kind:start:end`, with counts and a digest of the core rule findings."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    docs_df = read_corpus_table(spark, data_dir).select("doc_id", "text")
    core_kinds = [rule.kind for rule in CORE_RULES]
    findings_df = SecretLedger(spark, new_scratch_path(spark, "secret-ledger")).scan(
        docs_df
    )
    return findings_df.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in core_kinds
        ),
        sha2(format_spans(filter_spans(*core_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates at 85% Jaccard similarity of three-word shingles and flag the document to keep in each."""
    return near_duplicate_components(
        read_corpus_table(spark, data_dir), shingle_words=3, threshold=0.85
    )


def source_mix_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    return corpus.build_training_mix(read_corpus_table(spark, data_dir)).usage()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is toxic. Labels of `held_out` rows are excluded from training."""
    docs_df = read_corpus_table(spark, data_dir).select("doc_id", "text")
    predicted = (col("score") >= corpus.TOXICITY_THRESHOLD).cast("int")
    scored_df = corpus.train_toxicity_model(docs_df, data_dir).score(docs_df)
    return scored_df.select(
        "doc_id",
        corpus.is_toxicity_test_row().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids, the decoded text, and whether the round trip is lossless."""
    tokenized_df = corpus.get_tokenizer().round_trip(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )
    is_lossless = col("decoded") == coalesce("text", lit(""))
    n_tokens = size("ids").cast("long")
    return tokenized_df.select(
        "doc_id",
        "ids",
        n_tokens.alias("n_tokens"),
        "decoded",
        is_lossless.alias("round_trip"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the crawl's host and language path rules. Unmatched pages are allowed."""
    rules = build_rule_table(
        spark, allow=["example.net/en/", "org/fr/"], block=["net/", "example.com/de/"]
    )
    pages_df = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages_df, rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )
