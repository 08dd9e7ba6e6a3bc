"""Tests for the named queries and the pipeline, using the provided corpus and edge-case rows."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import avg, col

import corpus_pipeline
from clickloom.llm import queries
from clickloom.llm.corpus import read_corpus_table
from clickloom.runtime import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    by_id,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.llm.test_near_duplicates import compute_reference_components
from tests.llm.test_tokenizer import REFERENCE_TOKENIZER
from tests.llm.test_toxicity import insulting
from tests.support import (
    make_arrow_table,
    assert_matches_reference_sql,
    make_df,
    collect_sorted_rows,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Reference rules for the core secret types: (regex, capture group to check, minimum group length).
SECRET_RULES = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}


def write_corpus(data_dir, documents: list, labels: list) -> str:
    pq.write_table(
        make_arrow_table(documents, DOCUMENT_SCHEMA), data_dir / "documents.parquet"
    )
    pq.write_table(
        make_arrow_table(labels, "doc_id long, toxic int"), data_dir / "labels.parquet"
    )
    return str(data_dir)


@pytest.mark.parametrize(
    "query", [queries.texts_without_boilerplate, queries.url_verdicts]
)
def test_query_matches_reference_sql(spark, small_data, query):
    assert_matches_reference_sql(query(spark, small_data), query.__name__, small_data)


def test_language_model_trains_on_six_of_seven_hash_buckets(spark, small_data):
    rows = queries.language_model_scores(spark, small_data).collect()
    train_rows = [row for row in rows if zlib.crc32(str(row.doc_id).encode()) % 7 != 2]
    assert train_rows == [row for row in rows if not row.held_out]
    assert {row.train_tokens for row in rows} == {
        sum(row.n_known for row in train_rows)
    }
    assert (
        sum(row.base_score for row in train_rows)
        < sum(row.score for row in train_rows)
        < 0
    )


def test_quality_rules_keep_good_documents_and_reject_bad_ones(spark, large_data):
    verdicts_df = queries.quality_verdicts(spark, large_data).join(
        read_corpus_table(spark, large_data, "labels"), "doc_id"
    )
    rate_rows = (
        verdicts_df.groupBy("base_failed", "quality")
        .agg(avg(col("kept").cast("int")))
        .collect()
    )
    pass_rates = {(failed, quality): rate for failed, quality, rate in rate_rows}
    assert (
        pass_rates[False, 1] > 0.99
        and pass_rates[False, 0] < 0.1
        and pass_rates[True, 0] == pass_rates[True, 1] == 0
    )


def test_core_secret_findings_match_reference_regexes(spark, small_data):
    docs = by_id(read_corpus_table(spark, small_data))
    for row, doc in zip(
        by_id(queries.secret_findings(spark, small_data)), docs, strict=True
    ):
        matches = sorted(
            (match.start(), f"{secret_type}:{match.start()}:{match.end()}")
            for secret_type, (pattern, group, min_length) in SECRET_RULES.items()
            for match in re.finditer(pattern, doc.text, re.ASCII)
            if len(match[group]) >= min_length
        )
        serialized_spans = ",".join(span for _, span in matches)
        assert row[1:5] == (
            *map(serialized_spans.count, SECRET_RULES),
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )


def test_toxicity_model_is_accurate_and_calibrated_on_held_out_labels(
    spark, large_data
):
    labelled_df = queries.toxicity_scores(spark, large_data).join(
        read_corpus_table(spark, large_data, "labels"), "doc_id"
    )
    rows = labelled_df.filter("held_out").collect()
    # Exclude low-quality documents: they can retain a toxic label without containing the original insults.
    confusion_matrix = Counter(
        (row.toxic, row.predicted) for row in rows if row.quality
    )
    assert confusion_matrix[1, 1] >= 0.95 * (
        confusion_matrix[1, 1] + max(confusion_matrix[1, 0], confusion_matrix[0, 1])
    )
    assert sum(row.score for row in rows) == pytest.approx(
        sum(row.toxic for row in rows), rel=0.1
    )


def test_pipeline_applies_each_stage_and_preserves_extra_columns(spark, tmp_path):
    # The insults are synthetic test data.
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 50_000),
        *(f"{generate_text(seed, 150)}\nthe footer" for seed in range(1, 90)),
    ]
    texts += [texts[20], f"nearly {texts[21]}"]
    num_clean, texts = len(texts), [*texts, *map(insulting, range(100, 140))]
    rows = [
        (doc_id, text, None, (None, "a", "b")[doc_id % 3], None)
        for doc_id, text in enumerate(texts)
    ]
    rows += [rows[30], (None, generate_text(999, 150), None, None, None)]
    data_dir = write_corpus(
        tmp_path,
        rows,
        [(doc_id, int(doc_id >= num_clean)) for doc_id in range(len(texts))],
    )
    extra_columns = ["score", "row", "n_lines", "kept", "size", "decoded"]
    outputs = [
        with_conflicting_columns(make_df(spark, rows, DOCUMENT_SCHEMA), *extra_columns)
    ]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], data_dir)))
        assert set(collect_sorted_rows(outputs[-1], *extra_columns)) == {
            tuple(extra_columns)
        }
    assert all(output.dtypes == outputs[0].dtypes for output in outputs[:-1])

    _, non_toxic, trimmed, deduplicated, mixed, tokenized = map(by_id, outputs)
    assert {row.doc_id for row in non_toxic} == {*range(num_clean), None}
    assert [row.text for row in trimmed] == [
        row.text and row.text.removesuffix("\nthe footer") for row in non_toxic
    ]
    ordered_texts = list(
        {row.doc_id: row.text for row in trimmed if row.doc_id is not None}.values()
    )
    canonical_ids = {
        doc_id
        for doc_id, *_, is_canonical in compute_reference_components(
            ordered_texts, 5, 80
        )
        if is_canonical
    }
    assert {row.doc_id for row in deduplicated} == {*canonical_ids, None} and len(
        canonical_ids
    ) == num_clean - 2
    input_words, sampled_words = (
        sum(len(split_words(row.text)) for row in stage_rows)
        for stage_rows in (set(deduplicated), mixed)
    )
    assert sampled_words == pytest.approx(1.5 * input_words, rel=0.01)
    assert sorted(row.ids for row in tokenized) == sorted(
        REFERENCE_TOKENIZER.encode(row.text) for row in mixed
    )
    assert all(row.round_trip for row in tokenized)


def test_pipeline_returns_no_rows_for_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [])).count() == 0
