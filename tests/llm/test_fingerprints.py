"""Tests that compare bottom-k sketch estimates with exact results from the shingle sets."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit

from clickloom.llm.fingerprints import BottomK, sketch_to_hex
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    generate_text,
    uses_python_workers,
    with_conflicting_columns,
    split_words,
)
from tests.support import make_df

SKETCHES = BottomK(k=256)


def shingles(text: str | None) -> set[tuple]:
    words = split_words((text or "").lower())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1 if words else 0))
    }


def estimate_similarity(spark, pairs: list[tuple]) -> list[tuple]:
    left, right = col("one"), col("other")
    sketched = make_df(spark, pairs, "one string, other string").withColumns(
        {"one": SKETCHES.sketch(left), "other": SKETCHES.sketch(right)}
    )
    estimates = [
        SKETCHES.distinct_count(left),
        SKETCHES.resemblance(left, right),
        SKETCHES.containment(left, right),
    ]
    return [tuple(row) for row in sketched.select(*estimates).collect()]


def compute_exact_similarity(left: str | None, right: str | None) -> tuple:
    left, right = shingles(left), shingles(right)
    overlap = len(left & right)
    return (
        len(left),
        overlap / len(left | right) if left | right else 1,
        overlap / len(left) if left else 1,
    )


def test_estimates_are_exact_for_small_shingle_sets(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "two words",
        generate_text(1, 100),
        generate_text(1, 200),
        generate_text(1, 200).upper(),
        "a b " * 5000,
    ]
    pairs = [(left, right) for left in texts for right in texts]
    assert estimate_similarity(spark, pairs) == [
        pytest.approx(compute_exact_similarity(*pair)) for pair in pairs
    ]


def test_estimates_are_within_error_bound_for_long_texts(spark):
    shared_text = generate_text(1, 60_000)
    pairs = [
        (
            f"{shared_text} {generate_text(2, suffix_length)}",
            f"{generate_text(3, 30_000)} {shared_text}",
        )
        for suffix_length in (0, 20_000, 150_000)
    ]
    for (count, *similarities), (exact_count, *exact_similarities) in zip(
        estimate_similarity(spark, pairs),
        (compute_exact_similarity(*pair) for pair in pairs),
    ):
        assert count == pytest.approx(exact_count, rel=3 / 16)
        assert similarities == pytest.approx(exact_similarities, abs=0.1)


def test_merged_sketches_of_overlapping_chunks_match_full_text_sketch(spark):
    words = generate_text(4, 3000).split()
    chunks = [" ".join(words[start : start + 1004]) for start in (0, 1000, 2000)]
    rows = [
        *((None, chunk) for chunk in chunks),
        (None, chunks[0]),
        ("whole", " ".join(words)),
        ("blank", None),
    ]
    sketched = SKETCHES.fingerprint(make_df(spark, rows, "hash string, text string"))
    merged = dict(SKETCHES.merge_groups(sketched, ["hash"]).collect())
    merge_expr = SKETCHES.merge(
        *(SKETCHES.sketch(lit(chunk)) for chunk in chunks), lit(None)
    )
    assert (
        merged[None] == merged["whole"] == spark.range(1).select(merge_expr).first()[0]
    )
    assert (len(merged["whole"]), merged["blank"]) == (256, [])


def test_handles_duplicate_texts_conflicting_columns_and_empty_input(spark):
    sketched = SKETCHES.fingerprint(
        with_conflicting_columns(
            documents(spark, ["a b", "a b", "b a", None]), "sketch"
        )
    )
    original, duplicate, reordered, empty = (
        row.code
        for row in by_id(sketched.withColumn("code", sketch_to_hex(col("sketch"))))
    )
    assert (
        original == duplicate != reordered
        and (len(original), empty) == (16, "")
        and not uses_python_workers(sketched)
    )
    assert SKETCHES.fingerprint(documents(spark, [])).count() == 0
