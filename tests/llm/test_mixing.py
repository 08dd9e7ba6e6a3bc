"""Tests for source mixing: per-source targets, block sampling and determinism."""

from __future__ import annotations

import re
from collections import Counter
from statistics import mean, variance

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence

from clickloom.llm.mixing import SourceMix, permute
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    documents,
    uses_python_workers,
    with_conflicting_columns,
    split_words,
)
from tests.support import make_df, collect_sorted_rows

# Each word encodes its document ID and its position in that document.
DOC_SIZES_BY_SOURCE = {
    "B": [10] * 10,
    "a": [5000, 1000],
    "é": [30] * 30,
    None: [50] * 60,
}
ROWS = [
    (doc_id, " \n".join(f"{doc_id}:{position}" for position in range(size)), source)
    for doc_id, (source, size) in enumerate(
        (source, size)
        for source, sizes in DOC_SIZES_BY_SOURCE.items()
        for size in sizes
    )
] + [(900, None, "a"), (901, " ", "a")]


def make_mix(docs) -> SourceMix:
    return SourceMix(
        docs, (3, 1, 2), volume=1.5, max_epochs=2, block_words=16, shard_blocks=50
    )


@pytest.fixture(scope="module")
def mix(spark) -> SourceMix:
    return make_mix(
        with_conflicting_columns(
            make_df(spark, ROWS, DOCUMENT_SCHEMA), "size", "epoch", "words", "document"
        )
    )


def test_excess_from_capped_sources_is_redistributed_by_weight(mix):
    # Of 15,000 words, B, é and null are capped at twice their sizes, which leaves 7,000 for a.
    usage = mix.usage()
    totals = (
        usage.groupBy("source", "source_size", "target").agg(F.sum("taken")).collect()
    )
    assert {row[:3] for row in totals} == {
        ("B", 100, 200),
        ("a", 6000, 7000),
        ("é", 900, 1800),
        (None, 3000, 6000),
    }
    assert all(abs(sampled - target) < 32 for *_, target, sampled in totals)
    assert (
        usage.count() == len(ROWS)
        and usage.filter("taken > 2 * size").isEmpty()
        and not uses_python_workers(usage)
    )


def test_word_counts_match_across_blocks_documents_and_usage(mix):
    blocks = mix.blocks().collect()
    docs = mix.documents().collect()
    word_counts = Counter(word for block in blocks for word in block.tokens)
    assert word_counts == Counter(
        word for row in docs for word in split_words(row.text)
    )
    counts_by_doc = Counter(int(word.split(":")[0]) for word in word_counts.elements())
    assert counts_by_doc == Counter(
        dict(collect_sorted_rows(mix.usage(), "doc_id", "taken"))
    )
    assert len(word_counts) == 10_000 and max(word_counts.values()) == 2
    assert len(
        {(block.source, block.block) for block in blocks if len(block.tokens) != 16}
    ) <= len(DOC_SIZES_BY_SOURCE)
    assert len({(block.shard, block.slot) for block in blocks}) == len(blocks)
    assert ROWS[10][1] in {row.text for row in docs} and {
        row.epoch for row in docs
    } == {"epoch"}


def test_mix_is_deterministic_across_partitionings_and_plans(
    mix, spark_without_broadcast
):
    rerun = make_mix(
        make_df(spark_without_broadcast, ROWS[::-1], DOCUMENT_SCHEMA).repartition(5)
    )
    assert collect_sorted_rows(rerun.usage()) == collect_sorted_rows(mix.usage())


def test_shard_counts_are_multinomial(spark):
    docs = make_df(
        spark,
        [(doc_id, "w " * 40_000, source) for doc_id, source in enumerate("abc")],
        DOCUMENT_SCHEMA,
    )
    counts = (
        SourceMix(docs, {"a": 3, "b": 1}, volume=1 / 3, block_words=1, shard_blocks=100)
        .shard_counts()
        .collect()
    )
    source_a_counts = [
        row["count"] for row in counts if row.number == 0 and row.shard < 380
    ]
    assert mean(source_a_counts) == pytest.approx(75, abs=1) and variance(
        source_a_counts
    ) == pytest.approx(100 * 0.75 * 0.25, rel=0.25)
    assert [
        sum(row["count"] for row in counts if row.number == source_index)
        for source_index in range(3)
    ] == [30_000, 10_000, 0]


def test_permute_returns_a_permutation_for_every_size(spark):
    positions_df = spark.range(1, 70).select(
        "id", explode(sequence(lit(0), col("id") - 1)).alias("place")
    )
    permuted_df = positions_df.withColumn(
        "image", permute(col("place"), col("id"), lit(5))
    )
    assert collect_sorted_rows(permuted_df, "id", "image") == collect_sorted_rows(
        positions_df
    )
    assert permuted_df.filter("image = place").count() < 2 * 69


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    rows = [(1, "a b", "s"), (1, "a b", "s"), (1, "c", "s"), (None, "d e f", "s")]
    usage = SourceMix(make_df(spark, rows, DOCUMENT_SCHEMA), [1]).usage()
    assert collect_sorted_rows(usage, "doc_id", "size", "source_size", "taken") == [
        (None, 3, 6, 3),
        (1, 1, 6, 1),
        (1, 2, 6, 2),
    ]
    assert make_mix(documents(spark, [])).usage().count() == 0
    assert collect_sorted_rows(make_mix(documents(spark, [None])).usage()) == [
        (0, 0, 0, 0.0, 0, "web")
    ]


def get_block_join_types(df) -> set[str]:
    """Execute the DataFrame and return the physical join strategies used on the block join keys."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return set(re.findall(r"(\w+Join)\S* \[number#\d+, block#", plan))


def test_documents_do_not_broadcast_block_rows(mix):
    assert get_block_join_types(mix.documents()) == {"SortMergeJoin"}


def test_usage_and_blocks_do_not_broadcast_block_rows(mix):
    assert (
        get_block_join_types(mix.usage())
        == get_block_join_types(mix.blocks())
        == {"SortMergeJoin"}
    )
