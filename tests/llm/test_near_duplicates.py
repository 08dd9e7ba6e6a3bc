"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from clickloom.llm.lsh_forest import (
    LEAF_SIZE,
    MAX_DEPTH,
    MIN_DEPTH,
    leaf_depths,
    candidate_pairs,
)
from clickloom.llm.near_duplicates import (
    drop_near_duplicates,
    near_duplicate_components,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    lower_words_of,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows


def compute_reference_components(
    texts: list[str | None], shingle_size: int, threshold_percent: int
) -> list[tuple]:
    shingle_sets = [
        {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, 1 if words else 0))
        }
        for words in map(lower_words_of, texts)
    ]
    labels = list(range(len(texts)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if (
            a
            and labels[i] != labels[j]
            and 100 * len(a & b) >= threshold_percent * len(a | b)
        ):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, label == doc_id)
        for doc_id, label in enumerate(labels)
    ]


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Replace `num_edits` randomly chosen words with synthetic tokens."""
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def make_word_sequence(first: int, last: int) -> str:
    return " ".join(f"w{i}" for i in range(first, last + 1))


@pytest.mark.parametrize(
    "session, width, percent", [("spark", 3, 85), ("spark_without_broadcast", 5, 80)]
)
def test_components_match_brute_force(session, width, percent, request):
    base_text = generate_text(1, 50)
    long_text = generate_text(2, 30_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "two words",
        # A dense cluster of variants: most match only the base text, and many match nothing.
        *(replace_random_words(base_text, 1 + seed % 3, seed) for seed in range(300)),
        *[base_text.upper(), base_text] * 20,
        *(
            f"{generate_text(3, 40)} {generate_text(seed, seed % 17)}"
            for seed in range(100, 200)
        ),
        *(make_word_sequence(start, start + 99) for start in range(0, 150, 5)),
        # With three-word shingles, these pairs have Jaccard similarities of 17/20 and 16/20.
        *(make_word_sequence(1001, last) for last in (1022, 1019)),
        *(make_word_sequence(2001, last) for last in (2022, 2018)),
        *(
            long_text,
            replace_random_words(long_text, 100, 0),
            f"{long_text[:50_000]} {generate_text(4, 20_000)}",
        ),
    ]
    components_df = near_duplicate_components(
        documents(request.getfixturevalue(session), texts), width, percent / 100
    )
    assert collect_sorted_rows(components_df) == compute_reference_components(
        texts, width, percent
    )


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    text = generate_text(1, 200)
    rows = [
        (None, text, None),
        (7, text, None),
        (7, text, None),
        (9, f"{text} more", "b"),
        (-3, None, "b"),
    ]
    docs = with_conflicting_columns(
        make_df(spark, rows, DOCUMENT_SCHEMA), "node", "size", "kept", "row"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns and collect_sorted_rows(
        deduplicated_df, "doc_id"
    ) == [(None,), (-3,), (7,)]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_components(documents(spark, [])).count() == 0


def test_leaves_are_deeper_in_dense_regions():
    rng = random.Random(0)
    labels = sorted(
        tuple(int(rng.random() < 0.3) for _ in range(MAX_DEPTH)) for _ in range(120)
    )
    prefix_lengths = [
        [next((d for d in range(MAX_DEPTH) if a[d] != b[d]), MAX_DEPTH) for b in labels]
        for a in labels
    ]
    candidate_depths = range(MIN_DEPTH, MAX_DEPTH + 2)
    depths = [
        next(
            d
            for d in candidate_depths
            if sum(length >= d for length in row) <= LEAF_SIZE
        )
        for row in prefix_lengths
    ]
    adjacent_prefix_lengths = np.array(
        [prefix_lengths[i][i + 1] for i in range(len(labels) - 1)]
    )
    assert list(leaf_depths(adjacent_prefix_lengths)) == depths and len(set(depths)) > 3
    pairs = combinations(range(len(labels)), 2)
    expected = [
        (a, b)
        for a, b in pairs
        if prefix_lengths[a][b] >= (MIN_DEPTH if b == a + 1 else depths[a])
    ]
    assert (
        sorted(zip(*candidate_pairs(adjacent_prefix_lengths, np.array(depths))))
        == expected
    )
