"""Tests for the Katz backoff model against a textbook recursive implementation, and for n-gram packet encoding."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size

from clickloom.llm import katz
from clickloom.llm.katz import COUNT_SCALE, KatzModel, good_turing_discounts
from clickloom.llm.ngram_packets import (
    NgramPartitioner,
    find_ngram_positions,
    encode_varints,
    read_ngrams,
    decode_varints,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    lower_words_of,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows

TRAINING_TEXTS = [
    *EDGE_CASE_TEXTS,
    *(generate_text(seed, 150, 400) for seed in range(30)),
    *["always the same"] * 9,
]


def build_reference_katz(texts: list[str | None], order: int, unseen_words: int):
    """Build a reference scorer for per-token log10 probabilities, computing backoff weights from their definition."""
    counts_by_context = defaultdict(Counter)
    for text in texts:
        tokens = ["<start>", *lower_words_of(text), "<end>"]
        for end in range(1, len(tokens)):
            for start in range(max(0, end - order + 1), end + 1):
                counts_by_context[tuple(tokens[start:end])][tokens[end]] += 1
    discounts = []
    for context_length in range(order):
        count_of_counts = Counter(
            n
            for context, counts in counts_by_context.items()
            if len(context) == context_length
            for n in counts.values()
        )
        discounts.append(
            good_turing_discounts([count_of_counts[count] for count in range(7)])
        )

    @cache
    def backoff_weight(context: tuple) -> float:
        leftover_mass = 1 - sum(
            probability(word, context) for word in counts_by_context[context]
        )
        return leftover_mass / (
            1
            - sum(probability(word, context[1:]) for word in counts_by_context[context])
            if context
            else unseen_words
        )

    def probability(word: str, context: tuple) -> float:
        if count := counts_by_context[context][word]:
            return (
                count - discounts[len(context)][min(count, 6)] / COUNT_SCALE
            ) / counts_by_context[context].total()
        return backoff_weight(context) * (
            probability(word, context[1:]) if context else 1
        )

    def score_tokens(text: str | None) -> list[float]:
        tokens = ["<start>", *lower_words_of(text), "<end>"]
        contexts = (
            tuple(tokens[max(0, end - order + 1) : end])
            for end in range(1, len(tokens))
        )
        return [
            math.log10(probability(word, context))
            for word, context in zip(tokens[1:], contexts)
        ]

    return score_tokens


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory) -> KatzModel:
    docs = with_conflicting_columns(
        documents(spark, TRAINING_TEXTS), "block", "words", "count", "shard"
    )
    return KatzModel.fit(docs, str(tmp_path_factory.mktemp("katz") / "a model"))


def test_good_turing_discounts_match_formula():
    # With n = 100, 30, 10, the cutoff term is 3 * 10 / 100, so d1 = (0.6 - 0.3) / 0.7 and d2 = (0.5 - 0.3) / 0.7.
    assert good_turing_discounts([0, 100, 30, 10]) == [
        0,
        round(COUNT_SCALE * 4 / 7),
        round(COUNT_SCALE * 2 * 5 / 7),
        1,
    ]
    assert good_turing_discounts([0, 0, 0, 0]) == [
        0,
        COUNT_SCALE // 2,
        COUNT_SCALE // 2,
        1,
    ]


def test_reloaded_model_token_scores_match_reference(spark, model, monkeypatch):
    monkeypatch.setattr(katz, "TOKENS_PER_TURN", 20_000)
    texts = [
        *TRAINING_TEXTS,
        generate_text(99, 30_000, 900),
        "always the other",
        "never seen words",
        "the same always",
    ]
    reference_scorer = build_reference_katz(TRAINING_TEXTS, 3, model.unseen_words)
    word_counts = Counter(
        word for text in TRAINING_TEXTS for word in lower_words_of(text)
    )
    scored = KatzModel(spark, model.folder).score(
        with_conflicting_columns(documents(spark, texts), "score"), per_token=True
    )
    total_tokens = word_counts.total() + len(TRAINING_TEXTS)
    assert (model.train_tokens, model.vocabulary_size) == (
        total_tokens,
        len(word_counts) + 1,
    )
    for row, text in zip(by_id(scored), texts, strict=True):
        counts = [
            *(word_counts[word] for word in lower_words_of(text)),
            len(TRAINING_TEXTS),
        ]
        assert np.allclose(row.token_scores, reference_scorer(text), rtol=1e-7)
        assert row.score == pytest.approx(sum(row.token_scores))
        assert (row.n_tokens, row.n_known) == (
            len(counts),
            sum(count > 0 for count in counts),
        )
        assert row.unigram_score == pytest.approx(
            sum(
                math.log10((n + 1) / (total_tokens + len(word_counts) + 2))
                for n in counts
            )
        )


def test_replicating_hot_shards_preserves_scores(spark, monkeypatch):
    monkeypatch.setattr(katz, "LOOKUPS_PER_TASK", 200)
    texts = [*TRAINING_TEXTS, generate_text(98, 500, 900)]
    model, scored = KatzModel.fit_and_score(
        documents(spark, texts), col("doc_id") < len(TRAINING_TEXTS), order=4
    )
    reference_scorer = build_reference_katz(TRAINING_TEXTS, 4, model.unseen_words)
    assert [row.score for row in by_id(scored)] == pytest.approx(
        [sum(reference_scorer(text)) for text in texts]
    )


def test_fit_and_score_skips_ngram_lookups_for_training_texts(spark, monkeypatch):
    texts_per_lookup = []
    original_look_up = katz.look_up

    def look_up_spy(blocks, *args):
        texts_per_lookup.append(blocks.agg(F.sum(size("lengths"))).first()[0])
        return original_look_up(blocks, *args)

    monkeypatch.setattr(katz, "look_up", look_up_spy)
    monkeypatch.setattr(katz, "TOKENS_PER_TURN", 1_000)
    edge_case_docs = make_df(
        spark,
        [(1, "ke", None), (1, "ke", None), (None, "ke", None), (None, None, None)],
        DOCUMENT_SCHEMA,
    )
    docs = documents(spark, [*TRAINING_TEXTS, "always the other"]).unionByName(
        edge_case_docs
    )
    model, scored = KatzModel.fit_and_score(docs, col("doc_id") < len(TRAINING_TEXTS))
    assert texts_per_lookup == [3, 3, 3]
    assert collect_sorted_rows(scored) == collect_sorted_rows(
        KatzModel(spark, model.folder).score(docs)
    )


@pytest.mark.parametrize("learns", [True, False])
def test_training_filter_can_match_all_or_no_texts(spark, learns):
    texts = ["to be or not to be", "", None]
    model, scored = KatzModel.fit_and_score(
        documents(spark, texts), lit(learns), order=2
    )
    expected = [
        sum(build_reference_katz(texts, 2, model.unseen_words)(text)) if learns else 0
        for text in texts
    ]
    assert [row.score for row in by_id(scored)] == pytest.approx(expected)


def test_conditional_probabilities_sum_to_one(spark, model):
    vocabulary = [
        "unheard-of",
        "",
        *{word for text in TRAINING_TEXTS for word in lower_words_of(text)},
    ]
    contexts = [
        "",
        "ke",
        "ke ke",
        "always the",
        "the same",
        "unheard-of ke",
        "ke unheard-of",
        "same always",
    ]
    texts = [f"{context} {word}" for context in contexts for word in vocabulary]
    rows = iter(by_id(model.score(documents(spark, texts), per_token=True)))
    for context in contexts:
        oov_prob, *vocab_probs = (
            10 ** next(rows).token_scores[len(context.split())] for _ in vocabulary
        )
        assert model.unseen_words * oov_prob + sum(vocab_probs) == pytest.approx(
            1, abs=1e-12
        )


def test_score_handles_null_ids_duplicate_ids_and_empty_input(spark, model):
    rows = by_id(
        model.score(
            make_df(
                spark,
                [(1, "ke", None), (1, "ke", None), (None, "ke", None)],
                DOCUMENT_SCHEMA,
            )
        )
    )
    assert [row.doc_id for row in rows] == [1, 1, None] and len(
        {row.score for row in rows}
    ) == 1
    assert model.score(documents(spark, [])).count() == 0


def test_empty_model_assigns_probability_one_to_unknown_words(spark):
    (row,) = (
        KatzModel.fit(documents(spark, []), order=2)
        .score(documents(spark, ["any words"]))
        .collect()
    )
    assert tuple(row) == (0, 3, 0, 0.0, 0.0)


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(*[st.integers(0, 3) | st.integers(0, 2**40)] * 3)),
    st.integers(1, 300),
)
def test_packets_round_trip_ngrams_and_counts(ngrams, num_shards):
    columns = list(np.array(ngrams, np.int64).reshape(-1, 3).T)
    partitioner = NgramPartitioner(columns, num_shards)
    packets = partitioner.packets(count=1)
    decoded = list(zip(*read_ngrams(packets, 3)))
    assert dict(zip(decoded, decode_varints(packets["count"]))) == Counter(ngrams)
    assert [decoded[position] for position in partitioner.places()] == ngrams
    assert list(decode_varints(encode_varints(columns[0], [0, len(ngrams)]))) == list(
        columns[0]
    )
    stored_ngrams = sorted(set(ngrams[::2]))
    positions = find_ngram_positions(
        columns, list(np.array(stored_ngrams, np.int64).reshape(-1, 3).T)
    )
    assert list(positions) == [
        stored_ngrams.index(ngram) if ngram in stored_ngrams else -1 for ngram in ngrams
    ]
