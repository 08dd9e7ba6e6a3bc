"""Tests for quality measures against a Python reference, and for cascade ordering and short-circuiting."""

from __future__ import annotations

from collections import Counter

import numpy as np

from clickloom.llm import quality
from clickloom.llm.quality import RULES, Cascade, Step, n_words, order_rules
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)

MEASURES = [
    n_words,
    quality.word_chars,
    quality.n_symbols,
    quality.n_dup_lines,
    quality.n_repeat_words,
]
CLEAN_TEXT = generate_text(1, 200)
# Synthetic low-quality texts, keyed by the rule that should reject them.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(2, 19),
    "repeated_passages": " ".join([generate_text(3, 30)] * 3),
    "repeated_lines": "".join(
        f"{generate_text(seed, 4)}\nmore\n" for seed in range(20)
    ),
    "repeated_pair": " ".join(
        f"buy now {generate_text(seed, 3)}" for seed in range(20)
    ),
    "repeated_words": " ".join(f"{word} {word}" for word in CLEAN_TEXT.split()),
    "symbols": CLEAN_TEXT.replace(" ", "## "),
    "short_words": " ".join(chr(0x3B1 + offset) for offset in range(24)),
    "long_words": " ".join(
        generate_text(seed, 9).replace(" ", "") for seed in range(30)
    ),
    "few_letters": " ".join(map(str, range(100, 150))),
    "shouting": CLEAN_TEXT.upper(),
}


def compute_reference_measures(text: str | None) -> list[int]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return [
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    ]


def test_measures_match_python_reference(spark):
    ngram = "a b c d e f g h"
    texts = [
        *EDGE_CASE_TEXTS,
        *LOW_QUALITY_TEXTS.values(),
        ngram,
        ngram,
        f"{ngram} x {ngram}",
        "a " * 8,
        "a " * 9,
        "x\n \n \nx\nx \nx",
    ]
    texts.append(generate_text(5, 400_000, 6))
    docs = with_conflicting_columns(
        documents(spark, texts), "kept", "N_WORDS", "result", "row"
    )
    verdicts_df = Cascade.plan(docs, report=MEASURES).apply(docs)
    for row, text in zip(by_id(verdicts_df), texts, strict=True):
        assert [
            row.N_WORDS,
            *(row[measure.__name__] for measure in MEASURES[1:]),
        ] == compute_reference_measures(text)
        assert (row.kept, row.result, row.row) == (False, "result", "row")


def test_each_rule_rejects_its_example_and_verdicts_are_order_independent(spark):
    docs = documents(
        spark, [CLEAN_TEXT, generate_text(2, 20), *LOW_QUALITY_TEXTS.values()]
    )
    steps = [Step(name, rule) for name, rule in RULES.items()]
    assert [row.rejected_by for row in by_id(Cascade(steps).apply(docs))] == [
        None,
        None,
        *LOW_QUALITY_TEXTS,
    ]
    assert [row.kept for row in by_id(Cascade(steps[::-1]).apply(docs))] == [
        True,
        True,
    ] + [False] * len(LOW_QUALITY_TEXTS)


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    costs = {"slow": 10.0, "twin": 1.1, "quick": 1.0, "rare": 1.0, "idle": 0.5}
    verdict_counts = {
        frozenset(): 40,
        frozenset({"quick", "twin"}): 30,
        frozenset({"slow"}): 25,
        frozenset({"rare"}): 5,
    }
    steps = order_rules(dict.fromkeys(costs), costs, verdict_counts)
    assert [step.name for step in steps] == ["quick", "rare", "slow", "idle", "twin"]
    assert [step.selectivity for step in steps] == [0.3, 5 / 70, 25 / 65, 0, 0]


def test_expensive_rule_runs_last_and_skips_rejected_rows(spark):
    def expensive_rule(chunk):
        np.sort(np.random.default_rng(0).random(500_000))
        return chunk[n_words] < 2

    def rule_requiring_filtered_input(chunk):
        assert chunk[n_words].min() >= 2
        return chunk[n_words] > 2

    docs = documents(spark, ["a", "a b", "a b c"] * 5)
    first, last = Cascade.plan(
        docs, {"costly": expensive_rule, "cheap": lambda chunk: chunk[n_words] < 2}
    ).steps
    assert (first.name, first.selectivity, last.selectivity) == ("cheap", 1 / 3, 0)
    assert (
        Cascade([first, Step("fussy", rule_requiring_filtered_input)])
        .apply(docs)
        .filter("kept")
        .count()
        == 5
    )


def test_empty_input_preserves_rule_order_and_returns_no_rows(spark):
    cascade = Cascade.plan(documents(spark, []))
    assert [step.name for step in cascade.steps] == list(RULES)
    assert cascade.apply(documents(spark, [])).count() == 0
