"""Heuristic quality filters, run as a cascade in which each rule only evaluates texts that passed the earlier rules.

Rules are ordered greedily on a sample: the next rule is the one that rejects the most remaining texts per CPU second.
The order affects the runtime and which rule a rejection is attributed to, but never whether a text is kept.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count

from clickloom.llm.arrays import (
    factorize_keys,
    hash_rows,
    count_occurrences,
    reduce_runs,
    row_keys,
)
from clickloom.llm.batches import Words, apply_text_udf, iter_text_chunks
from clickloom.llm.frames import with_struct_fields

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8


class Texts:
    """A chunk of texts to evaluate. Caches tokenization and metrics so that rules can share them."""

    def __init__(
        self,
        texts: pa.Array,
        words: Words | None = None,
        metric_cache: dict | None = None,
    ):
        self.texts = texts
        self._words = words
        self._measured = metric_cache or {}

    @property
    def words(self) -> Words:
        """The tokenized texts, computed lazily."""
        self._words = self._words or Words.of(self.texts)
        return self._words

    def __getitem__(self, metric: Measure) -> np.ndarray:
        if metric not in self._measured:
            self._measured[metric] = metric(self).astype(np.int64)
        return self._measured[metric]

    def only(self, mask: np.ndarray) -> Texts:
        """Filter the chunk by a boolean mask, preserving cached tokens and metrics."""
        metric_cache = {
            metric: values[mask] for metric, values in self._measured.items()
        }
        return Texts(
            self.texts.filter(mask),
            self._words and self._words.of_texts(mask),
            metric_cache,
        )


Measure = Callable[[Texts], np.ndarray]
Rule = Callable[[Texts], np.ndarray]


def n_words(chunk: Texts) -> np.ndarray:
    """Count the words in each text."""
    return chunk.words.lengths


def word_chars(chunk: Texts) -> np.ndarray:
    """Count the code points in each text's words."""
    return chunk.words.total(pc.utf8_length(chunk.words.vocabulary))


def n_symbols(chunk: Texts) -> np.ndarray:
    """Count the characters that are typical of markup and spam."""
    vocabulary = chunk.words.vocabulary
    return chunk.words.total(
        sum(pc.count_substring(vocabulary, symbol).to_numpy() for symbol in SYMBOLS)
    )


def n_letter_words(chunk: Texts) -> np.ndarray:
    """Count the words that contain at least one letter."""
    return chunk.words.total(pc.match_substring_regex(chunk.words.vocabulary, r"\pL"))


def n_upper_words(chunk: Texts) -> np.ndarray:
    """Count the words whose letters are all uppercase."""
    return chunk.words.total(pc.utf8_is_upper(chunk.words.vocabulary))


def n_dup_lines(chunk: Texts) -> np.ndarray:
    """Count the non-blank lines that duplicate an earlier line in the same text."""
    lines_by_text = pc.split_pattern(chunk.texts, "\n")
    lines = lines_by_text.flatten()
    is_nonblank = np.asarray(pc.not_equal(pc.ascii_ltrim_whitespace(lines), ""))
    text_ids = lines_by_text.value_parent_indices().to_numpy()[is_nonblank]
    unique_indices, _ = factorize_keys(
        row_keys([text_ids, lines.dictionary_encode().indices.to_numpy()[is_nonblank]])
    )
    return np.bincount(
        np.delete(text_ids, unique_indices), minlength=len(lines_by_text)
    )


def n_repeat_words(chunk: Texts) -> np.ndarray:
    """Count the words covered by an 8-gram that occurs more than once in the same text."""
    words, offsets = chunk.words, range(REPEAT_WINDOW)
    text_ids, (starts, _) = words.owners(), words.windows(REPEAT_WINDOW)
    # Prune most n-grams cheaply by hash, then compare the remaining candidates word by word.
    for key_func in (hash_rows, row_keys):
        starts = starts[
            count_occurrences(
                key_func(
                    [
                        text_ids[starts],
                        *(words.codes[starts + offset] for offset in offsets),
                    ]
                )
            )
            > 1
        ]
    is_repeated = np.zeros(len(text_ids), bool)
    for offset in offsets:
        is_repeated[starts + offset] = True
    return reduce_runs(np.add, is_repeated, words.lengths)


def n_echo_words(chunk: Texts) -> np.ndarray:
    """Count the words that repeat the immediately preceding word."""
    codes, (starts, n_bigrams) = chunk.words.codes, chunk.words.windows(2)
    return reduce_runs(np.add, codes[starts] == codes[starts + 1], n_bigrams)


def top_pair_count(chunk: Texts) -> np.ndarray:
    """Count the occurrences of each text's most frequent bigram."""
    words = chunk.words
    starts, n_bigrams = words.windows(2)
    keys = row_keys(
        [words.owners()[starts], words.codes[starts], words.codes[starts + 1]]
    )
    return reduce_runs(np.maximum, count_occurrences(keys), n_bigrams)


# Each rule returns a mask of rejected texts. Rules follow Rae et al. (2021), with language-agnostic thresholds.
RULES: dict[str, Rule] = {
    "too_short": lambda chunk: chunk[n_words] < 20,
    "repeated_passages": lambda chunk: 100 * chunk[n_repeat_words]
    > 30 * chunk[n_words],
    "repeated_lines": lambda chunk: 10 * chunk[n_dup_lines] > chunk[n_words],
    "repeated_pair": lambda chunk: 100 * chunk[top_pair_count] > 15 * chunk[n_words],
    "repeated_words": lambda chunk: 100 * chunk[n_echo_words] > 30 * chunk[n_words],
    "symbols": lambda chunk: 10 * chunk[n_symbols] > chunk[n_words],
    "short_words": lambda chunk: chunk[word_chars] < 2 * chunk[n_words],
    "long_words": lambda chunk: chunk[word_chars] > 15 * chunk[n_words],
    "few_letters": lambda chunk: 100 * chunk[n_letter_words] < 70 * chunk[n_words],
    "shouting": lambda chunk: 100 * chunk[n_upper_words] > 40 * chunk[n_words],
}


@dataclass(frozen=True)
class Step:
    """A rule in a cascade, with its cost and its rejection rate on the sample texts that reached it."""

    name: str
    rejects: Rule
    seconds_per_text: float = 0.0
    selectivity: float = 0.0


def order_rules(
    rules: Mapping[str, Rule],
    costs: Mapping[str, float],
    outcome_counts: Mapping[frozenset, int],
) -> list[Step]:
    """Order rules by rejections per unit cost. `outcome_counts` counts sample texts by the set of rules they fail.

    A text only counts towards the first rule that rejects it. Ties are broken by lower cost, then by input order.
    """
    remaining, steps = list(rules), []
    while remaining:
        n_rejected = {
            name: sum(n for failed, n in outcome_counts.items() if name in failed)
            for name in remaining
        }
        best = max(
            remaining,
            key=lambda name: (n_rejected[name] / max(costs[name], 1e-12), -costs[name]),
        )
        steps.append(
            Step(
                best,
                rules[best],
                costs[best],
                n_rejected[best] / max(sum(outcome_counts.values()), 1),
            )
        )
        outcome_counts = {
            failed: n for failed, n in outcome_counts.items() if best not in failed
        }
        remaining.remove(best)
    return steps


@dataclass(frozen=True)
class Cascade:
    """Rules in execution order, plus the metrics to report for every text, including rejected ones."""

    steps: Sequence[Step]
    report: Sequence[Measure] = ()

    @classmethod
    def plan(
        cls,
        docs_df: DataFrame,
        rules: Mapping[str, Rule] = RULES,
        report: Sequence[Measure] = (),
        sample_rows: int = 2000,
        text_col: str = "text",
    ) -> Cascade:
        """Order rules by profiling a random sample of about `sample_rows` texts. Empty input keeps the given order.

        Tokenization and the reported metrics are shared work, so they are excluded from each rule's cost.
        """
        rule_names = list(rules)

        def profile_rules(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for texts in (
                texts for batch in batches for texts in iter_text_chunks(batch[0])
            ):
                shared_chunk, failed, seconds = Texts(texts), [], []
                words = shared_chunk.words
                metric_cache = {metric: shared_chunk[metric] for metric in report}
                for rule in rules.values():
                    start_time = time.thread_time()
                    failed.append(rule(Texts(texts, words, dict(metric_cache))))
                    seconds.append((time.thread_time() - start_time) / len(texts))
                yield pa.record_batch(
                    {
                        "failed": np.transpose(failed).tolist(),
                        "seconds": [seconds] * len(texts),
                    }
                )

        sample_df = docs_df.select(text_col).sample(
            min(1.0, sample_rows / max(docs_df.count(), 1)), seed=0
        )
        total_seconds = array(
            *(F.sum(col("seconds")[i]) for i in range(len(rule_names)))
        )
        profile_df = sample_df.mapInArrow(
            profile_rules, "failed array<boolean>, seconds array<double>"
        )
        stats = (
            profile_df.groupBy("failed")
            .agg(count("*").alias("texts"), total_seconds.alias("seconds"))
            .collect()
        )
        outcome_counts = {
            frozenset(
                name for name, hit in zip(rule_names, row.failed) if hit
            ): row.texts
            for row in stats
        }
        sample_size = max(sum(outcome_counts.values()), 1)
        costs = {
            name: sum(row.seconds[i] for row in stats) / sample_size
            for i, name in enumerate(rule_names)
        }
        return cls(order_rules(rules, costs, outcome_counts), report)

    def apply(self, docs_df: DataFrame, text_col: str = "text") -> DataFrame:
        """Add the reported metrics, `kept`, and `rejected_by` (the first rule that rejects the text, or null).

        Each row is evaluated independently on its full text, so duplicates get the same result and empty input gives
        empty output. Null text is treated as empty (zero words). Overwrites columns of the same name. Does not shuffle.
        """
        fields = [
            *(f"{metric.__name__} long" for metric in self.report),
            "rejected_by string",
            "kept boolean",
        ]
        return with_struct_fields(
            docs_df, apply_text_udf(text_col, self._judge, ", ".join(fields))
        )

    def _judge(self, texts: pa.Array) -> dict:
        chunk, remaining_indices = Texts(texts), np.arange(len(texts))
        metrics = {metric.__name__: chunk[metric] for metric in self.report}
        reasons = np.full(len(texts), None)
        for step in self.steps:
            is_rejected = step.rejects(chunk)
            reasons[remaining_indices[is_rejected]] = step.name
            if is_rejected.all():
                break
            if is_rejected.any():
                chunk, remaining_indices = (
                    chunk.only(~is_rejected),
                    remaining_indices[~is_rejected],
                )
        rejected_by = pa.array(reasons, pa.string())
        return metrics | {"rejected_by": rejected_by, "kept": rejected_by.is_null()}
