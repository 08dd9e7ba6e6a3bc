"""Learn a toxicity lexicon from a bounded sample with `fold`, `label` and `text` columns.

Many rare words occur only in toxic texts by chance, so terms associated with toxicity are treated as candidates and
then fitted jointly in a noisy-OR model. This downweights words that merely co-occur with insults.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from clickloom.llm.arrays import lengths_to_offsets
from clickloom.llm.batches import iter_text_chunks
from clickloom.llm.toxicity_features import NormalizedTerms
from clickloom.runtime import materialize_and_measure

FOLDS = 5
# Cap on term frequency per text. A candidate's toxic count must exceed it, so a single text is never enough.
MAX_TERM_FREQUENCY = 3
# Minimum toxic rate for a candidate, rescaled so that the base rate over all terms is 0 and always toxic is 1.
MIN_TOXIC_ASSOCIATION = 0.25
# Pseudocount of non-toxic occurrences added to every term, which shrinks the strength of rare terms.
PRIOR_TERM_COUNT = 1
# Fitting converges when no strength changes by this much. Terms weaker than this are also pruned.
TOLERANCE = 0.01


def fit_lexicons(sample: DataFrame, max_terms: int) -> list[dict[str, float]]:
    """Fit one term-to-strength mapping per held-out fold, followed by one for the full sample."""
    candidates = _select_candidate_terms(sample, max_terms)
    terms = candidates["term"].combine_chunks()
    splits = range(FOLDS + 1)
    associations, counts = (
        np.reshape(pc.list_flatten(candidates[name]), (-1, FOLDS + 1))
        for name in ("leaning", "all")
    )
    toxic_docs = _term_counts_by_text(sample.filter("label = 1"), terms).toArrow()
    strengths = (
        fit_noisy_or(
            toxic_docs.filter(pc.not_equal(toxic_docs["fold"], fold)),
            associations[:, fold] / 2,
            counts[:, fold],
        )
        for fold in splits
    )
    return [
        dict(
            zip(
                terms.filter(row > TOLERANCE).to_pylist(), row[row > TOLERANCE].tolist()
            )
        )
        for row in strengths
    ]


def fit_noisy_or(
    toxic_docs: pa.Table, strengths: np.ndarray, total_counts: np.ndarray
) -> np.ndarray:
    """Refine initial strengths by expectation-maximisation, given each toxic text's `terms` and counts (`uses`)."""
    text_indices = pc.list_parent_indices(
        toxic_docs["terms"].combine_chunks()
    ).to_numpy()
    terms, counts = (
        pc.list_flatten(toxic_docs[name]).to_numpy() for name in ("terms", "uses")
    )
    while True:
        # A leak probability of 0.001 allows a text to be toxic without containing any term.
        toxic_prob = 1 - 0.999 * np.exp(
            np.bincount(text_indices, counts * np.log1p(-strengths[terms]))
        )
        responsibilities = strengths * np.bincount(
            terms, counts / toxic_prob[text_indices], len(strengths)
        )
        strengths, previous = (
            responsibilities / (total_counts + PRIOR_TERM_COUNT),
            strengths,
        )
        if np.abs(strengths - previous).max(initial=0) < TOLERANCE:
            return strengths.round(6)


def split_batches_by_column(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split each batch by `column`, yielding each distinct value with its rows."""
    for batch in batches:
        for value in batch[column].unique().to_pylist():
            yield value, batch.filter(pc.equal(batch[column], value))


def _select_candidate_terms(sample: DataFrame, max_terms: int) -> pa.Table:
    """Return the terms most associated with toxicity, with per-split association (`leaning`) and count (`all`)."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for stratum, batch in split_batches_by_column(batches, "part"):
            for texts in iter_text_chunks(batch["text"]):
                for _, terms, counts in NormalizedTerms(texts).uses(MAX_TERM_FREQUENCY):
                    totals = np.bincount(
                        terms.indices, counts, len(terms.dictionary)
                    ).astype(np.int64)
                    yield pa.record_batch(
                        {
                            "term": terms.dictionary,
                            "uses": totals,
                            "part": np.full_like(totals, stratum),
                        }
                    )

    def sum_counts(labels: list[int]) -> Column:
        split_strata = (
            [
                2 * fold + label
                for fold in range(FOLDS)
                if fold != holdout
                for label in labels
            ]
            for holdout in splits
        )
        return array(
            *(
                F.sum(when(col("part").isin(strata), col("uses")).otherwise(0))
                for strata in split_strata
            )
        )

    def score_association(split: int, base_rate: float) -> Column:
        toxic_count = col("toxic")[split]
        score = try_divide(
            toxic_count / (col("all")[split] + PRIOR_TERM_COUNT) - base_rate,
            lit(1 - base_rate),
        )
        return when(
            (toxic_count > MAX_TERM_FREQUENCY) & (score >= MIN_TOXIC_ASSOCIATION), score
        ).otherwise(0.0)

    splits = range(FOLDS + 1)
    stratified = sample.select((2 * col("fold") + col("label")).alias("part"), "text")
    by_term = stratified.mapInArrow(
        count_terms, "term string, uses long, part long"
    ).groupBy("term")
    base_rates = (
        try_divide(F.sum(col("toxic")[split]), F.sum(col("all")[split]))
        for split in splits
    )
    term_counts, metrics = materialize_and_measure(
        by_term.agg(sum_counts([1]).alias("toxic"), sum_counts([0, 1]).alias("all")),
        rates=array(*map(zeroifnull, base_rates)),
    )
    scored = term_counts.withColumn(
        "leaning", array(*map(score_association, splits, metrics["rates"]))
    )
    return (
        scored.filter(array_max("leaning") > 0)
        .orderBy(-array_max("leaning"), "term")
        .limit(max_terms)
        .toArrow()
    )


def _term_counts_by_text(texts: DataFrame, candidates: pa.Array) -> DataFrame:
    """Return each text's `fold`, the indices of the candidates it contains (`terms`) and their counts (`uses`)."""

    def count_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fold, batch in split_batches_by_column(batches, "fold"):
            for chunk in iter_text_chunks(batch["text"]):
                matches = pa.concat_tables(
                    pa.table(
                        [
                            text_indices,
                            pc.index_in(terms.dictionary, candidates).take(
                                terms.indices
                            ),
                            counts,
                        ],
                        names,
                    )
                    for text_indices, terms, counts in NormalizedTerms(chunk).uses(
                        MAX_TERM_FREQUENCY
                    )
                )
                text_indices, *values = (
                    column.combine_chunks()
                    for column in matches.drop_null().sort_by("text").columns
                )
                offsets = lengths_to_offsets(
                    np.bincount(text_indices, minlength=len(chunk))
                )
                lists = (pa.ListArray.from_arrays(offsets, column) for column in values)
                yield pa.record_batch(
                    [np.full(len(chunk), fold), *lists], ["fold", *names[1:]]
                )

    names = ["text", "terms", "uses"]
    return texts.mapInArrow(
        count_candidates, "fold long, terms array<int>, uses array<long>"
    )
