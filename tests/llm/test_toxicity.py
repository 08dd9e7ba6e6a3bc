"""Tests for the toxicity classifier on held-out texts. The insults are synthetic test data."""

from __future__ import annotations

import math
import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from clickloom.llm.toxicity import ToxicityModel
from clickloom.llm.toxicity_features import FEATURES, Lexicon
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows

LABEL_SCHEMA = "doc_id long, toxic int"
INSULTS = ["blorkface", "blorking", "snarvel", "snarvels", "quibbet"]


def insulting(seed: int) -> str:
    rng = random.Random(seed)
    words = [
        *generate_text(seed, rng.randrange(10, 200)).split(),
        *rng.choices(INSULTS, k=3),
    ]
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    clean = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 10 + seed % 190) for seed in range(400)),
    ]
    toxic = [
        *map(insulting, range(1000, 1060)),
        *[f"harmless teapot {insulting(0)}"] * 50,
    ]
    labels = [
        (doc_id, int(doc_id >= len(clean))) for doc_id in range(len(clean) + len(toxic))
    ]
    edge_case_labels = [(None, 1), (3, None), (4, 7), (99_999, 1), *labels[:20]]
    docs = with_conflicting_columns(
        documents(spark, clean + toxic), "label", "fold", "id"
    )
    return ToxicityModel.fit(
        docs,
        make_df(spark, labels + edge_case_labels, LABEL_SCHEMA),
        known_words=["Grumph"],
        trees=8,
    )


def test_classifies_unseen_texts(spark, model):
    obfuscated = [
        f"{generate_text(7, 50)} {insults}"
        for insults in ("BL0RKS! sn@rvel qu1bbet", "grumph grumph grumph")
    ]
    toxic = [
        *map(insulting, range(2000, 2030)),
        *obfuscated,
        f"{generate_text(8, 300_000)} {insulting(9)}",
    ]
    clean = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 100) for seed in range(3000, 3100)),
        f"harmless teapot {generate_text(1, 50)}",
    ]
    docs = with_conflicting_columns(
        documents(spark, toxic + clean), "features", "score", "prediction", "vote"
    )
    rows = by_id(model.score(docs))
    assert [row.score >= 0.5 for row in rows] == [True] * len(toxic) + [False] * len(
        clean
    )
    assert all(
        0 <= row.score <= 1 and (row.features, row.vote) == ("features", "vote")
        for row in rows
    )
    assert model.score(documents(spark, [])).count() == 0


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    docs = documents(spark, [insulting(1), insulting(1), generate_text(1, 50), None])
    model.save(spark, str(tmp_path))
    assert by_id(ToxicityModel.load(spark, str(tmp_path)).score(docs)) == by_id(
        model.score(docs)
    )


@pytest.mark.parametrize(
    "labels, score", [([], 0.0), ([(0, 0)], 0.0), ([(0, 1), (1, 1)], 1.0)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    docs = documents(spark, ["some text", None])
    assert (
        collect_sorted_rows(
            ToxicityModel.fit(docs, make_df(spark, labels, LABEL_SCHEMA)).score(docs),
            "score",
        )
        == [(score,)] * 2
    )


def test_two_labelled_rows_are_enough_to_fit(spark):
    docs = documents(spark, ["WHAT NONSENSE!!", None])
    scored_df = ToxicityModel.fit(
        docs, make_df(spark, [(0, 1), (1, 0)], LABEL_SCHEMA), trees=2
    ).score(docs)
    assert scored_df.filter(col("score").between(0, 1)).count() == 2


def test_features_match_hand_computed_values():
    texts = pa.array(["You are SUCH a bl0rk! ok, mild stuff", "blork", "you", ""])
    rows = (
        Lexicon({"blor": 0.5, "blork ": 0.5, "mild ": 0.2, "mild": 0.9})
        .features(texts)
        .to_pylist()
    )
    sentence, insult_only, _, empty = (
        dict(zip(FEATURES, row, strict=True)) for row in rows
    )
    assert [sentence[f"lexicon_hits_{threshold}"] for threshold in (10, 25, 50)] == [
        2,
        1,
        1,
    ]
    lexicon_scores = [
        sentence[name]
        for name in ("lexicon_density_10", "strongest_word", "lexicon_evidence")
    ]
    assert lexicon_scores == pytest.approx([2 / 8, 0.75, -math.log(0.25 * 0.8)])
    assert (
        sentence["second_person_proximity"],
        sentence["addressed_hits"],
        sentence["obfuscated_hits"],
    ) == (1 / 4, 1, 1)
    rates = [
        sentence[f"{name}_rate"]
        for name in ("capitals", "exclamation", "punctuation", "obfuscation")
    ]
    assert rates == [1 / 8, 1 / 8, 2 / 8, 1 / 8]
    assert insult_only["second_person_proximity"] == 0 and not any(empty.values())
