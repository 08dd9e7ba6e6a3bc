"""A toxicity classifier: gradient-boosted trees over a few dense features, with isotonic calibration.

The lexicon is also learned from the labels, so it adapts to the languages they cover. Applying a lexicon to its own
training texts would leak labels into the trees. Features are therefore computed out of fold: each fold uses a lexicon
fitted on the other folds. One fold is held out from tree training and used for calibration.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, get, lit, pmod, xxhash64

from clickloom.llm.batches import apply_text_udf, iter_text_chunks
from clickloom.llm.fingerprints import BottomK
from clickloom.llm.frames import restore_columns, set_aside
from clickloom.llm.toxicity_features import Lexicon
from clickloom.llm.toxicity_lexicon import FOLDS, split_batches_by_column, fit_lexicons
from clickloom.runtime import shuffle_cleanup, materialize, temporarily
from clickloom.storage.files import Folder

KNOWN_WORD_STRENGTH = 0.9
_CALIBRATION_FOLD = 0
_ROWS_PER_TRAINING_TASK = 25_000


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, tree ensemble and calibrator. If trained on a single class, every text gets `flat_score`."""

    lexicon: dict[str, float]
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None
    flat_score: float = 0.0

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = 20_000,
        max_terms: int = 20_000,
        known_words: Iterable[str] = (),
        trees: int = 20,
        id_col: str = "doc_id",
        text_col: str = "text",
        label_col: str = "toxic",
    ) -> ToxicityModel:
        """Train on the full text of at most `max_rows` labelled documents, sampled by a hash of their ids.

        The lexicon holds at most `max_terms` learned terms, plus `known_words` at a high strength. Rows without an id
        or a 0/1 label are skipped, and conflicting labels for an id resolve to the maximum. Most exact and near
        duplicates are removed, so that benign words in a frequently repeated insult are not learned as toxic.
        """
        raw_labels = labels.select(
            col(id_col).alias("id"), col(label_col).cast("int").alias("label")
        )
        texts = docs.select(col(id_col).alias("id"), col(text_col).alias("text"))
        valid_labels = (
            raw_labels.filter(col("label").isin(0, 1))
            .groupBy("id")
            .agg(F.max("label").alias("label"))
        )
        sampled_labels = (
            valid_labels.join(texts, "id", "left_semi")
            .orderBy(xxhash64("id"), "id")
            .limit(max_rows)
        )
        dedup_key = xxhash64(get(BottomK(k=2).sketch(col("text")), 0))
        groups = texts.join(broadcast(sampled_labels), "id").groupBy(
            dedup_key.alias("family"), "label"
        )
        fold = pmod("family", lit(FOLDS)).cast("int")
        deduplicated = groups.agg(F.min("text").alias("text")).select(
            "family", fold.alias("fold"), "label", "text"
        )

        with shuffle_cleanup(docs.sparkSession), temporarily(deduplicated) as sample:
            counts = Counter(
                {
                    (row[0], row[1]): row[2]
                    for row in sample.groupBy("fold", "label").count().collect()
                }
            )
            classes = {label for _, label in counts}
            if len(classes) < 2:
                return cls({}, flat_score=float(max(classes, default=0)))
            known_terms = {
                f"{word.lower()} ": KNOWN_WORD_STRENGTH for word in known_words
            }
            *out_of_fold_lexicons, lexicon = (
                learned | known_terms for learned in fit_lexicons(sample, max_terms)
            )
            features_df = _build_training_features(
                sample, [Lexicon(terms) for terms in out_of_fold_lexicons]
            )
            num_partitions = counts.total() // _ROWS_PER_TRAINING_TASK + 1
            features_df = materialize(
                features_df.repartition(num_partitions, "family").sortWithinPartitions(
                    "family", "label"
                )
            )

        # With very few rows, the trees may need the calibration fold to see both classes.
        can_hold_out = (
            len({label for fold, label in counts if fold != _CALIBRATION_FOLD}) == 2
        )
        is_holdout = lit(can_hold_out) & (col("fold") == _CALIBRATION_FOLD)
        features_df = features_df.coalesce(num_partitions).withColumn(
            "features", array_to_vector("features")
        )
        classifier = GBTClassifier(
            maxIter=trees,
            maxDepth=3,
            maxBins=128,
            stepSize=0.2,
            checkpointInterval=-1,
            seed=0,
        )
        model = classifier.fit(features_df.filter(~is_holdout))
        # Two anchor points make the calibration curve span 0 to 1 even if the holdout fold lacks a class.
        anchors = docs.sparkSession.range(2, numPartitions=1).select(
            col("id").cast("double"), col("id").cast("int")
        )
        raw_scores = (
            _with_tree_votes(model, features_df.filter(is_holdout))
            .select("vote", "label")
            .union(anchors)
        )
        return cls(
            lexicon,
            model,
            IsotonicRegression(featuresCol="vote", predictionCol="score").fit(
                raw_scores
            ),
        )

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add or overwrite `score`, the probability that the text is toxic. Does not shuffle.

        The score depends only on the full text, so identical texts and duplicate rows get the same score. Null text is
        scored as empty text, whose features are all 0. Empty input gives empty output.
        """
        if self.trees is None:
            return docs.withColumn("score", lit(self.flat_score))
        lexicon = Lexicon(self.lexicon)
        features = apply_text_udf(
            text_col,
            lambda texts: {"values": lexicon.features(texts)},
            "values array<double>",
        )
        features_df = set_aside(docs, features=array_to_vector(features["values"]))
        return restore_columns(
            self.calibration.transform(_with_tree_votes(self.trees, features_df)),
            score=col("score"),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory."""
        if self.trees is not None:
            self.trees.save(f"{path}/trees")
            self.calibration.save(f"{path}/calibration")
        Folder(spark, path).publish_text(
            "model.json", json.dumps({"lexicon": self.lexicon, "flat": self.flat_score})
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        """Load a model written by `save`."""
        folder = Folder(spark, path)
        metadata = json.loads(folder.read_text("model.json"))
        if not folder.exists("trees"):
            return cls(metadata["lexicon"], flat_score=metadata["flat"])
        calibration = IsotonicRegressionModel.load(f"{path}/calibration")
        return cls(
            metadata["lexicon"],
            GBTClassificationModel.load(f"{path}/trees"),
            calibration,
        )


def _with_tree_votes(trees: GBTClassificationModel, df: DataFrame) -> DataFrame:
    return trees.transform(df).withColumn("vote", vector_to_array("probability")[1])


def _build_training_features(sample: DataFrame, lexicons: list[Lexicon]) -> DataFrame:
    """Replace the sample's `text` with `features`, computed with each fold's out-of-fold lexicon."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fold, batch in split_batches_by_column(batches, "fold"):
            features = pa.concat_arrays(
                [
                    lexicons[fold].features(texts)
                    for texts in iter_text_chunks(batch["text"])
                ]
            )
            yield batch.drop_columns("text").append_column(
                "features", features.cast(pa.list_(pa.float64()))
            )

    return sample.mapInArrow(
        extract_features, "family long, fold int, label int, features array<double>"
    )
