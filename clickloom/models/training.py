"""Shared training utilities: the train/test split, target encoding and logistic regression."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, count_if, exp, lit, log

from clickloom.days import EPOCH
from clickloom.operators.lookup import Lookup

WEEK = timedelta(days=7)

# Pseudo-count for target encoding, which shrinks rare categories towards the base rate.
CATEGORY_PRIOR_ROWS = 50


def get_test_start_date(events: DataFrame) -> date:
    """Return the first day of the seven-day test period that ends on the latest event date."""
    return (events.agg(F.max("event_date")).first()[0] or EPOCH) - timedelta(days=6)


def log_odds(probability: Column) -> Column:
    """Return the logit of a probability strictly between 0 and 1."""
    return log(probability / (1 - probability))


def predict_probability(
    train_df: DataFrame,
    test_df: DataFrame,
    label_col: str,
    numbers: Sequence[Column],
    categories: Sequence[str] = (),
) -> DataFrame:
    """Fit a logistic regression on `train_df` and add `chance`, the probability that `label_col` is true, to `test_df`.

    The `categories` columns must be non-null and are target-encoded with smoothing; unseen values get the base rate.
    If the training data doesn't contain both classes, every row gets the smoothed base rate.
    """
    total, positives = train_df.agg(count("*"), count_if(label_col)).first()
    base_rate = (positives + 1) / (total + 2)
    if positives in (0, total):
        return test_df.withColumn("chance", lit(base_rate))

    columns, features = test_df.columns, list(numbers)
    for category in categories:
        rate = (count_if(label_col) + CATEGORY_PRIOR_ROWS * base_rate) / (
            count("*") + CATEGORY_PRIOR_ROWS
        )
        rates = Lookup(train_df.groupBy(category).agg(rate.alias(f"{category}_rate")))
        train_df, test_df = (
            rates.join(df, [category], "left") for df in (train_df, test_df)
        )
        features.append(log_odds(coalesce(f"{category}_rate", lit(base_rate))))

    features = [feature.cast("double") for feature in features]
    vector = array_to_vector(array(*features))
    examples = train_df.select(
        vector.alias("features"), col(label_col).cast("double").alias("label")
    )
    model = LogisticRegression(regParam=0.001, tol=1e-4, maxIter=40).fit(examples)
    margin = sum(
        weight * feature
        for weight, feature in zip(model.coefficients.toArray().tolist(), features)
    )
    return test_df.select(
        *columns, (1 / (1 + exp(-margin - model.intercept))).alias("chance")
    )
