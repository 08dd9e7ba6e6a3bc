"""Behavioural segmentation of visitors."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, count_if, log1p, row_number, stddev_pop

from clickloom.functions.events import is_event
from clickloom.operators.lookup import Lookup
from clickloom.runtime import run_concurrently, materialize_and_measure
from clickloom.schema import CART_ADD, PAGE_VIEW, PRODUCT_VIEW, SEARCH

EVENT_COUNT_COLUMNS = {
    "plain_views": PAGE_VIEW,
    "product_views": PRODUCT_VIEW,
    "searches": SEARCH,
    "cart_adds": CART_ADD,
}
BEHAVIOR_FEATURES = ("active_days", *EVENT_COUNT_COLUMNS)


def segment_visitors(
    events: DataFrame, num_segments: int = 5, num_runs: int = 4
) -> DataFrame:
    """Return each visitor's behavioural features and `segment_no`, from the lowest-cost of `num_runs` k-means runs.

    Features are log-transformed and standardised for clustering. Most visitors share a feature vector with many
    others, so the model is fitted on distinct vectors weighted by visitor count.
    """
    daily_counts = events.groupBy("uid", "event_date").agg(
        *(
            count_if(is_event(event_name)).alias(name)
            for name, event_name in EVENT_COUNT_COLUMNS.items()
        )
    )
    visitors, stddevs = materialize_and_measure(
        daily_counts.groupBy("uid").agg(
            count("*").alias("active_days"),
            *(F.sum(name).alias(name) for name in EVENT_COUNT_COLUMNS),
        ),
        **{name: stddev_pop(log1p(name)) for name in BEHAVIOR_FEATURES},
    )
    # Distances don't depend on the mean, so the features are scaled without centring.
    vector = array_to_vector(
        array(*(log1p(name) / (stddevs[name] or 1.0) for name in BEHAVIOR_FEATURES))
    )
    points, metrics = materialize_and_measure(
        visitors.groupBy(*BEHAVIOR_FEATURES).count(), distinct=count("*")
    )
    if metrics["distinct"] <= num_segments:
        segments = points.select(
            *BEHAVIOR_FEATURES,
            (row_number().over(Window.orderBy(*BEHAVIOR_FEATURES)) - 1).alias(
                "segment_no"
            ),
        )
        return Lookup(segments).join(visitors, BEHAVIOR_FEATURES)

    def fit_kmeans(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=num_segments,
            seed=seed,
            initSteps=4,
            maxIter=50,
            tol=1e-3,
            weightCol="count",
        )
        return kmeans.setPredictionCol("segment_no").fit(
            points.withColumn("features", vector)
        )

    models = run_concurrently(events.sparkSession, fit_kmeans, range(num_runs))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(visitors.withColumn("features", vector)).drop(
        "features"
    )
