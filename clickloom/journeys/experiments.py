"""Analysis of the A/B test logged by the tracker."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, sqrt, struct, try_divide, when

from clickloom.functions.events import is_event
from clickloom.functions.query_string import get_parameter
from clickloom.runtime import materialize_and_measure
from clickloom.schema import CART_ADD


def experiment_readout(events: DataFrame, arm_parameter: str = "ab") -> DataFrame:
    """Count visitors, visitors exposed to multiple arms, and converters per experiment arm from parsed events.

    Visitors are assigned to the arm of their first exposure, with ties broken by the lowest arm name. A conversion is
    a cart add at or after that exposure. The arm that sorts first is the control, and `z_score` is the pooled
    two-proportion z-test statistic against it.
    """
    arm = col("arm")
    event_time = col("access_time")
    events_with_arm = events.withColumn(
        "arm", get_parameter(col("params"), arm_parameter)
    )
    visitors = (
        events_with_arm.filter(arm.isNotNull() | is_event(CART_ADD))
        .groupBy("uid")
        .agg(
            F.min(when(arm.isNotNull(), struct(event_time, arm))).alias("first"),
            (F.min(arm) < F.max(arm)).alias("switched"),
            F.max(when(is_event(CART_ADD), event_time)).alias("last_add"),
        )
    )
    arm_counts = (
        visitors.filter(col("first").isNotNull())
        .groupBy(col("first.arm").alias("arm"))
        .agg(
            count("*").alias("visitors"),
            count_if("switched").alias("switchers"),
            count_if(col("last_add") >= col("first.access_time")).alias("converters"),
        )
    )
    arms, metrics = materialize_and_measure(
        arm_counts, control=F.min(struct("arm", "visitors", "converters"))
    )
    control, control_visitors, control_converters = metrics["control"] or ("", 1, 0)
    sample_size = col("visitors")
    converters = col("converters")
    pooled_rate = (converters + control_converters) / (sample_size + control_visitors)
    standard_error = sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / sample_size + 1 / control_visitors)
    )
    z_score = try_divide(
        converters / sample_size - control_converters / control_visitors, standard_error
    )
    return arms.withColumns(
        {
            "conversion_rate": converters / sample_size,
            "z_score": when(arm != control, z_score),
        }
    )
