"""Detect heavy hitters among IP addresses, visitors and URLs in streaming traffic, using bounded memory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, map_from_arrays
from pyspark.sql.streaming import DataStreamWriter

from clickloom.functions.numbers import floor_div
from clickloom.ingest.parse import parse_events
from clickloom.streaming.job import StreamJob, cached, for_each_update, is_new_batch

TRACKED_FIELDS = ("ip", "uid", "url")


class HeavyHittersJob(StreamJob):
    """Finds heavy hitters by applying lossy counting (Manku and Motwani, 2002) to each micro-batch.

    Given N events where a field is non-null, every value in at least `min_share` of them is reported, undercounted by
    at most N / `precision`. The summary holds about `precision` * log(N) rows per field, regardless of cardinality.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        min_share: float = 0.005,
        precision: int = 2000,
    ):
        super().__init__(spark, root)
        self._min_share = min_share
        self._precision = precision
        schema = (
            "field_name string, field_value string, count bigint, most_missed bigint"
        )
        self.summary = self.table("summary", schema, partition_by=None)

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Build a single query whose only state is the summary table."""
        return {
            "events": for_each_update(
                parse_events(stream).select(*TRACKED_FIELDS), self.write_batch
            )
        }

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch's exact counts into the summary, then prune infrequent values."""
        if not is_new_batch(self.summary, batch_id):
            return
        with cached(batch_df):
            previous_totals = self._totals()
            batch_totals = batch_df.agg(
                *(count(field).alias(field) for field in TRACKED_FIELDS)
            ).first()
            updated_totals = {
                field: previous_totals[field] + batch_totals[field]
                for field in TRACKED_FIELDS
            }
            occurrences_df = batch_df.withColumn("count", lit(1)).unpivot(
                "count", list(TRACKED_FIELDS), "field_name", "field_value"
            )
            merged_df = (
                self.summary.read()
                .unionByName(occurrences_df.dropna(), allowMissingColumns=True)
                .groupBy("field_name", "field_value")
                .agg(
                    F.sum("count").alias("count"),
                    coalesce(
                        F.max("most_missed"), self._error_bound(previous_totals)
                    ).alias("most_missed"),
                )
                .filter(
                    col("count") + col("most_missed")
                    > self._error_bound(updated_totals)
                )
            )
            self.summary.replace(merged_df, batch_id=batch_id, totals=updated_totals)

    def result(self) -> DataFrame:
        """Return each field's heavy hitters with their estimated counts and the field's exact non-null count."""
        totals = self._totals()
        field_total = _lookup_by_field(totals)
        heavy_hitters_df = self.summary.read().filter(
            col("count") + col("most_missed") >= self._min_share * field_total
        )
        return heavy_hitters_df.select(
            "field_name",
            "field_value",
            field_total.alias("field_total"),
            col("count").alias("count_estimate"),
        )

    def _totals(self) -> dict[str, int]:
        return self.summary.notes.get("totals", dict.fromkeys(TRACKED_FIELDS, 0))

    def _error_bound(self, totals: dict[str, int]) -> Column:
        return floor_div(_lookup_by_field(totals), self._precision)


def _lookup_by_field(counts: dict[str, int]) -> Column:
    return map_from_arrays(lit(list(counts)), lit(list(counts.values())))[
        col("field_name")
    ].cast("bigint")
