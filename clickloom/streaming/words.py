"""Streaming word count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    sort_array,
    split,
    struct,
    unix_millis,
)
from pyspark.sql.streaming import DataStreamWriter

from clickloom.functions.calendar import SECOND_MS, utc_date
from clickloom.functions.numbers import floor_div
from clickloom.operators.ranking import top_per_group
from clickloom.streaming.job import (
    StreamJob,
    append_batch,
    cached,
    for_each_update,
    is_new_batch,
)

MAX_PRINTED_WORDS = 10


class WordCountJob(StreamJob):
    """Counts space-separated words in a (`line`, `received_at`) stream over tumbling windows of `seconds`.

    Lines are assigned to windows by `received_at`, and each micro-batch appends its partial counts. The query is
    stateless and never drops late data, so restarts and lagging feeds don't affect the counts.
    """

    def __init__(self, spark: SparkSession, root: str, seconds: int):
        super().__init__(spark, root)
        self._seconds = seconds
        self.counts = self.table(
            "counts",
            "batch_start bigint, word string, word_count bigint, event_date date",
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Build the job's single word count query."""
        return {
            "words": for_each_update(
                stream.select("line", "received_at"), self.write_batch
            )
        }

    def write_batch(self, lines: DataFrame, batch_id: int) -> None:
        """Append a micro-batch's counts and print its top ten words per window, most frequent first."""
        window_ms = SECOND_MS * self._seconds
        window_start = floor_div(unix_millis("received_at"), window_ms) * window_ms
        words = lines.select(
            window_start.alias("batch_start"), explode(split("line", " ")).alias("word")
        )
        counts = (
            words.filter(col("word") != "")
            .groupBy("batch_start", "word")
            .agg(count("*").alias("word_count"))
        )
        with cached(counts):
            if not is_new_batch(self.counts, batch_id) or not counts.count():
                return
            append_batch(
                self.counts,
                counts.withColumn("event_date", utc_date(col("batch_start"))),
                batch_id,
            )
            top_words = top_per_group(
                counts, ["batch_start"], [desc("word_count"), "word"], MAX_PRINTED_WORDS
            )
            ranked_words = sort_array(
                collect_list(struct("rank_no", "word", "word_count"))
            ).alias("words")
            for row in (
                top_words.groupBy("batch_start")
                .agg(ranked_words)
                .orderBy("batch_start")
                .toLocalIterator(True)
            ):
                print(
                    f"{row.batch_start} ms:",
                    *(f"({entry.word},{entry.word_count})" for entry in row.words),
                )

    def result(self) -> DataFrame:
        """Return word counts per window, summing the partial counts of windows that span micro-batches."""
        return (
            self.counts.read()
            .groupBy("batch_start", "word")
            .agg(F.sum("word_count").alias("word_count"))
        )
