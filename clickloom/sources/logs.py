"""Text sources: daily log directories (`root/yyyy/MM/dd`) and the IP range file."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract, to_date

from clickloom.days import parse_day
from clickloom.sources.tables import ensure_parallelism
from clickloom.storage.files import Folder


def read_log_folders(
    spark: SparkSession, root: str, days: Sequence[str | date]
) -> DataFrame:
    """Read plain or compressed logs for `days` as (`log_date`, `line`) rows. Raise if a day's directory is missing."""
    day_paths = sorted({_format_day_path(parse_day(day)) for day in days})
    log_dir = Folder(spark, root)
    if missing := [day_path for day_path in day_paths if not log_dir.exists(day_path)]:
        raise FileNotFoundError(f"no log folder under {root} for {', '.join(missing)}")
    path_date = regexp_extract(
        "_metadata.file_path", r"([0-9]{4}/[0-9]{2}/[0-9]{2})/[^/]*\z", 1
    )
    lines = spark.read.text([log_dir.path_of(day_path) for day_path in day_paths])
    return ensure_parallelism(
        lines.select(
            to_date(path_date, "yyyy/MM/dd").alias("log_date"),
            col("value").alias("line"),
        )
    )


def read_rule_file(spark: SparkSession, path: str) -> DataFrame:
    """Read the IP range file into a single `line` column."""
    return spark.read.text(path).toDF("line")


def restore_log_folders(lines: DataFrame, root: str) -> list[date]:
    """Write archived (`log_date`, `line`) rows to daily log directories under a new `root` and return their dates."""
    lines.select("log_date", "line").write.partitionBy("log_date").text(root)
    log_dir = Folder(lines.sparkSession, root)
    days = [date.fromisoformat(day) for day in log_dir.partition_values("", "log_date")]
    for day in days:
        log_dir.move(f"log_date={day}", _format_day_path(day))
    return days


def restore_rule_file(lines: DataFrame, path: str) -> None:
    """Write archived IP rule lines as text to a new `path`."""
    lines.select("line").write.text(path)


def _format_day_path(day: date) -> str:
    return day.isoformat().replace("-", "/")
