"""Console output for batch and streaming results."""

from __future__ import annotations

from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.streaming import DataStreamWriter

PAGE_ROWS = 1_000


def print_rows(df: DataFrame) -> None:
    """Print all rows as paginated tables without truncation, fetching one partition at a time."""
    string_columns = (
        coalesce(df[index].cast("string"), lit("NULL"))
        for index in range(len(df.columns))
    )
    row_iterator = df.select(*string_columns).toLocalIterator(prefetchPartitions=True)
    _print_page(df.columns, list(islice(row_iterator, PAGE_ROWS)))
    while page := list(islice(row_iterator, PAGE_ROWS)):
        _print_page(df.columns, page)


def console_writer(stream: DataFrame) -> DataStreamWriter:
    """Return a stream writer that prints all rows updated in each micro-batch."""
    return stream.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: print_rows(batch_df)
    )


def _print_page(columns: list[str], rows: list) -> None:
    widths = [max(map(len, cells)) for cells in zip(columns, *rows)]
    separator = "+".join(["", *("-" * width for width in widths), ""])
    header, *lines = (
        "|".join(["", *map(str.ljust, cells, widths), ""]) for cells in [columns, *rows]
    )
    print(separator, header, separator, *lines, separator, sep="\n")
