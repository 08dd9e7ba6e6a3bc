"""Parsing and validation of log lines of the form `ip|epoch_ms|host:port|path?name=value&...`.

All transformations are narrow, so they need no shuffle and work on both batch and streaming DataFrames.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, get, inline, size, struct, when

from clickloom.functions import query_string
from clickloom.functions.calendar import utc_date
from clickloom.functions.events import MAX_TIME_DIGITS
from clickloom.functions.numbers import parse_unsigned_int
from clickloom.functions.text import has_content, is_ipv4, split_fields
from clickloom.schema import PARAMETER_COLUMNS

# Reject reasons for lines that are not log records at all, as opposed to records with an invalid value.
FILTER_REASONS = ("blank", "field_count")
EVENT_COLUMNS = (
    "ip",
    "access_time",
    "event_date",
    *PARAMETER_COLUMNS.values(),
    "extra_params",
    "params",
)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse the `line` column, adding `reject_reason` and the `EVENT_COLUMNS`.

    The reason is null for a valid line. Otherwise it is the first match among 'blank', 'field_count', 'bad_ip',
    'bad_time', 'bad_encoding' and 'missing_field'. Malformed input never fails the job.

    Standard parameters have their own columns, `extra_params` holds the rest, and `params` is the full tokenized
    query string. Only columns used downstream are decoded. A parameter named `ip` or `city` never overrides
    server-side values.
    """
    projections, validated_record, decoded_columns = _build_parse_expressions()
    staged = lines
    for projection in projections:
        staged = staged.withColumns(projection)
    # Use a generator to evaluate the result once. Otherwise Catalyst inlines the parser into every downstream filter.
    return staged.select(*lines.columns, inline(array(validated_record))).withColumns(
        decoded_columns
    )


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the raw rejected lines with their `reject_reason`."""
    return parsed.filter(col("reject_reason").isNotNull()).drop(*EVENT_COLUMNS)


def accepted_events(parsed: DataFrame) -> DataFrame:
    """Return one event per valid line."""
    return parsed.filter(col("reject_reason").isNull()).drop("line", "reject_reason")


def parse_events(lines: DataFrame) -> DataFrame:
    """Parse log lines and return the valid events, including duplicates."""
    return accepted_events(parse_lines(lines))


@cache
def _build_parse_expressions() -> (
    tuple[list[dict[str, Column]], Column, dict[str, Column]]
):
    """Build the parsing projections, the validation result struct, and the event columns decoded from that struct."""
    fields = col("_fields")
    query = col("_query")
    is_normalized = col("_is_tidy")
    params = col("params")
    has_four_fields = size(fields).eqNullSafe(4)
    projections = [
        {"_fields": split_fields(col("line"), "|")},
        {"_request": split_fields(when(has_four_fields, get(fields, 3)), "?")},
        {"_query": when(size("_request") == 2, get("_request", 1)).otherwise("")},
        {"_is_tidy": query_string.is_normalized(query)},
        {
            "ip": get(fields, 0),
            "access_time": parse_unsigned_int(get(fields, 1), MAX_TIME_DIGITS),
            "params": query_string.tokenize(
                when(is_normalized, query).otherwise(
                    query_string.normalize_query(query)
                )
            ),
        },
    ]
    reject_reason = (
        when(
            ~has_four_fields,
            when(has_content(col("line")), "field_count").otherwise("blank"),
        )
        .when(~is_ipv4(col("ip")), "bad_ip")
        .when(col("access_time").isNull(), "bad_time")
        .when(~is_normalized & query_string.has_invalid_escape(query), "bad_encoding")
        .when(
            ~query_string.has_parameter(params, "uid")
            | ~query_string.has_parameter(params, "en"),
            "missing_field",
        )
    )
    decoded_columns = {
        "event_date": utc_date(col("access_time")),
        **{
            column: query_string.get_parameter(params, name)
            for name, column in PARAMETER_COLUMNS.items()
        },
        "extra_params": query_string.get_parameter_map(
            params, except_for=list(PARAMETER_COLUMNS)
        ),
    }
    return (
        projections,
        struct("ip", "access_time", "params", reject_reason.alias("reject_reason")),
        decoded_columns,
    )
