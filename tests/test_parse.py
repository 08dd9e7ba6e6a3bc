"""Tests for log line parsing. The malformed lines are synthetic test data."""

from __future__ import annotations

import random
import re
from datetime import date
from urllib.parse import unquote_plus

import pytest
from pyspark.sql.functions import col

from clickloom.functions.query_string import get_parameter_map
from clickloom.ingest.parse import parse_events, parse_lines
from tests.support import make_df, make_log_line

REJECTION_REASON_CASES = {
    None: "blank",
    "": "blank",
    " \t\x0b": "blank",
    " ": "field_count",
    "10.0.0.1|1|h|": "field_count",
    "10.0.0.1|1|h|/g?en=e_l&uid=u|x": "field_count",
    "10.0.0.1|1|h|/g?en=e_l&uid=u||": None,
    "010.000.0.255|0000000000001||?en=e_l&uid=u": None,
    "::1|soon|h|/g": "bad_ip",
    "10.0.0.256|1|h|/g?en=e_l&uid=u": "bad_ip",
    "10.0.0.1\n|1|h|/g?en=e_l&uid=u": "bad_ip",
    "10.0.0.1|soon|h|/g?a=%": "bad_time",
    "10.0.0.1|１|h|/g?en=e_l&uid=u": "bad_time",
    "10.0.0.1|1|h|/g?en=e_l&uid=%zz": "bad_encoding",
    "10.0.0.1|1|h|/g?en=e_l&uid=u&a=%+1": "bad_encoding",
    "10.0.0.1|1|h|/g?en=e_l&uid=u&a=%=b": None,
    "10.0.0.1|1|h|/g?en=e_l": "missing_field",
    "10.0.0.1|1|h|/g?en=e_l&uid= ": "missing_field",
    "10.0.0.1|1|h|/g?en=e_l&%75id=%20": None,
}

PARAMETER_CASES = {
    "/g": {},
    "/g?": {},
    "/g?a=1?b=2": {},
    "/g?a=&=b&c": {},
    "/g?a=b=c": {},
    "/g?a=1?": {"a": "1"},
    "/g?a=1&a=": {"a": "1"},
    "/g?a=1&a=%": {"a": "1"},
    "/g?a=1&A=3&%61=2": {"a": "2", "A": "3"},
    "/g?a=b==": {"a": "b"},
    "/g?a+b=x+y%20z&a%20b=%2541": {"a b": "%41"},
    "/g?a%3D=x%26y%3Dz": {"a=": "x&y=z"},
    "/g?a=%20": {"a": " "},
    "/g?a=%E9%A6%96%FF&b=a": {"a": "首�", "b": "a"},
}


def parse_and_collect(spark, lines):
    parsed_df = parse_lines(make_df(spark, [(line,) for line in lines], "line string"))
    return {
        row.line: row
        for row in parsed_df.withColumn(
            "params", get_parameter_map(col("params"))
        ).collect()
    }


def parse_reference_parameters(request):
    def split(text, delimiter):
        return text.rstrip(delimiter).split(delimiter)

    url_parts = split(request, "?")
    pairs = (
        [split(pair, "=") for pair in url_parts[1].split("&")]
        if len(url_parts) == 2
        else []
    )
    valid_pairs = [
        pair
        for pair in pairs
        if len(pair) == 2
        and all(
            part.strip() and not re.search("%(?![0-9A-Fa-f]{2})", part) for part in pair
        )
    ]
    return {unquote_plus(name): unquote_plus(value) for name, value in valid_pairs}


def test_reject_reason_is_first_failed_validation(spark):
    assert {
        line: row.reject_reason
        for line, row in parse_and_collect(spark, REJECTION_REASON_CASES).items()
    } == REJECTION_REASON_CASES


def test_parameters_are_split_before_decoding(spark):
    rows = parse_and_collect(spark, [f"-|-|-|{request}" for request in PARAMETER_CASES])
    assert {
        request: rows[f"-|-|-|{request}"].params for request in PARAMETER_CASES
    } == PARAMETER_CASES


def test_random_query_strings_match_reference_parser(spark):
    rng = random.Random(7)
    tokens = [
        "a=",
        "b=",
        "&",
        "&",
        "a",
        "1",
        "=",
        " ",
        "+",
        "%",
        "%61",
        "%3D",
        "%26",
        "%C3%A9",
        "%FF",
        "é",
        "*",
        "?",
    ]
    requests = {
        "/g?" + "".join(rng.choices(tokens, k=rng.randrange(12))) for _ in range(5_000)
    }
    rows = parse_and_collect(spark, [f"-|-|-|{request}" for request in requests])
    for request in requests:
        assert rows[f"-|-|-|{request}"].params == parse_reference_parameters(
            request
        ), request


@pytest.mark.parametrize("ending", ["", "&untidy"])
def test_long_line_is_parsed_without_truncation(spark, ending):
    line = make_log_line(tt="é" * 100_000) + "&a=1" * 50_000 + "&sid=last" + ending
    (row,) = (
        parse_events(make_df(spark, [(line,)], "line string")).drop("params").collect()
    )
    assert (row.title, row.sid, row.extra_params) == ("é" * 100_000, "last", {"a": "1"})


def test_query_parameters_do_not_override_server_fields(spark):
    line = make_log_line(1_556_095_899_547, "10.0.1.7") + "&ip=1.1.1.1&access_time=5"
    (row,) = parse_events(make_df(spark, [(line,)], "line string")).collect()
    assert (row.ip, row.access_time, row.event_date) == (
        "10.0.1.7",
        1_556_095_899_547,
        date(2019, 4, 24),
    )
    assert row.extra_params == {"ip": "1.1.1.1", "access_time": "5"}
