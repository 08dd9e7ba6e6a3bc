"""Tests for per-host boilerplate line removal."""

from __future__ import annotations

from pyspark.sql.functions import col

from clickloom.llm.boilerplate import drop_boilerplate
from clickloom.llm.url_filter import url_host
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    by_id,
    documents,
    uses_python_workers,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows


def test_drops_line_only_on_hosts_where_it_exceeds_threshold(
    spark, spark_without_broadcast
):
    cases = {
        "https://a.example/0": ("menu\nhalf\nfirst\n\nmenu", "half\nfirst\n"),
        "https://A.example/1": (" menu\r\nhalf\n\nsecond", "half\n\nsecond"),
        "https://a.example/2": ("menu", ""),
        "https://a.example/3": ("own\n\nown\nown\nMenu", "own\n\nown\nown\nMenu"),
        "https://b.example/0": ("menu\nb", "menu\nb"),
        "https://b.example/1": ("menu", "menu"),
        "https://b.example/2": (None, None),
        "https://b.example/3": ("", ""),
        "https://lonely.example/": ("menu", "menu"),
    }
    for session in (spark, spark_without_broadcast):
        pages = make_df(
            session,
            [(url, text) for url, (text, _) in cases.items()],
            "url string, body string",
        )
        cleaned = drop_boilerplate(
            pages, url_host(col("url")), 0.5, min_pages=2, page_id="url", text="body"
        )
        assert dict(collect_sorted_rows(cleaned, "url", "body")) == {
            url: text for url, (_, text) in cases.items()
        }
        assert not uses_python_workers(cleaned)


def test_handles_nulls_duplicate_rows_and_conflicting_columns(spark):
    rows = [
        (1, "x\ny", None),
        (1, "x\ny", None),
        (1, "z\nx", None),
        (None, "q\nr\nx", None),
        (5, "x", "other"),
    ]
    docs = with_conflicting_columns(
        make_df(spark, rows, DOCUMENT_SCHEMA), "host", "lines", "dropped", "n_lines"
    )
    cleaned = drop_boilerplate(docs, "source", 0.5, min_pages=2)
    expected = [
        (None, "q\nr", 3, 1),
        (1, "y", 2, 1),
        (1, "y", 2, 1),
        (1, "z", 2, 1),
        (5, "x", 1, 0),
    ]
    assert (
        collect_sorted_rows(cleaned, "doc_id", "text", "n_lines", "n_dropped")
        == expected
    )
    assert set(collect_sorted_rows(cleaned, "host", "lines", "dropped")) == {
        ("host", "lines", "dropped")
    }


def test_handles_very_long_pages_and_empty_input(spark):
    boilerplate = "\n".join(map(str, range(100_000)))
    cleaned = drop_boilerplate(
        documents(spark, [f"{boilerplate}\nend", f"start\n{boilerplate}"]),
        "source",
        0.5,
        min_pages=2,
    )
    assert [(row.text, row.n_dropped) for row in by_id(cleaned)] == [
        ("end", 100_000),
        ("start", 100_000),
    ]
    assert drop_boilerplate(documents(spark, []), "source").count() == 0
