"""Helpers for splitting, decoding and normalizing text sent by trackers."""

from __future__ import annotations

import re
import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    rtrim,
    split,
    substring_index,
    translate,
    trim,
    when,
)

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})"
_IPV4 = rf"\A{_OCTET}(?:\.{_OCTET}){{3}}\z"


def split_fields(text: Column, delimiter: str) -> Column:
    """Split text on a single-character delimiter, dropping trailing empty fields."""
    trimmed = when(text.endswith(delimiter), rtrim(text, lit(delimiter))).otherwise(
        text
    )
    return split(trimmed, re.escape(delimiter))


def has_content(text: Column) -> Column:
    """Return whether the text contains anything other than ASCII whitespace, or null for null input."""
    return text.rlike(r"\S")


def is_ipv4(text: Column) -> Column:
    """Return whether the text is four dot-separated octets of one to three digits, each at most 255."""
    return text.rlike(_IPV4)


def ipv4_to_long(text: Column) -> Column:
    """Convert a dotted-decimal IPv4 address to its unsigned integer value, or null if it is invalid."""
    ip_long = lit(0)
    for position in range(1, 5):
        octet = substring_index(substring_index(text, ".", position), ".", -1)
        ip_long = ip_long * 256 + octet.try_cast("bigint")
    return when(is_ipv4(text), ip_long)


def extract_page(url: Column) -> Column:
    """Strip the query string and fragment from a URL."""
    return substring_index(substring_index(url, "?", 1), "#", 1)


def extract_host(url: Column) -> Column:
    """Return the host of an HTTP(S) URL with ASCII letters lowercased, or an empty string if there is none."""
    host = regexp_extract(url, r"\Ahttps?://([^/:?#]*)", 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def normalize_search_term(keyword: Column) -> Column:
    """Lowercase and trim a keyword, collapsing each run of whitespace to a single space."""
    return trim(regexp_replace(lower(keyword), r"\s+", " "))
