"""URL query string parsing.

A pair is well-formed if it splits on `=` into a non-blank name and value. Malformed pairs and pairs with an invalid
`%` escape are ignored. If a name is repeated, its last value is used.

Nearly all query strings are already normalized, which a single regex can detect. Only the rest are parsed pair by
pair, and values are decoded on demand.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_join,
    array_position,
    concat,
    exists,
    forall,
    get,
    lit,
    map_from_entries,
    replace,
    reverse,
    size,
    split,
    struct,
    transform,
    try_url_decode,
    url_encode,
)

from clickloom.functions.text import has_content, split_fields

_VALID_VALUE_PATTERN = r"(?!\s|&|\z)[^&=%]*(?:%\p{XDigit}\p{XDigit}[^&=%]*)*+"
_NORMALIZED_QUERY_PATTERN = rf"\A(?:\w+={_VALID_VALUE_PATTERN}(?:&|\z))*+\z"
_INVALID_ESCAPE_PATTERN = r"%(?!\p{XDigit}{2})"


def is_normalized(query: Column) -> Column:
    """Return whether `normalize_query` can be skipped: all pairs are well-formed with plain names and valid escapes."""
    return query.rlike(_NORMALIZED_QUERY_PATTERN)


def normalize_query(query: Column) -> Column:
    """Drop invalid pairs from a query string and canonicalize the URL encoding of parameter names."""

    def normalize_pair(parts: Column) -> Column:
        return concat(url_encode(try_url_decode(parts[0])), lit("="), parts[1])

    return array_join(
        transform(
            F.filter(
                _well_formed_pairs(query),
                lambda parts: ~_pair_has_invalid_escape(parts),
            ),
            normalize_pair,
        ),
        "&",
    )


def has_invalid_escape(query: Column) -> Column:
    """Return whether any well-formed pair contains a `%` that is not followed by two hexadecimal digits."""
    return exists(_well_formed_pairs(query), _pair_has_invalid_escape)


def tokenize(normalized_query: Column) -> Column:
    """Split a normalized query string into lookup tokens, reversed so that each value precedes its `name=` token."""
    return reverse(split(replace(normalized_query, lit("="), lit("=&")), "&"))


def has_parameter(tokens: Column, name: str) -> Column:
    """Return whether the parameter is present. `name` must not require URL encoding."""
    return array_contains(tokens, f"{name}=")


def get_parameter(tokens: Column, name: str) -> Column:
    """Return the decoded value for a URL-safe `name`, or null if absent. Invalid UTF-8 bytes become U+FFFD."""
    return _decode_value(tokens, lit(f"{name}="))


def get_parameter_map(tokens: Column, except_for: Sequence[str] = ()) -> Column:
    """Return a map of decoded parameter names to values, excluding the URL-safe names in `except_for`."""
    excluded_names = lit([f"{name}=" for name in except_for]).cast("array<string>")
    names = array_except(
        F.filter(tokens, lambda token: token.endswith("=")), excluded_names
    )
    return map_from_entries(
        transform(
            names,
            lambda name: struct(
                try_url_decode(replace(name, lit("="))), _decode_value(tokens, name)
            ),
        )
    )


def _decode_value(tokens: Column, name_token: Column) -> Column:
    return try_url_decode(
        get(tokens, array_position(tokens, name_token).cast("int") - 2)
    )


def _well_formed_pairs(query: Column) -> Column:
    pairs = transform(split(query, "&"), lambda pair: split_fields(pair, "="))
    return F.filter(
        pairs, lambda parts: (size(parts) == 2) & forall(parts, has_content)
    )


def _pair_has_invalid_escape(parts: Column) -> Column:
    return exists(parts, lambda part: part.rlike(_INVALID_ESCAPE_PATTERN))
