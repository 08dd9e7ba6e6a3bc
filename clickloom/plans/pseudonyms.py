"""Pseudonymized event exports for analysts, without visitor cookies, full IP addresses or query strings."""

from __future__ import annotations

import hmac

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, sha2, substring_index, unhex, when

from clickloom.functions.text import extract_page
from clickloom.schema import LOCATION_KEY, UNKNOWN

MIN_SECRET_BYTES = 16
# SHA-256 block size and the HMAC inner and outer padding bytes (RFC 2104).
_HMAC_BLOCK_BYTES = 64
_INNER_PAD, _OUTER_PAD = 0x36, 0x5C


def pseudonymize(events: DataFrame, secret: bytes) -> DataFrame:
    """Replace cookies with tokens, IP addresses with their /24 `network`, and URLs with pages.

    A token is the HMAC-SHA256 of the cookie, using a per-column key derived from `secret`. Exports with the same secret
    can therefore be joined, and tokens cannot be brute-forced without it. Null and 'unknown' session ids are preserved
    so that report counts do not change.
    """
    if len(secret) < MIN_SECRET_BYTES:
        raise ValueError(f"the secret needs at least {MIN_SECRET_BYTES} bytes")
    is_dotted_quad = col("ip").rlike(r"\A[0-9]{1,3}(\.[0-9]{1,3}){3}\z")
    return events.select(
        "row_key",
        "access_time",
        "event_name",
        _hmac_sha256("uid", secret).alias("visitor_token"),
        when(col("sid") == UNKNOWN, UNKNOWN)
        .otherwise(_hmac_sha256("sid", secret))
        .alias("session_token"),
        when(is_dotted_quad, concat(substring_index("ip", ".", 3), lit(".0"))).alias(
            "network"
        ),
        *LOCATION_KEY,
        "platform",
        "product_id",
        extract_page(col("url")).alias("page"),
        extract_page(col("referrer")).alias("referrer_page"),
        "event_date",
    )


def export_pseudonymized(events: DataFrame, secret: bytes, path: str) -> DataFrame:
    """Write the pseudonymized events to a new folder, partitioned by `event_date`, and return them.

    The row key contains a hash of the cookie, so it is returned but never written.
    """
    export_df = pseudonymize(events, secret)
    export_df.drop("row_key").hint("rebalance", "event_date").write.partitionBy(
        "event_date"
    ).parquet(path)
    return export_df.drop("event_date")


def _hmac_sha256(column: str, secret: bytes) -> Column:
    key = hmac.digest(secret, column.encode(), "sha256").ljust(_HMAC_BLOCK_BYTES, b"\0")
    inner_key, outer_key = (
        lit(bytes(byte ^ pad for byte in key)) for pad in (_INNER_PAD, _OUTER_PAD)
    )
    return sha2(
        concat(
            outer_key, unhex(sha2(concat(inner_key, col(column).cast("binary")), 256))
        ),
        256,
    )
