"""Incremental secret scanning across all file versions, never running the same rule on the same content twice.

A text is identified by its SHA-256 (its blob) and a rule by a hash of its definition (its version). The ledger records
which rule versions have scanned each blob and what they found. Only new or edited rules are backfilled over existing
blobs, and a new blob is scanned once, however many paths and revisions contain it. The ledger stores offsets, never
the secrets themselves.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    element_at,
    flatten,
    inline,
    inline_outer,
    length,
    lit,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from clickloom.llm.frames import restore_columns, set_aside
from clickloom.operators.lookup import Lookup
from clickloom.runtime import shuffle_cleanup
from clickloom.storage.table import Table

_LEDGER_SCHEMA = "blob string, rules array<string>, findings array<struct<rule: string, start: bigint, end: bigint>>"


@dataclass(frozen=True)
class SecretRule:
    """Detection rule: leftmost non-overlapping matches of `pattern` with at least `min_length` characters in `group`.

    The pattern is a Java regular expression and must not match the empty string. Each span covers the whole match.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition changes."""
        return f"{self.kind}@{hashlib.sha256(json.dumps(astuple(self)).encode()).hexdigest()[:12]}"


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
CORE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
# Documented formats of common keys and tokens.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]{1,31}-----)?",
    ),
    SecretRule("github_token", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google_key", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule(
        "web_token",
        r"eyJ(?<![A-Za-z0-9_-]eyJ)[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}",
    ),
    SecretRule("url_login", r"://[^\s:/@]++:[^\s/@]++@"),
)
DEFAULT_RULES = CORE_RULES + FORMAT_RULES


class SecretLedger:
    """The scan ledger at `path`, scoped to the given rules. Updates are atomic."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: Sequence[SecretRule] = DEFAULT_RULES,
    ):
        if not rules:
            raise ValueError("give at least one rule")
        self.table = Table(spark, path, _LEDGER_SCHEMA)
        self.rules = list(dict.fromkeys(rules))
        self._versions = lit([rule.version for rule in self.rules])

    def scan(self, files_df: DataFrame, text_col: str = "text") -> DataFrame:
        """Update the ledger and return the findings for all rows."""
        self.update(files_df, text_col)
        return self.findings(files_df, text_col)

    def update(self, files_df: DataFrame, text_col: str = "text") -> int:
        """Scan the (blob, rule version) pairs missing from the ledger and return the number of blobs scanned."""
        content = coalesce(col(text_col), lit(""))
        blobs_df = files_df.select(
            _content_hash(text_col).alias("blob"), content.alias("text")
        )
        scanned_df = (
            self.table.read()
            .groupBy("blob")
            .agg(flatten(collect_list("rules")).alias("seen"))
        )
        pending_rules = coalesce(array_except(self._versions, "seen"), self._versions)
        scan_status_df = (
            blobs_df.select("blob").distinct().join(scanned_df, "blob", "left")
        )
        with shuffle_cleanup(files_df.sparkSession):
            pending = Lookup(
                scan_status_df.select("blob", pending_rules.alias("rules")).filter(
                    size("rules") > 0
                )
            )
            if pending.row_count:
                # Both branches shuffle the texts once, after map-side deduplication.
                if pending.is_small:
                    to_scan_df = pending.join(blobs_df, ["blob"]).dropDuplicates(
                        ["blob"]
                    )
                else:
                    to_scan_df = blobs_df.dropDuplicates(["blob"]).join(
                        pending.table, "blob"
                    )
                self.table.append(self._search(to_scan_df), rebalance=False)
        return pending.row_count

    def findings(self, files_df: DataFrame, text_col: str = "text") -> DataFrame:
        """Add each row's `blob` and its `spans` from the ledger, overwriting existing columns with those names.

        A span has a `kind`, `start` and exclusive `end`, as zero-based code point offsets. Spans are sorted by start,
        then by rule order. Texts are scanned in full; null is treated as empty and has no spans. Paths, revisions and
        other columns pass through unchanged and may contain nulls or duplicates. Empty input gives empty output.
        """
        findings_df = self.table.read().select("blob", inline("findings"))
        ranked_df = findings_df.withColumn(
            "rank", array_position(self._versions, col("rule"))
        ).filter(col("rank") > 0)
        kind = element_at(
            lit([rule.kind for rule in self.rules]), col("rank").cast("int")
        )
        sorted_spans = sort_array(
            collect_set(struct("start", "rank", "end", kind.alias("kind")))
        )
        spans = transform(
            sorted_spans,
            lambda span: struct(
                *(span[key].alias(key) for key in ("kind", "start", "end"))
            ),
        )
        spans_by_blob = Lookup(ranked_df.groupBy("blob").agg(spans.alias("spans")))
        joined_df = spans_by_blob.join(
            set_aside(files_df, blob=_content_hash(text_col)), ["blob"], "left"
        )
        return restore_columns(
            joined_df, blob=col("blob"), spans=coalesce("spans", array())
        )

    def _search(self, blobs_df: DataFrame) -> DataFrame:
        """Scan each blob's `text` with its pending `rules` and return ledger rows. A blob's rows stay in one task."""
        matches = concat(*(_find_rule_matches(rule) for rule in self.rules))
        matches_df = blobs_df.select("blob", "rules", inline_outer(matches))
        end_offset = F.sum("advance").over(
            Window.partitionBy("blob", "rule").orderBy("number")
        )
        finding = struct("rule", (col("end") - col("length")).alias("start"), "end")
        grouped = matches_df.withColumn("end", end_offset).groupBy("blob", "rules")
        return grouped.agg(collect_list(when(col("passes"), finding)).alias("findings"))


def _content_hash(text_col: str) -> Column:
    return sha2(coalesce(col(text_col), lit("")), 256)


def _find_rule_matches(rule: SecretRule) -> Column:
    """Return the rule's matches if it is pending, each with its end offset relative to the previous match's end."""
    text, pattern = col("text"), lit(rule.pattern)
    parts = arrays_zip(
        regexp_extract_all(text, pattern, 0).alias("match"),
        regexp_extract_all(text, pattern, rule.group).alias("value"),
        split(text, pattern).alias("gap"),
    )

    def build_match_struct(part: Column, index: Column) -> Column:
        return struct(
            lit(rule.version).alias("rule"),
            index.alias("number"),
            length(part["match"]).alias("length"),
            (length(part["gap"]) + length(part["match"])).alias("advance"),
            (length(part["value"]) >= rule.min_length).alias("passes"),
        )

    should_extract = array_contains("rules", rule.version) & text.rlike(rule.pattern)
    return when(should_extract, transform(parts, build_match_struct)).otherwise(array())
