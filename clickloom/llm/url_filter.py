"""Allow or block URLs by host and path, using the longest matching rule."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    concat,
    explode,
    lit,
    raise_error,
    regexp_extract,
    size,
    split,
    struct,
    substr,
    substring_index,
    translate,
    when,
)

from clickloom.llm.frames import restore_columns, set_aside
from clickloom.operators.lookup import Lookup

ALLOW, BLOCK = "allow", "block"
_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
# Precedence among matching rules: longest rule, then longest host, then block over allow.
_PRECEDENCE = ("length", "host_length", "verdict", "rule")


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` up to a `/`, `?` or `#`; empty if there is none."""
    return _ascii_lower(regexp_extract(coalesce(url, lit("")), _URL_PATTERN, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to a `?` or `#`."""
    return regexp_extract(coalesce(url, lit("")), _URL_PATTERN, 2)


def build_rule_table(
    spark: SparkSession, allow: Iterable[str] = (), block: Iterable[str] = ()
) -> DataFrame:
    """Build the rule table for `apply_url_rules` from rules such as `example.org/docs/`."""
    rules = [*((rule, ALLOW) for rule in allow), *((rule, BLOCK) for rule in block)]
    return spark.createDataFrame(rules, "rule string, verdict string")


@dataclass(slots=True)
class UrlTrie:
    """A trie of rules, keyed by host labels in reverse order and then by path segments."""

    labels: dict[str, UrlTrie] = field(default_factory=dict)
    segments: dict[str, UrlTrie] = field(default_factory=dict)
    # Rules ending at this node, keyed by the text after their last slash, which must be a prefix of the next segment.
    endings: dict[str, tuple] = field(default_factory=dict)
    longest_ending: int = -1

    def add(self, host: str, path: str, entry: tuple) -> None:
        """Insert a rule, keeping the maximum entry if the host and path are already present."""
        node, (*segments, last_segment) = self, path.split("/")
        for label in reversed(host.split(".")):
            node = node.labels.setdefault(label, UrlTrie())
        for segment in segments:
            node = node.segments.setdefault(segment, UrlTrie())
        node.endings[last_segment] = max(entry, node.endings.get(last_segment, entry))
        node.longest_ending = max(node.longest_ending, len(last_segment))

    def matches(self, host: str, path: str) -> Iterator[tuple]:
        """Yield the entries of all matching rules. Lookup time is independent of the number of rules."""
        host_node, segments = self, path.split("/")
        for label in reversed(host.split(".")):
            if (host_node := host_node.labels.get(label)) is None:
                return
            node = host_node
            for segment in segments:
                prefixes = (
                    segment[:length]
                    for length in range(min(len(segment), node.longest_ending) + 1)
                )
                yield from (
                    node.endings[prefix]
                    for prefix in prefixes
                    if prefix in node.endings
                )
                if (node := node.segments.get(segment)) is None:
                    break


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    url_col: str = "url",
    max_trie_rules: int = 200_000,
) -> DataFrame:
    """Add each URL's `host`, `path`, best matching `rule` (null if none) and `verdict` (`default` if none).

    `rules` has a `rule` column (a host plus a path prefix) and a `verdict` column (allow or block). Rules with a null
    are skipped, and any other verdict raises an error. A rule matches its host and all subdomains when the URL's path
    starts with its prefix. The longest match wins; ties go to the longer host and then to block.

    A URL that is null or lacks `://` has an empty host and path. Rows of any length are evaluated independently, so
    duplicates get the same result and empty input gives empty output. Output columns overwrite those of the same name.

    The rules are broadcast as a trie if there are at most `max_trie_rules` and they fit the broadcast limit.
    Otherwise, URLs are joined to the rules on domain, with the same result.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default must be {ALLOW} or {BLOCK}")
    rule_lookup = Lookup(_parse_rules(rules))
    urls = set_aside(pages, host=url_host(col(url_col)), path=url_path(col(url_col)))
    match_rules = (
        _match_with_trie
        if rule_lookup.is_small and rule_lookup.row_count <= max_trie_rules
        else _match_with_join
    )
    return restore_columns(
        match_rules(urls, rule_lookup),
        host=col("host"),
        path=col("path"),
        rule=col("best.rule"),
        verdict=coalesce("best.verdict", lit(default)),
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _parse_rules(rules: DataFrame) -> DataFrame:
    domain = _ascii_lower(substring_index("rule", "/", 1))
    verdict = col("verdict")
    verdict_error = raise_error(concat(lit("unknown verdict: "), verdict))
    return rules.dropna(subset=["rule", "verdict"]).select(
        domain.alias("domain"),
        substr("rule", F.length(domain) + 1).alias("prefix"),
        F.length("rule").alias("length"),
        F.length(domain).alias("host_length"),
        when(verdict.isin(ALLOW, BLOCK), verdict)
        .otherwise(verdict_error)
        .alias("verdict"),
        "rule",
    )


def _match_with_trie(urls: DataFrame, rules: Lookup) -> DataFrame:
    trie = UrlTrie()
    for domain, prefix, *entry in rules.table.select(
        "domain", "prefix", *_PRECEDENCE
    ).collect():
        trie.add(domain, prefix, tuple(entry))
    broadcast_trie = urls.sparkSession.sparkContext.broadcast(cloudpickle.dumps(trie))
    result_type = pa.struct([("verdict", pa.string()), ("rule", pa.string())])

    def find_longest_match(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        find_matches = cloudpickle.loads(broadcast_trie.value).matches
        for hosts, paths in batches:
            best = (
                max(matches, default=None)
                for matches in map(find_matches, hosts.to_pylist(), paths.to_pylist())
            )
            yield pa.array([entry and entry[-2:] for entry in best], result_type)

    return urls.withColumn(
        "best",
        arrow_udf(find_longest_match, "verdict string, rule string")("host", "path"),
    )


def _match_with_join(urls: DataFrame, rules: Lookup) -> DataFrame:
    max_depth = rules.table.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    domains = array_distinct(
        array(
            *(substring_index("host", ".", -depth) for depth in range(1, max_depth + 1))
        )
    )
    candidates = (
        urls.select("host", "path").distinct().withColumn("domain", explode(domains))
    )
    matches = rules.join(
        candidates, ["domain"], condition=col("path").startswith(col("prefix"))
    )
    best = Lookup(
        matches.groupBy("host", "path").agg(F.max(struct(*_PRECEDENCE)).alias("best"))
    )
    return best.join(urls, ["host", "path"], "left")
