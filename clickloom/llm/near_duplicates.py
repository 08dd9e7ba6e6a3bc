"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles.

1. Documents with identical shingle sets collapse into one node with their minimum id, so duplicates add no more work.
2. An LSH forest generates candidate pairs, which are verified on the full sets and merged into connected components.
3. Oversized regions of the forest are not compared exhaustively. This is safe if the whole region is in one component.
   For nodes in regions that span components, an exact prefix filter finds all remaining cross-component edges.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    explode,
    when,
    xxhash64,
)

from clickloom.llm.arrays import (
    hash_rows,
    lengths_to_offsets,
    concat_ranges,
    reduce_runs,
    mix64,
)
from clickloom.llm.batches import Words, apply_text_udf
from clickloom.llm.frames import restore_columns, set_aside
from clickloom.llm.lsh_forest import LshForest
from clickloom.llm.set_links import (
    verify_candidate_pairs,
    filter_cross_group_keys,
    links_between_groups,
    parity_bitmaps,
)
from clickloom.operators.graph import coarsen, connected_components
from clickloom.operators.lookup import Lookup
from clickloom.runtime import shuffle_cleanup, materialize

# Two independent sums over a set's hashes, which together form its fingerprint.
_DIGEST_COLUMNS = ["sum", "scrambled_sum"]
# Small enough for a chunk's hashes to stay in the CPU cache across all permutations.
_SIGNATURE_CHUNK_BYTES = 2**20


def near_duplicate_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss: float = 1e-6,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the component's minimum id) and `kept` for each input row.

    Two documents match if the Jaccard similarity of their shingle sets is at least `threshold`, and matches are grouped
    transitively. There are no false positives, and a pair exactly at the threshold is missed with probability at most
    `miss`. A shingle set holds the 64-bit hashes of the distinct shingles of the whole ASCII-lowercased text. A text
    shorter than `shingle_words` has one shingle.

    Texts that are null or have no words have no shingles and never match. Rows with a null id never match and are kept.
    Ids are integers; rows with the same id share their matches, so duplicate rows get identical results. Other columns
    are ignored, and empty input gives an empty result.
    """
    if shingle_words < 1 or not 0.3 <= threshold <= 1 or not 0 < miss < 1:
        raise ValueError(
            "shingle_words must be at least 1, threshold from 0.3 to 1, and miss between 0 and 1"
        )
    min_similarity = Fraction(threshold).limit_denominator(10_000)
    forest = LshForest(min_similarity, miss)
    texts = docs.select(col(doc_id).cast("long").alias("node"), col(text).alias("text"))
    with shuffle_cleanup(docs.sparkSession):
        signatures = materialize(_compute_signatures(texts, shingle_words, forest))
        is_matchable = col("node").isNotNull() & (col("size") > 0)
        aggregations = [F.min("node").alias("node"), count("*").alias("copies")]
        nodes = materialize(
            signatures.where(is_matchable)
            .groupBy(*_DIGEST_COLUMNS, "size", "signature")
            .agg(*aggregations)
        )

        candidates, open_regions = forest.search(nodes)
        endpoints = candidates.select(explode(array("source", "target")).alias("node"))
        candidate_nodes = Lookup(
            endpoints.union(open_regions.select("node")).distinct()
        )
        sets = materialize(
            _compute_shingle_sets(
                candidate_nodes.join(texts, ["node"], "left_semi").distinct(),
                shingle_words,
            )
        )
        components = _assign_components(
            verify_candidate_pairs(candidates, sets, min_similarity),
            candidate_nodes.table,
        )

        cross_group_regions = filter_cross_group_keys(
            components.join(open_regions, ["node"]), "region"
        )
        unresolved_nodes = Lookup(
            cross_group_regions.select("node", "group").distinct()
        )
        groups = components.table
        if unresolved_nodes.row_count:
            missed_edges = links_between_groups(
                unresolved_nodes.join(sets, ["node"]), min_similarity
            )
            merged = Lookup(connected_components(coarsen(missed_edges, components)))
            joined = merged.join(groups, ["group"], "left", rename={"node": "group"})
            groups = joined.select(
                "node", coalesce("component", "group").alias("group")
            )

        min_ids = Lookup(
            groups.groupBy("group").agg(F.min("node").alias("first"))
        ).join(groups, ["group"])
        possible_duplicates = nodes.join(min_ids, "node", "left").where(
            (col("copies") > 1) | col("first").isNotNull()
        )
        min_id_by_digest = Lookup(
            possible_duplicates.select(
                *_DIGEST_COLUMNS, coalesce("first", "node").alias("first")
            )
        )
    component = coalesce(when(is_matchable, col("first")), "node")
    return min_id_by_digest.join(
        signatures.drop("signature"), _DIGEST_COLUMNS, "left"
    ).select(
        col("node").alias("doc_id"),
        col("size").alias("n_shingles"),
        component.alias("component_id"),
        component.eqNullSafe(col("node")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options
) -> DataFrame:
    """Keep the row with the minimum id in each component from `near_duplicate_components`, preserving all columns.

    Rows with the same id and text are deduplicated. Rows with a null id are always kept.
    """
    components = near_duplicate_components(docs, doc_id=doc_id, text=text, **options)
    keep_flags = components.groupBy("doc_id").agg(
        bool_and("kept").alias("kept"), count("*").alias("copies")
    )
    duplicate_ids = Lookup(
        keep_flags.where(~col("kept") | (col("copies") > 1)), repeated=count_if("kept")
    )
    keyed = set_aside(docs, doc_id=col(doc_id), content=xxhash64(text))
    unique_docs = restore_columns(duplicate_ids.join(keyed, ["doc_id"], "left_anti"))
    if not duplicate_ids.measured["repeated"]:
        return unique_docs
    return unique_docs.union(
        restore_columns(
            duplicate_ids.join(keyed, ["doc_id"])
            .where("kept")
            .dropDuplicates(["doc_id", "content"])
        )
    )


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's distinct shingle hashes, and the number of hashes per text."""
    words = Words.of(pc.ascii_lower(texts))
    # Zero-pad short texts so that they produce one shingle.
    padding = np.where(
        words.lengths > 0, np.maximum(shingle_words - words.lengths, 0), 0
    )
    hashes = np.insert(
        words.vocabulary_hashes()[words.codes],
        np.repeat(np.cumsum(words.lengths), padding),
        0,
    )
    counts = np.maximum(words.lengths + padding - shingle_words + 1, 0)
    starts = concat_ranges(lengths_to_offsets(words.lengths + padding)[:-1], counts)
    text_indices = np.repeat(np.arange(len(texts)), counts)
    shingles = hash_rows([hashes[starts + offset] for offset in range(shingle_words)])
    is_first_occurrence = ~pd.Index(hash_rows([text_indices, shingles])).duplicated()
    return shingles[is_first_occurrence], np.bincount(
        text_indices[is_first_occurrence], minlength=len(texts)
    )


def _compute_signatures(
    texts: DataFrame, shingle_words: int, forest: LshForest
) -> DataFrame:
    def compute_chunk_signatures(chunk: pa.Array) -> dict:
        hashes, sizes = shingle_sets(chunk, shingle_words)
        sums = (
            reduce_runs(np.add, values, sizes).view(np.int64)
            for values in (hashes, mix64(hashes))
        )
        return dict(
            zip(_DIGEST_COLUMNS, sums), size=sizes, signature=forest.sign(hashes, sizes)
        )

    signature = apply_text_udf(
        "text",
        compute_chunk_signatures,
        "sum long, scrambled_sum long, size long, signature binary",
        _SIGNATURE_CHUNK_BYTES,
    )
    return texts.select("node", signature.alias("signed")).select("node", "signed.*")


def _compute_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    def compute_chunk_shingles(chunk: pa.Array) -> dict:
        hashes, sizes = shingle_sets(chunk, shingle_words)
        shingles = pa.ListArray.from_arrays(
            lengths_to_offsets(sizes), hashes.view(np.int64)
        )
        return {"shingles": shingles, "parities": parity_bitmaps(hashes, sizes)}

    shingle_set = apply_text_udf(
        "text", compute_chunk_shingles, "shingles array<long>, parities array<long>"
    ).alias("set")
    return texts.select("node", xxhash64("text").alias("variant"), shingle_set).select(
        "node", "variant", "set.*"
    )


def _assign_components(edges: DataFrame, nodes: DataFrame) -> Lookup:
    """Map every `node` to its connected component, `group`. An isolated node is its own group."""
    joined = nodes.join(connected_components(edges), "node", "left")
    return Lookup(joined.select("node", coalesce("component", "node").alias("group")))
