"""Mix sources to target weights by sampling fixed-length blocks of words.

Each source's documents are concatenated and split into blocks. Every output shard samples how many blocks to take from
each source. A source's draws are numbered consecutively across shards and mapped through a pseudorandom permutation of
its block indexes, so each epoch samples without replacement. The blocks are then joined by index. All randomness comes
from seeded hashes, so results are deterministic across reruns, task retries and partitionings.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    explode_outer,
    flatten,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    regexp_extract_all,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from clickloom.llm.frames import (
    WORD_PATTERN,
    null_safe_key,
    restore_columns,
    set_aside,
    with_offsets,
    words,
)
from clickloom.operators.lookup import Lookup
from clickloom.runtime import materialize, get_shuffle_partitions

SHUFFLE_ROUNDS = 48
# Each source is hashed into buckets (cells) of about `_CELL_DOCUMENTS` documents to compute offsets.
# `_SECTORS` is the minimum target number of bins for the range join that assigns samples to sources.
_CELL_DOCUMENTS = 64
_MAX_CELLS = 2**20
_SECTORS = 1024


def permute(index: Column, size: Column, key: Column) -> Column:
    """Map `index` through a pseudorandom permutation of 0 to `size` - 1, determined by `key`.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which needs no lookup table and works for any size.
    """

    def swap_or_not(position: Column, round_number: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_number), size) - position, size)
        return when(
            xxhash64(key, round_number, greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return aggregate(
        sequence(lit(1), lit(SHUFFLE_ROUNDS)), index.cast("long"), swap_or_not
    )


class SourceMix:
    """A data mixture with `volume` times the word count of `docs`, allocated across sources by `weights`.

    `weights` is either a mapping by source, with unlisted sources defaulting to 0, or a list that is cycled over the
    sources in code point order. Each source is capped at `max_epochs` epochs, and any shortfall is redistributed to the
    others by weight. A source's word count differs from its target by less than two blocks. Only a source's last block
    can be partial.

    A null source is valid and sorts last. Null texts have no words, texts without words are never sampled, and long
    texts span multiple blocks. Rows are deduplicated on id, source and text; ids may otherwise be duplicated or null.
    Empty input gives an empty mix.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Mapping[str | None, float] | Sequence[float],
        volume: float = 1.0,
        max_epochs: int = 1,
        block_words: int = 128,
        shard_blocks: int = 4096,
        seed: int = 0,
        doc_id: str = "doc_id",
        source: str = "source",
        text: str = "text",
    ):
        weight_values = list(
            weights.values() if isinstance(weights, Mapping) else weights
        )
        if (
            not weight_values
            or min(*weight_values, volume) < 0
            or min(max_epochs, block_words, shard_blocks) < 1
        ):
            raise ValueError(
                "give weights and a volume of 0 or more, and epochs, blocks and shards of 1 or more"
            )
        self._block_words = block_words
        self._shard_blocks = shard_blocks
        self._seed = lit(seed)
        self._text = text
        doc_key = null_safe_key(doc_id, xxhash64(source, isnull(source), text))
        word_count = F.size(words(col(text))).cast("long")
        doc_sizes = docs.select(doc_key, null_safe_key(source), word_count).toDF(
            "document", "origin", "size"
        )
        doc_sizes = materialize(doc_sizes.distinct())
        # Cast to the materialized key's exact type so that deduplication and the join share one shuffle of the texts.
        keyed = set_aside(
            docs, document=doc_key.cast(doc_sizes.schema["document"].dataType)
        )
        self._rows = keyed.dropDuplicates(["document"]).withColumn(
            "text", col("row")[text]
        )
        totals = doc_sizes.groupBy("origin").agg(
            F.sum("size").alias("source_size"), count("*").alias("documents")
        )
        self._sources = Lookup(
            self._quotas(_targets(totals, weights, volume, max_epochs))
        )

        num_cells = least(ceil(col("documents") / _CELL_DOCUMENTS), lit(_MAX_CELLS))
        cell = pmod(xxhash64(self._seed, "document"), num_cells)
        bucketed = self._sources.join(doc_sizes, ["origin"]).select(
            "document", "number", "size", cell.alias("cell")
        )
        self._placed = materialize(
            with_offsets(bucketed, ["number"], ["cell"], "document", col("size")).drop(
                "cell"
            )
        )

    def usage(self) -> DataFrame:
        """Return each document's `doc_id`, `size`, words `taken`, `source`, and that source's `source_size` and `target`."""
        sampled_words = (
            self._taken_pieces().groupBy("document").agg(F.sum("length").alias("taken"))
        )
        return self._sources.join(
            self._placed.join(sampled_words, "document", "left"), ["number"]
        ).select(
            col("document.part0").alias("doc_id"),
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
            col("origin.part0").alias("source"),
        )

    def blocks(self) -> DataFrame:
        """Return training sequences: `shard`, `slot` within it, `source`, `epoch`, `block`, `doc_ids` and `tokens`."""
        texts = self._rows.select("document", "text").join(self._placed, "document")
        segments_with_tokens = transform(
            self._pieces(),
            lambda segment: segment.withField(
                "tokens", F.slice("words", segment.first + 1, segment.length)
            ),
        )
        tokenized = texts.withColumn("words", words(col("text")))
        segments = tokenized.select(
            "number",
            "offset",
            col("document.part0").alias("doc_id"),
            inline(segments_with_tokens),
        )
        sorted_segments = sort_array(collect_list(struct("offset", "doc_id", "tokens")))
        packed = segments.groupBy("number", "block").agg(sorted_segments.alias("parts"))
        slot = (
            row_number().over(
                Window.partitionBy("shard").orderBy(
                    xxhash64(self._seed, "number", "draw")
                )
            )
            - 1
        )
        sampled_blocks = (
            self._draws()
            .withColumn("slot", slot)
            .join(_force_shuffle_join(packed), ["number", "block"])
        )
        content_columns = [
            col("parts.doc_id").alias("doc_ids"),
            flatten("parts.tokens").alias("tokens"),
        ]
        return sampled_blocks.select(
            "shard",
            "slot",
            col("origin.part0").alias("source"),
            "epoch",
            "block",
            *content_columns,
        )

    def documents(self) -> DataFrame:
        """Return the mix in the input schema, with one row per document for each epoch that samples any of it.

        If an epoch samples only some of a document's blocks, the text keeps just those words and their trailing whitespace.
        """
        sorted_segments = sort_array(collect_list(struct("first", "length")))
        doc_epochs = (
            self._taken_pieces()
            .groupBy("document", "size", "epoch")
            .agg(sorted_segments.alias("stretches"))
        )
        sampled_words = aggregate(
            "stretches", lit(0), lambda acc, segment: acc + segment.length
        )
        sampled_docs = self._rows.join(doc_epochs, "document")
        words_with_whitespace = regexp_extract_all(
            "text", lit(rf"{WORD_PATTERN}[\x20\x09-\x0D]*"), 0
        )
        tokenized = sampled_docs.withColumn(
            "words", when(sampled_words < col("size"), words_with_whitespace)
        )
        slices = transform(
            "stretches",
            lambda segment: F.slice("words", segment.first + 1, segment.length),
        )
        text = when(col("words").isNull(), col("text")).otherwise(
            array_join(flatten(slices), "")
        )
        return restore_columns(tokenized, **{self._text.lower(): text})

    def shard_counts(self) -> DataFrame:
        """Return the block `count` and `first` draw index for each `shard` and source `number`.

        Each slot samples a source in proportion to its quota, so a shard's counts are multinomial. Draws beyond a
        source's quota are discarded, and one extra final shard fills the remaining quota of undersampled sources.
        """
        sources = self._sources.table
        spark = self._rows.sparkSession
        num_slots = sources.agg(F.sum("quota")).first()[0] or 0
        bin_width = num_slots // max(_SECTORS, self._sources.row_count) + 1
        sample = col("ticket")
        low = col("quota_end") - col("quota")
        high = col("quota_end") - 1
        bins = sequence(_div(low, bin_width), _div(high, bin_width))
        source_bins = sources.filter("quota > 0").select(
            "number", "quota", "quota_end", explode(bins).alias("sector")
        )
        samples = spark.range(
            num_slots, numPartitions=get_shuffle_partitions(spark)
        ).select(
            _div(col("id"), self._shard_blocks).alias("shard"),
            pmod(xxhash64(self._seed, "id"), lit(max(num_slots, 1))).alias("ticket"),
        )
        assignments = Lookup(source_bins).join(
            samples.withColumn("sector", _div(sample, bin_width)),
            ["sector"],
            condition=sample.between(low, high),
        )
        final_shard = sources.select(
            lit(-(-num_slots // self._shard_blocks)), "number", "quota", "quota"
        )
        counts = (
            assignments.groupBy("shard", "number", "quota").count().union(final_shard)
        )
        first_draw = F.sum("count").over(
            Window.partitionBy("number").orderBy("shard")
        ) - col("count")
        capped_count = least("count", col("quota") - col("first")).alias("count")
        return (
            counts.withColumn("first", first_draw)
            .select("shard", "number", "first", capped_count)
            .filter(col("count") > 0)
        )

    def _quotas(self, sources: DataFrame) -> DataFrame:
        """Add each source's number of `blocks`, the `quota` of draws for its target, and the cumulative `quota_end`."""
        num_blocks = _div(col("source_size") + self._block_words - 1, self._block_words)
        quota = coalesce(
            F.round(try_divide("target", "source_size") * num_blocks).cast("long"),
            lit(0),
        )
        with_quotas = sources.withColumns({"blocks": num_blocks, "quota": quota})
        return with_quotas.withColumn(
            "quota_end", F.sum("quota").over(Window.orderBy("number"))
        )

    def _draws(self) -> DataFrame:
        """Map each `draw` to a `block`, using a separate permutation for each source and `epoch`."""
        counts = self._sources.join(self.shard_counts(), ["number"])
        repartitioned = counts.repartition(
            get_shuffle_partitions(counts.sparkSession), "shard", "number"
        )
        draws = repartitioned.withColumn(
            "draw", explode(sequence("first", col("first") + col("count") - 1))
        )
        draw, num_blocks = col("draw"), col("blocks")
        epoch = _div(draw, num_blocks)
        keyed = draws.withColumns(
            {"epoch": epoch, "key": xxhash64(self._seed, "origin", epoch)}
        )
        # Explode a single-element array so that the optimizer doesn't recompute the index for the join's null check.
        block = explode_outer(array(permute(draw % num_blocks, num_blocks, col("key"))))
        return keyed.select(
            "shard", "number", "origin", "draw", "epoch", block.alias("block")
        )

    def _pieces(self) -> Column:
        """Split a document at block boundaries into segments: `block`, `first` word in the document, and `length`."""
        offset = col("offset")
        end = col("offset") + col("size")
        block_words = self._block_words

        def build_segment(block: Column) -> Column:
            start = greatest(offset, block * block_words)
            first = start - offset
            length = least(end, (block + 1) * block_words) - start
            return struct(
                block.alias("block"),
                first.cast("int").alias("first"),
                length.cast("int").alias("length"),
            )

        return when(
            end > offset,
            transform(
                sequence(_div(offset, block_words), _div(end - 1, block_words)),
                build_segment,
            ),
        )

    def _taken_pieces(self) -> DataFrame:
        segments = self._placed.select(
            "document", "number", "size", inline(self._pieces())
        )
        return segments.join(_force_shuffle_join(self._draws()), ["number", "block"])


def _force_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint that a join with `df` should be a sort-merge join.

    The planner estimates the size of draws and segments from the counts and documents they are exploded from. Without
    the hint, it would choose a broadcast join and collect a row for every block in the corpus.
    """
    return df.hint("merge")


def _div(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _targets(
    totals: DataFrame, weights: Mapping | Sequence, volume: float, max_epochs: int
) -> DataFrame:
    """Number the sources and compute each one's `target`. The unpartitioned windows only see one row per source.

    Uses water-filling: sources saturate in order of capacity per unit weight. For each source, assuming that all
    earlier ones are saturated gives a candidate level (words per unit weight) for the rest. No candidate exceeds the
    true level and one equals it, so the true level is their maximum.
    """
    source_name = col("origin.part0")
    size = col("source_size")
    weight = col("weight")
    numbered = totals.withColumn(
        "number", row_number().over(Window.orderBy(source_name.asc_nulls_last())) - 1
    )
    if isinstance(weights, Mapping):
        weight_expr = coalesce(
            *(
                when(source_name.eqNullSafe(key), float(value))
                for key, value in weights.items()
            ),
            lit(0.0),
        )
    else:
        weight_expr = get(
            lit([float(value) for value in weights]), col("number") % len(weights)
        )
    capacity = max_epochs * size
    global_window = Window.partitionBy()
    saturation_window = Window.orderBy(
        try_divide(size, weight).asc_nulls_last(), "number"
    )
    remaining_words = volume * F.sum(size).over(global_window) - (
        F.sum(capacity).over(saturation_window) - capacity
    )
    level = try_divide(
        remaining_words, F.sum(weight).over(Window.orderBy(desc("turn")))
    )
    ranked = numbered.withColumn("weight", weight_expr).withColumn(
        "turn", row_number().over(saturation_window)
    )
    max_level = coalesce(F.max("level").over(global_window), lit(0.0))
    target = least(capacity.cast("double"), weight * max_level)
    return ranked.withColumn("level", level).select(
        "origin", "number", size, "documents", target.alias("target")
    )
