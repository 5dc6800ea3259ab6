"""Mix sources to target weights by sampling fixed-length blocks of words.

Each source's documents are concatenated and split into blocks. Every output shard samples its block count per source
from a multinomial distribution, and a pseudorandom permutation maps a source's n-th draw to a block. Permutations are
never materialized, and texts are read only to count words and to build the output.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltide.errors import ConfigError
from celltide.llm.frames import (
    WHITE_SPACE,
    WORD,
    with_row_key,
    int_div,
    require_positive,
    with_offsets,
)
from celltide.llm.tasks import ship_library
from celltide.plans.joins import lookup_join
from celltide.plans.scratch import materialize
from celltide.sources.inputs import create_small_df

SOURCES_PER_BAND = 8192
SLOTS_PER_CHUNK = 4096
SHUFFLE_ROUNDS = 48


@dataclass(frozen=True)
class Mix:
    """A sampling plan. `spans` maps document word ranges to output slots, and the methods derive their results from it.

    A span has `shard`, `slot` and `place` (its first word's index in the slot's block), the document's `key`, `doc_id`
    and `size`, the `epoch`, and its `start` and `length` within the document, measured in words.
    """

    rows: DataFrame
    sizes: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return sampling statistics with one row per document.

        Columns are `doc_id`, `size`, `source_size`, the source's `target`, `taken` (words sampled) and `source`.
        """
        sampled_counts = self.spans.groupBy("key").agg(F.sum("length").alias("taken"))
        return self.sizes.join(sampled_counts, "key", "left").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).alias("taken"),
            "source",
        )

    def blocks(self) -> DataFrame:
        """Return one row per slot with `shard`, `slot`, `source`, `n_words` and `passages` (`doc_id`, `text`)."""
        span = F.struct("shard", "slot", "place", "start", "length")
        sampled = self.rows.join(
            self.spans.groupBy("key").agg(F.collect_list(span).alias("spans")), "key"
        )
        passages = sampled.select(
            "row.doc_id",
            "row.source",
            F.inline(_with_span_texts(F.col("row.text"), F.col("spans"))),
        )
        sorted_passages = F.sort_array(
            F.collect_list(F.struct("place", "doc_id", "text"))
        )
        return passages.groupBy("shard", "slot", "source").agg(
            F.sum("length").alias("n_words"),
            F.transform(
                sorted_passages, lambda passage: passage.dropFields("place")
            ).alias("passages"),
        )

    def documents(self) -> DataFrame:
        """Return the mix in the input schema, with one row per document for each epoch in which it is sampled.

        Fully sampled documents keep their text. Partially sampled documents keep only the sampled passages, and
        `n_chars` is updated if that column exists.
        """
        epoch_spans = self.spans.groupBy("key", "epoch", "size").agg(
            F.sum("length").alias("taken"),
            F.sort_array(F.collect_list(F.struct("start", "length"))).alias("spans"),
        )
        passages = F.array_join(
            _with_span_texts(F.col("row.text"), F.col("spans"))["text"], ""
        )
        joined = self.rows.join(epoch_spans, "key").withColumn(
            "part", F.when(F.col("taken") < F.col("size"), passages)
        )
        row = F.col("row").withField("text", F.coalesce("part", "row.text"))
        if "n_chars" in self.rows.schema["row"].dataType.names:
            row = row.withField("n_chars", F.coalesce(F.length("part"), "row.n_chars"))
        return joined.select(row.alias("row")).select("row.*")


def mix_sources(
    documents: DataFrame,
    weights: DataFrame | Mapping[str | None, float],
    share: float = 1.0,
    max_epochs: float = 2,
    block_words: int = 1024,
    shards: int = 64,
    seed: int = 0,
) -> Mix:
    """Plan a mix of `share` times the corpus word count, allocated across sources by `weights`.

    Each source contributes exactly its target, rounded to a whole word, because its last sampled block is truncated.
    Blocks are sampled without replacement within each epoch, so no word appears more than `ceil(max_epochs)` times.

    `weights` is a mapping or, to scale to any number of sources, a DataFrame of `source` and `weight` in which duplicate
    sources are summed. The null source is weighted like any other, and sources without a weight contribute nothing.
    Null and empty texts have no words and are never sampled. Rows with duplicate or null ids are treated as separate
    documents and concatenated in input order.
    """
    require_positive(
        share=share, max_epochs=max_epochs, block_words=block_words, shards=shards
    )
    if isinstance(weights, Mapping):
        weight_rows = [
            {"source": source, "weight": float(weight)}
            for source, weight in weights.items()
        ]
        weights = create_small_df(
            documents.sparkSession, weight_rows, "source string, weight double"
        )
    rows = with_row_key(documents)
    word_count = F.coalesce(F.regexp_count("row.text", F.lit(WORD)), F.lit(0)).cast(
        "long"
    )
    # Encode the source as a non-null `name` so that it can be used as a join key.
    source_key = F.coalesce(
        F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")
    )
    doc_sizes = materialize(
        rows.select(
            "key",
            "row.doc_id",
            F.col("row.source").cast("string").alias("source"),
            word_count.alias("size"),
        )
    ).withColumn("name", source_key)
    source_totals = materialize(
        doc_sizes.select("name", "size", F.lit(0.0).alias("weight"))
        .union(
            weights.select(
                source_key, F.lit(0), F.col("weight").cast("double")
            ).dropna()
        )
        .groupBy("name")
        .agg(F.sum("size").alias("source_size"), F.sum("weight").alias("weight"))
    )
    sources = with_targets(source_totals, share, max_epochs).drop("weight")
    sizes = lookup_join(doc_sizes, sources, ["name"], "key")

    quota = F.least(
        F.bround("target").cast("long"), F.floor(max_epochs * F.col("source_size"))
    )
    active_sources = sources.select("name", "source_size", quota.alias("quota")).filter(
        F.col("quota") > 0
    )
    runs = _allocate_runs(
        active_sources.withColumn("draws", _draws_needed(block_words)), shards, seed
    )
    return Mix(
        rows,
        sizes,
        _build_spans(
            doc_sizes,
            _assign_blocks(_expand_slots(runs, seed), block_words, seed),
            block_words,
        ),
    )


def assign_cyclic_weights(documents: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each distinct `source` a `weight` by cycling through `pattern`, in code point order with nulls last."""
    sources = documents.select(F.col("source").cast("string")).distinct()
    pattern_index = (F.col("offset") % len(pattern)).cast("int")
    weight = F.lit([float(weight) for weight in pattern])[pattern_index]
    return with_offsets(sources, [], [F.asc_nulls_last("source")]).select(
        "source", weight.alias("weight")
    )


def with_targets(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Add a `target` column that allocates `share` times the total size across sources by weight.

    `sources` should be materialized and have `source_size` and `weight` columns. Each target is capped at `max_epochs`
    times the source size. The excess is redistributed, with one aggregation per iteration, until no more sources reach
    their cap. Weights are summed as decimals so that the result does not depend on row order.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    total_size, min_weight = sources.agg(F.sum(size), F.min(weight)).first()
    if min_weight is not None and min_weight < 0:
        raise ConfigError("Weights must not be negative")
    cap = max_epochs * size.cast("double")
    target = F.lit(0.0)
    prev_capped_size = -1
    while True:
        is_capped = target >= cap
        sums = F.sum(F.when(is_capped, size).otherwise(0)), F.sum(
            F.when(~is_capped, weight.cast("decimal(38,18)"))
        )
        capped_size, uncapped_weight = sources.filter(weight > 0).agg(*sums).first()
        if not uncapped_weight or capped_size <= prev_capped_size:
            return sources.withColumn("target", F.least(target, cap))
        target = (
            (share * total_size - max_epochs * capped_size)
            * weight
            / float(uncapped_weight)
        )
        prev_capped_size = capped_size


def sample_shard_counts(
    draws: Sequence[int], shard_slots: Sequence[int], seed: int | Sequence[int]
) -> Iterator[np.ndarray]:
    """Yield each shard's block count per source from a multinomial over the remaining draws, resampling any excess."""
    rng = np.random.default_rng(seed)
    remaining = np.array(draws, dtype=np.int64)
    for n_slots in shard_slots:
        counts = np.zeros_like(remaining)
        while n_unfilled := n_slots - counts.sum():
            sampled = np.minimum(
                rng.multinomial(n_unfilled, remaining / remaining.sum()), remaining
            )
            counts = counts + sampled
            remaining = remaining - sampled
        yield counts


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map `index` through a pseudorandom permutation of 0 to `size` - 1 using the swap-or-not shuffle."""

    def swap_or_not(position: Column, round_number: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, round_number), size) - position, size)
        return F.when(
            F.xxhash64(key, round_number, F.greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(SHUFFLE_ROUNDS)), index.cast("long"), swap_or_not
    )


def _draws_needed(block_words: int) -> Column:
    def count_blocks(n_words: Column) -> Column:
        return int_div(n_words + block_words - 1, block_words)

    size, quota = F.col("source_size"), F.col("quota")
    return int_div(quota, size) * count_blocks(size) + count_blocks(quota % size)


def _allocate_runs(sources: DataFrame, shards: int, seed: int) -> DataFrame:
    """Return one row per shard and contributing source, mapping a range of slots to a range of draws.

    Multinomial sampling runs in two stages so that no single process has to hold all sources: first across bands of
    about `SOURCES_PER_BAND` sources, then within each band in a separate task.
    """
    n_bands = sources.count() // SOURCES_PER_BAND + 1
    banded = sources.withColumn("band", F.pmod(F.xxhash64("name"), F.lit(n_bands)))
    band_draws = np.zeros(n_bands, np.int64)
    for band, draws in banded.groupBy("band").sum("draws").collect():
        band_draws[band] = draws
    shard_slots = (band_draws.sum() + np.arange(shards)[::-1]) // shards
    band_slots = np.array(list(sample_shard_counts(band_draws, shard_slots, seed)))

    def allocate_band(group: pa.Table) -> pa.Table:
        group, band = group.sort_by("name"), group["band"][0].as_py()
        counts = np.array(
            list(
                sample_shard_counts(
                    group["draws"].to_numpy(), band_slots[:, band], (seed, band + 1)
                )
            )
        )
        shard, source = np.nonzero(counts)
        return pa.table(
            {
                name: group[name].take(source)
                for name in ("name", "source_size", "quota")
            }
            | {
                "shard": shard.astype(np.int32),
                "shard_slots": shard_slots[shard],
                "first_slot": band_slots[:, :band].sum(axis=1)[shard]
                + (counts.cumsum(axis=1) - counts)[shard, source],
                "first_draw": (counts.cumsum(axis=0) - counts)[shard, source],
                "last": counts[shard, source] - 1,
            }
        )

    ship_library(sources.sparkSession)
    run_schema = (
        "shard int, shard_slots long, first_slot long, first_draw long, last long"
    )
    return banded.groupBy("band").applyInArrow(
        allocate_band, f"name string, source_size long, quota long, {run_schema}"
    )


def _expand_slots(runs: DataFrame, seed: int) -> DataFrame:
    """Explode runs into one row per output slot, with its source and per-source `draw` index."""
    chunks = F.sequence(F.lit(0), F.col("last"), F.lit(SLOTS_PER_CHUNK))
    steps = F.sequence("chunk", F.least(F.col("chunk") + SLOTS_PER_CHUNK - 1, "last"))
    slot = permute_index(
        F.col("first_slot") + F.col("step"),
        F.col("shard_slots"),
        F.xxhash64(F.lit(seed), "shard"),
    )
    draw = F.col("first_draw") + F.col("step")
    return (
        runs.withColumn("chunk", F.explode(chunks))
        .repartition(
            int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            "shard",
            "name",
            "chunk",
        )
        .withColumn("step", F.explode(steps))
        .select(
            "shard",
            slot.alias("slot"),
            "name",
            "source_size",
            "quota",
            draw.alias("draw"),
        )
    )


def _assign_blocks(slots: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Assign each slot a block and the number of words to use. A source's partial block comes last in every epoch."""
    size = F.col("source_size")
    full_blocks = int_div(size, block_words)
    total_blocks = int_div(size + block_words - 1, block_words)
    epoch = int_div("draw", total_blocks)
    draw_in_epoch = F.col("draw") % total_blocks
    permuted_block = permute_index(
        draw_in_epoch, full_blocks, F.xxhash64(F.lit(seed), "name", epoch)
    )
    remaining_words = (
        F.least(size, F.col("quota") - epoch * size) - draw_in_epoch * block_words
    )
    return slots.select(
        "shard",
        "slot",
        "name",
        epoch.alias("epoch"),
        F.when(draw_in_epoch < full_blocks, permuted_block)
        .otherwise(draw_in_epoch)
        .alias("block"),
        F.least(F.lit(block_words), remaining_words).alias("n_words"),
    )


def _build_spans(doc_sizes: DataFrame, slots: DataFrame, block_words: int) -> DataFrame:
    non_empty_docs = doc_sizes.filter(F.col("size") > 0).select(
        "key", "doc_id", "name", "size"
    )
    doc_start = F.col("offset")
    doc_end = F.col("offset") + F.col("size")
    doc_blocks = with_offsets(
        non_empty_docs, ["name"], ["doc_id", "key"], "size"
    ).withColumn(
        "block",
        F.explode(
            F.sequence(
                int_div(doc_start, block_words), int_div(doc_end - 1, block_words)
            )
        ),
    )
    block_start = F.col("block") * block_words
    start = F.greatest(doc_start, block_start)
    end = F.least(doc_end, block_start + F.col("n_words"))
    # Force a sort-merge join: `slots` grows with the corpus, but Spark estimates its size from the few runs it was
    # exploded from and would broadcast it.
    return (
        doc_blocks.join(slots.hint("merge"), ["name", "block"])
        .withColumns(
            {
                "place": start - block_start,
                "start": start - doc_start,
                "length": end - start,
            }
        )
        .filter(F.col("length") > 0)
        .select(
            "shard",
            "slot",
            "place",
            "key",
            "doc_id",
            "size",
            "epoch",
            "start",
            "length",
        )
    )


def _with_span_texts(text: Column, spans: Column) -> Column:
    """Add a `text` field to each span with its words and their trailing whitespace. The text is split only once."""

    def extract_spans(words: Column) -> Column:
        def with_text(span: Column) -> Column:
            span_words = F.slice(
                words, (span["start"] + 1).cast("int"), span["length"].cast("int")
            )
            return span.withField("text", F.array_join(span_words, ""))

        return F.transform(spans, with_text)

    return F.flatten(
        F.transform(
            F.array(F.regexp_extract_all(text, F.lit(f"{WORD}{WHITE_SPACE}*"), 0)),
            extract_spans,
        )
    )
