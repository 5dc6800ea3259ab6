"""Build unpadded, single-document training sequences using power-of-two decomposition."""

from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltide.errors import ConfigError
from celltide.llm.frames import with_offsets
from celltide.llm.tasks import map_partitions
from celltide.llm.tokenizing import (
    ID_TYPE,
    TextEncoder,
    broadcast_vocabulary,
    worker_instance,
)
from celltide.plans.joins import lookup_join
from celltide.plans.ranking import global_window
from celltide.plans.scratch import materialize


def split_into_powers_of_two(n_tokens: int, max_length: int) -> list[int]:
    """Return lengths that sum to `n_tokens`: `max_length` as many times as it fits, then descending powers of two."""
    n_full, remainder = divmod(n_tokens, max_length)
    return [max_length] * n_full + [
        1 << bit
        for bit in reversed(range(remainder.bit_length()))
        if remainder >> bit & 1
    ]


def pack_by_powers_of_two(
    documents: DataFrame,
    tokenizer_path: str,
    max_length: int = 1024,
    end_id: int = 0,
    special_as_text: bool = False,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it into sequences whose lengths are powers of two.

    Returns one row per sequence with `doc_id`, `start` (token offset in the document), `length`, `doc_tokens`, `ids`
    (little-endian uint32), `bucket_slot` and `sequence_id`. Sequences are bucketed by length, and `bucket_slot` numbers
    them within each bucket in input order, so a batch is a contiguous range of slots. `sequence_id` is consecutive
    across all buckets, from the longest sequences to the shortest.

    A null or empty text yields one sequence containing only `end_id`. Rows with duplicate or null ids are packed
    separately. Numbering the sequences shuffles only the counts per task and length. See `TextEncoder` for
    `special_as_text`.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ConfigError(f"max_length must be a power of two, not {max_length}")
    vocabulary = broadcast_vocabulary(documents.sparkSession, tokenizer_path)

    def pack_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        encoder = worker_instance(TextEncoder, vocabulary.value, special_as_text)
        length_counts = Counter()
        for doc_id, ids in encoder.encode(rows, end_id):
            start = 0
            doc_tokens = len(ids) // ID_TYPE.itemsize
            for length in split_into_powers_of_two(doc_tokens, max_length):
                sequence = ids[
                    start * ID_TYPE.itemsize : (start + length) * ID_TYPE.itemsize
                ]
                yield doc_id, start, length, doc_tokens, sequence, length_counts[length]
                length_counts[length] += 1
                start += length

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    schema = (
        "doc_id long, start long, length long, doc_tokens long, ids binary, place long"
    )
    sequences = materialize(
        map_partitions(texts, pack_partition, schema).withColumn(
            "task", F.spark_partition_id()
        )
    )

    counts = materialize(sequences.groupBy("length", "task").count())
    first_id = F.sum("count").over(global_window().orderBy(F.desc("length"))) - F.col(
        "count"
    )
    buckets = (
        counts.groupBy("length")
        .agg(F.sum("count").alias("count"))
        .select("length", first_id.alias("first_id"))
    )
    # Safe to broadcast: there is at most one bucket per bit of `max_length`.
    offsets = with_offsets(counts, ["length"], ["task"], "count").join(
        F.broadcast(buckets), "length"
    )
    slot = F.col("offset") + F.col("place")
    return (
        lookup_join(
            sequences, materialize(offsets.drop("count")), ["length", "task"], "place"
        )
        .withColumns({"bucket_slot": slot, "sequence_id": F.col("first_id") + slot})
        .select(
            "doc_id",
            "start",
            "length",
            "doc_tokens",
            "ids",
            "bucket_slot",
            "sequence_id",
        )
    )
