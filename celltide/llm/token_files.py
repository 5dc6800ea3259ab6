"""Random-access storage for a tokenized corpus, compressed with one Re-Pair grammar per shard.

The folder contains two Parquet tables. `shards` has one row per shard, with its document ids and lengths, and its
grammar as binary columns. `index` has each shard's `start` offset in the global token stream. The index is written
last, so a folder without it is incomplete.
"""

from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltide.errors import ConfigError
from celltide.llm.frames import (
    with_row_key,
    select_keyed_texts,
    require_positive,
    with_offsets,
    write_large_rows,
)
from celltide.llm.grammar import GRAMMAR_COLUMNS, Grammar
from celltide.llm.tasks import map_partitions
from celltide.llm.tokenizing import (
    ID_TYPE,
    TextEncoder,
    broadcast_vocabulary,
    worker_instance,
)
from celltide.plans.joins import lookup_join

_CONTENT_COLUMNS = (
    f"n_tokens long, doc_ids array<long>, doc_lengths array<long>, {GRAMMAR_COLUMNS}"
)
_INDEX_COLUMNS = "shard long, n_tokens long, start long"
_GRAMMAR_COLUMN_NAMES = [column.split()[0] for column in GRAMMAR_COLUMNS.split(",")]


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = 1 << 18,
    min_count: int = 6,
    special_as_text: bool = False,
) -> None:
    """Tokenize the documents, append `end_id` to each, and write them to a new folder in ascending `doc_id` order.

    Whole documents are added to a shard until it reaches `shard_tokens` tokens, which bounds task memory. A symbol pair
    becomes a rule if it can be replaced at least `min_count` times; storing a rule costs as much as four symbols.

    A null or empty text is encoded as just `end_id`. Rows with duplicate ids are written consecutively in input order,
    and null ids sort last. See `TextEncoder` for `special_as_text`.
    """
    require_positive(shard_tokens=shard_tokens)
    if min_count < 2:
        raise ConfigError(f"min_count must be at least 2, not {min_count}")
    vocabulary = broadcast_vocabulary(documents.sparkSession, tokenizer_path)

    def compress_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        encoder = worker_instance(TextEncoder, vocabulary.value, special_as_text)
        for shard in _group_into_shards(encoder.encode(rows, end_id), shard_tokens):
            doc_ids, encoded_docs = zip(*shard)
            token_ids = np.frombuffer(b"".join(encoded_docs), ID_TYPE)
            doc_lengths = [
                len(document) // ID_TYPE.itemsize for document in encoded_docs
            ]
            yield len(token_ids), list(doc_ids), doc_lengths, *Grammar.of(
                token_ids, min_count
            ).stored()

    sort_cols = [F.asc_nulls_last("doc_id"), F.asc("key")]
    texts = select_keyed_texts(with_row_key(documents))
    ordered = (
        texts.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .drop("key")
    )
    shards = map_partitions(ordered, compress_partition, _CONTENT_COLUMNS).withColumn(
        "shard", F.monotonically_increasing_id()
    )
    sizes = write_large_rows(shards, f"{folder}/shards").select("shard", "n_tokens")
    with_offsets(sizes, [], ["shard"], "n_tokens").withColumnRenamed(
        "offset", "start"
    ).write.parquet(f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all documents as `doc_id`, `start` (global token offset), `n_tokens` and `ids` (little-endian uint32)."""

    def decode_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for shard_start, doc_ids, doc_lengths, *grammar in rows:
            token_ids = Grammar.restored(*grammar).expand(0, sum(doc_lengths))
            offset = 0
            for doc_id, length in zip(doc_ids, doc_lengths):
                yield doc_id, shard_start + offset, length, token_ids[
                    offset : offset + length
                ].tobytes()
                offset += length

    shards = _read_shards_with_offsets(folder, _index(spark, folder)).select(
        "start", "doc_ids", "doc_lengths", *_GRAMMAR_COLUMN_NAMES
    )
    return map_partitions(
        shards, decode_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_token_range(
    spark: SparkSession, folder: str, start: int, stop: int
) -> DataFrame:
    """Read the token ids at offsets [`start`, `stop`), returning one (`start`, `ids`) row per overlapping shard.

    Only overlapping shards are read, and only the symbols that cover the range are expanded.
    """

    def decode_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for shard_start, n_tokens, *grammar in rows:
            read_start = max(start, shard_start)
            yield read_start, Grammar.restored(*grammar).expand(
                read_start - shard_start, min(stop - shard_start, n_tokens)
            ).tobytes()

    shard_stop = F.col("start") + F.col("n_tokens")
    overlapping = _index(spark, folder).filter(
        F.greatest("start", F.lit(start)) < F.least(shard_stop, F.lit(stop))
    )
    min_shard, max_shard = overlapping.agg(F.min("shard"), F.max("shard")).first()
    shards = _read_shards_with_offsets(folder, overlapping).filter(
        F.col("shard").between(min_shard, max_shard)
    )
    return map_partitions(
        shards.select("start", "n_tokens", *_GRAMMAR_COLUMN_NAMES),
        decode_partition,
        "start long, ids binary",
    )


def _group_into_shards(
    encoded_docs: Iterable[tuple], shard_tokens: int
) -> Iterator[list[tuple]]:
    shard, n_tokens = [], 0
    for doc_id, token_bytes in encoded_docs:
        shard.append((doc_id, token_bytes))
        n_tokens += len(token_bytes) // ID_TYPE.itemsize
        if n_tokens >= shard_tokens:
            yield shard
            shard, n_tokens = [], 0
    if shard:
        yield shard


def _index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_INDEX_COLUMNS).parquet(f"{folder}/index")


def _read_shards_with_offsets(folder: str, index: DataFrame) -> DataFrame:
    shards = index.sparkSession.read.schema(f"shard long, {_CONTENT_COLUMNS}").parquet(
        f"{folder}/shards"
    )
    return lookup_join(shards, index.select("shard", "start"), ["shard"], "shard")
