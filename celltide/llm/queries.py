"""Predefined queries, each applying one operator with production settings to a full table in a data directory.

Queries that can be expressed in SQL are followed by a reference query in DuckDB's dialect, not designed to scale.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltide.llm.exact_search import PivotIndex, quantize_embeddings
from celltide.llm.graph_search import GraphIndex
from celltide.llm.licenses import scan_licenses
from celltide.llm.mixing import Mix, mix_sources, assign_cyclic_weights
from celltide.llm.near_duplicates import find_near_duplicate_groups
from celltide.llm.packing import pack_by_powers_of_two
from celltide.llm.quality import score_quality, train_classifier
from celltide.llm.sharding import interleave_into_shards
from celltide.llm.token_counts import count_word_pieces
from celltide.llm.token_files import read_token_files, write_token_files
from celltide.llm.tokenizing import vocabulary_path
from celltide.plans.scratch import create_scratch_folder

# Documents have no URL, so source and language are used in place of host and path.
SITE_LEVELS = ("source", "lang")


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read the `documents`, `labels` or `embeddings` table."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def build_training_mix(documents: DataFrame) -> Mix:
    """Build a mix 1.5 times the corpus size, with cyclic source weights 3, 1, 2 and at most two epochs per source."""
    return mix_sources(
        documents, assign_cyclic_weights(documents, (3, 1, 2)), share=1.5, max_epochs=2
    )


def build_training_sequences(documents: DataFrame) -> DataFrame:
    """Build checksummed sequences of up to 1,024 byte-level BPE tokens. Each chunk fills its sequence from offset 0."""
    packed = pack_by_powers_of_two(
        documents, vocabulary_path("byte_bpe_50k.json"), max_length=1024, end_id=0
    )
    return packed.withColumns(
        {"ids_crc32": F.crc32("ids"), "offset": F.lit(0).cast("long")}
    ).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "bucket_slot",
        "ids",
    )


def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight equal-sized shards, stratified by source."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return interleave_into_shards(read_corpus_table(spark, data_dir), shards=8).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, given its text and site, and whether it is kept."""
    documents = read_corpus_table(spark, data_dir)
    return score_quality(
        documents,
        train_classifier(documents, read_corpus_table(spark, data_dir, "labels")),
        SITE_LEVELS,
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours by cosine similarity for each vector whose id is divisible by 50."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return GraphIndex.build(embeddings).nearest(
        embeddings.filter(F.col("vec_id") % 50 == 0), limit=5
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    return build_training_mix(read_corpus_table(spark, data_dir)).usage()


def compressed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's offset, length and checksum after a round trip through grammar-compressed token files."""
    folder = create_scratch_folder(spark, "tokens").path
    write_token_files(
        read_corpus_table(spark, data_dir),
        folder,
        vocabulary_path("word_bpe_49k.json"),
        end_id=1,
    )
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words and word pieces, using greedy longest-match tokenization."""
    return count_word_pieces(
        read_corpus_table(spark, data_dir), vocabulary_path("byte_bpe_50k.json")
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's strictest license match, its coverage and position, and all matched license names."""
    license_names = F.array_join(F.sort_array(F.array_distinct("matches.license")), ",")
    return (
        scan_licenses(read_corpus_table(spark, data_dir))
        .withColumn("licenses", license_names)
        .drop("matches")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each document into chunks with power-of-two lengths, one sequence per chunk."""
    return build_training_sequences(read_corpus_table(spark, data_dir)).drop("ids")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs whose five-word shingles have Jaccard similarity >= 0.75."""
    return find_near_duplicate_groups(read_corpus_table(spark, data_dir))


NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER text_order, lead(word, 2) OVER text_order,
        lead(word, 3) OVER text_order, lead(word, 4) OVER text_order) AS shingle
    FROM placed WINDOW text_order AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 4, 1)
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS common
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 75 * (x.n_shingles + y.n_shingles - common)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 inner products for each vector whose id is divisible by 20, after quantizing to floor(64 * x)."""
    vectors = quantize_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), scale=64
    )
    return PivotIndex.build(vectors).top(
        vectors.filter(F.col("vec_id") % 20 == 0), limit=20
    )


TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores QUALIFY rank <= 20
"""
