"""Queries that run each operator with production settings on a full table from a directory of Parquet tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    zeroifnull,
)

from fraglens.llm import (
    byte_bpe,
    embedding_dedup,
    html_text,
    line_dedup,
    minhash,
    nearest_neighbours,
    packing,
    quality,
    sharding,
    toxicity,
)
from fraglens.sources.tables import table_path

PACKING_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
N_SHARDS = 8
QUERY_ID_STEP = 20


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables, name))


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def _is_in_fold(n_folds: int, fold_no: int) -> Column:
    return coalesce(
        crc32(col("doc_id").cast("string")) % n_folds == fold_no, lit(False)
    )


def _select_predictions(
    scored_df: DataFrame,
    is_held_out: Column,
    score: Column,
    threshold: float,
    *extra_cols: Column,
) -> DataFrame:
    predicted = (score >= threshold).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        score.alias("score"),
        predicted,
        *extra_cols,
    )


def deduplicated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line. Return each document's text and which lines were removed."""
    return line_dedup.dedup_lines(
        read(spark, tables, "documents").select("doc_id", "text")
    )


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's toxicity score and flagged sentences, holding out a quarter of the labels from training."""
    documents = read(spark, tables, "documents")
    is_held_out = _is_in_fold(4, 2)
    model = toxicity.fit_toxicity(
        documents, read(spark, tables, "labels").filter(~is_held_out)
    )
    scored_df = toxicity.score_toxicity(documents, model)
    result = col("toxicity")
    return _select_predictions(
        scored_df,
        is_held_out,
        result["score"],
        toxicity.TOXICITY_THRESHOLD,
        result["sentences"].alias("sentences"),
    )


def packed_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Split documents into power-of-two chunks and pack them into sequences, replacing token ids with a checksum."""
    chunks_df = packing.split_documents(
        read(spark, tables, "documents"), get_tokenizer_path(PACKING_TOKENIZER)
    )
    packed_df = packing.bucket_pieces(
        chunks_df.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    )
    return packed_df.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "bucket",
    )


def byte_bpe_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    vocabulary = byte_bpe.Vocabulary.load(get_tokenizer_path(BYTE_RANKS))
    return byte_bpe.encode_documents(
        read(spark, tables, "documents"), vocabulary
    ).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(" ", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2(byte_bpe.decode("token_ids", vocabulary), 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top 20 neighbours by inner product across all embeddings, querying every twentieth id."""
    vectors = read(spark, tables, "embeddings")
    index = nearest_neighbours.build_index(vectors)
    return nearest_neighbours.search(
        index, vectors.filter(col("vec_id") % QUERY_ID_STEP == 0)
    )


def embedding_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Return each embedding's near-duplicate links and group, comparing only embeddings with the same label."""
    return embedding_dedup.find_near_duplicate_vectors(
        read(spark, tables, "embeddings"), within="label"
    )


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Assign documents to eight shards by id alone, and report each document's shard after scaling out to nine."""
    metadata_df = read(spark, tables, "documents").select(
        "doc_id",
        (zeroifnull(octet_length("text")).cast("bigint") + 1).alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded_df = sharding.assign_shards(
        metadata_df, sharding.build_uniform_layout(N_SHARDS)
    )
    return sharded_df.withColumn(
        "grown_shard",
        sharding.shard_for_key("doc_id", sharding.build_uniform_layout(N_SHARDS + 1)),
    )


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the main text of each page."""
    classifier = html_text.fit_block_classifier(html_text.bundled_labelled_pages(spark))
    extracted_df = html_text.extract_main_text(read(spark, tables, "pages"), classifier)
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.8 on four-word shingles."""
    return minhash.find_near_duplicate_groups(
        read(spark, tables, "documents"), minhash.SimilarityConfig(shingle_words=4)
    )


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's probability of being high quality, holding out a third of the labels from training."""
    documents = read(spark, tables, "documents")
    is_held_out = _is_in_fold(3, 1)
    model = quality.fit_quality(
        documents, read(spark, tables, "labels").filter(~is_held_out)
    )
    return _select_predictions(
        quality.score_quality(documents, model),
        is_held_out,
        col("quality_score"),
        quality.QUALITY_THRESHOLD,
    )
