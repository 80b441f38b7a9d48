"""Pipeline that filters, deduplicates and packs raw documents into training sequences.

Each stage takes the previous stage's output and the input table directory. Both classifiers are trained on the
`documents` and `labels` tables in that directory. Every stage except the last preserves its input columns,
regardless of their names and values. Texts are never truncated, and empty input produces empty output.

    spark-submit corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, size, struct

from fraglens.llm import line_dedup, minhash, packing, quality, toxicity
from fraglens.llm.queries import PACKING_TOKENIZER, read, get_tokenizer_path
from fraglens.session import start_session
from fraglens.workspace import stage_table, staging, create_staging_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null and empty texts are kept; duplicate rows get the same result."""
    model = toxicity.fit_toxicity(
        read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels")
    )
    return toxicity.drop_toxic(docs, model)


def remove_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents, including all those with no words. Duplicate rows get the same result."""
    model = quality.fit_quality(
        read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels")
    )
    return quality.drop_poor_quality(docs, model)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line, and recompute `n_chars`.

    Documents that lose all their words are dropped. Those that had no words or a null text pass through unchanged.
    """
    nested_df = docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )
    is_emptied = (size("removed_lines") > 0) & ~col("text").rlike(r"\S")
    row = (
        col("row")
        .withField("text", col("text"))
        .withField("n_chars", length("text").cast("bigint"))
    )
    return (
        line_dedup.dedup_lines(nested_df)
        .filter(~is_emptied)
        .select(row.alias("row"))
        .select("row.*")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Uses five-word shingles and a similarity threshold of 0.8. Rows with no words or a null id are kept.
    """
    return minhash.drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence, with its token ids.

    A null or empty text yields only the end-of-document token. Duplicate rows and rows with a null id are packed
    like any other.
    """
    return packing.pack_documents(docs, get_tokenizer_path(PACKING_TOKENIZER))


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_poor_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared staging directory."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        staging_dir = create_staging_folder(spark)
        with staging():
            docs = stage_table(stage(spark, docs, sf_dir), staging_dir)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a corpus into buckets of training sequences."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args()
    packing.write_buckets(
        run(start_session("corpus-pipeline"), args.tables), args.output
    )


if __name__ == "__main__":
    main()
