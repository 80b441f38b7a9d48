"""Sampling of labelled documents for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from fraglens.llm.numbering import hash_sample
from fraglens.workspace import materialize, get_shuffle_partitions

MAX_TRAINING_DOCUMENTS = 20_000


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label_column: str, max_documents: int
) -> DataFrame:
    """Return `doc_id`, `text` and `label` for at most `max_documents` labelled documents, sampled by id hash.

    Labels other than 0 and 1 are ignored, and 1 takes precedence when an id has both. Rows with a null id are
    excluded. Documents with the same id are deduplicated by keeping the text that sorts first.
    """
    valid_labels_df = (
        labels.select("doc_id", col(label_column).cast("int").alias("label"))
        .filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
    )
    sampled_labels_df = materialize(
        hash_sample(valid_labels_df, "doc_id", max_documents)
    )
    return (
        documents.select("doc_id", "text")
        .join(broadcast(sampled_labels_df), "doc_id")
        .repartition(get_shuffle_partitions(documents.sparkSession), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
    )
