"""Jobs that train and save a classifier on the stored cohort and use it to score new samples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from fraglens.features import MOTIF_PREFIXES
from fraglens.functions.reads import CHR21_LENGTH
from fraglens.models.logistic import TERM_SCHEMA
from fraglens.operators.matrix import (
    FeatureSettings,
    materialize_read_aggregates,
    build_matrix_from_reads,
    merge_feature_families,
)
from fraglens.operators.motifs import MOTIF_LENGTH, TOP_MOTIFS, build_frequency_matrix
from fraglens.plans import layout
from fraglens.plans.ingest import (
    detect_delivery_format,
    ingest_bam,
    ingest_sam,
    read_labels,
)
from fraglens.plans.modelling import apply_logistic_model, publish_logistic_model
from fraglens.sources.alignments import read_alignments
from fraglens.sources.sinks import publish_table
from fraglens.workspace import create_literal_df, materialize, staging

# Probabilities below this threshold are reported as 0.
PROBABILITY_EPSILON = 1e-12

_SETTINGS_SCHEMA = ", ".join(f"{name} bigint" for name in FeatureSettings._fields)


@staging()
def freeze_model(
    spark: SparkSession,
    alignments: str,
    sheet: str,
    output: str,
    contig_length: int = CHR21_LENGTH,
    motif_length: int = MOTIF_LENGTH,
    motif_count: int = TOP_MOTIFS,
) -> DataFrame:
    """Train a logistic regression on the cases and controls with no missing features and return the model terms.

    Writes all artifacts needed for scoring to `output`: the model terms (including the motif vocabulary, feature
    order and scaling), the feature settings and the training sample IDs.
    """
    settings = FeatureSettings(contig_length, motif_length, motif_count)
    matrix = build_matrix_from_reads(
        read_alignments(spark, alignments), settings
    ).labelled(read_labels(spark, sheet))
    training_matrix = matrix.with_rows(
        materialize(matrix.cases_and_controls().complete().rows)
    )
    publish_table(
        create_literal_df(spark, [settings], _SETTINGS_SCHEMA),
        f"{output}/{layout.MODEL_SETTINGS}",
    )
    publish_table(
        training_matrix.rows.select("sample_id"), f"{output}/{layout.TRAINING_SAMPLES}"
    )
    return publish_logistic_model(training_matrix, output)


@staging()
def score_delivery(
    spark: SparkSession, model: str, source: str, output: str
) -> DataFrame:
    """Ingest new alignment files and publish a saved model's prediction for each sample.

    Features are computed from the new records only, using the model's motif vocabulary. Samples with a null feature
    are not scored. `in_training` flags sample IDs that also appear in the training set.
    """
    settings = FeatureSettings(
        *spark.read.schema(_SETTINGS_SCHEMA)
        .parquet(f"{model}/{layout.MODEL_SETTINGS}")
        .first()
    )
    terms = (
        spark.read.schema(TERM_SCHEMA)
        .parquet(f"{model}/{layout.LOGISTIC_MODEL}")
        .collect()
    )
    vocabulary = tuple(
        row.term for row in sorted(terms) if row.term.startswith(MOTIF_PREFIXES)
    )
    training_ids = spark.read.schema("sample_id string").parquet(
        f"{model}/{layout.TRAINING_SAMPLES}"
    )

    ingest = (
        ingest_bam if detect_delivery_format(spark, source) == "bam" else ingest_sam
    )
    summary, counts = materialize_read_aggregates(
        ingest(spark, source, output), settings
    )
    matrix = merge_feature_families(
        summary, build_frequency_matrix(counts, summary, vocabulary)
    )
    probability = col("probability")
    scores = (
        summary.select("sample_id", "n_fragments")
        .join(training_ids.withColumn("in_training", lit(True)), "sample_id", "left")
        .fillna(False, "in_training")
        .join(
            apply_logistic_model(matrix, f"{model}/{layout.LOGISTIC_MODEL}"),
            "sample_id",
            "left",
        )
        .withColumn(
            "probability",
            when(probability < PROBABILITY_EPSILON, 0.0).otherwise(probability),
        )
    )
    return publish_table(scores, f"{output}/{layout.SCORES}")
