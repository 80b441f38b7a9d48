"""Leave-one-site-out validation, treating each collection site as an independent cohort."""

from dataclasses import replace
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, avg, col, count, count_if, get

from fraglens.features import FeatureMatrix
from fraglens.functions import metrics
from fraglens.functions.scalars import array_literal
from fraglens.models.cohort import Cohort, FitSpec
from fraglens.models.scaling import FoldMoments
from fraglens.models.validation import predict_logistic_out_of_fold
from fraglens.workspace import create_staging_folder

SITES_PER_PASS = 100


def validate_across_sites(matrix: FeatureMatrix, labels: DataFrame) -> DataFrame:
    """Evaluate a logistic regression on each site's cases and controls, after scaling and fitting on the other sites.

    `labels` provides each sample's `site`. A site is skipped unless the other sites together contain both classes.
    """
    sites = labels.filter(col("site").isNotNull()).select("sample_id", "site")
    cohort = Cohort.of(
        matrix.with_rows(matrix.cases_and_controls().rows.join(sites, "sample_id"))
    )
    eligible_sites = (
        cohort.rows.groupBy("site")
        .agg(
            F.sum("label").alias("n_cases"),
            count_if(col("label") == 0).alias("n_controls"),
        )
        .filter(
            (col("n_cases") < cohort.n_cases)
            & (col("n_controls") < cohort.n_samples - cohort.n_cases)
        )
    )

    # Stage each batch's predictions so that neither memory use nor the query plan grows with the number of sites.
    staging_dir = create_staging_folder(labels.sparkSession)
    for site_names in batched(
        (row.site for row in eligible_sites.toLocalIterator()), SITES_PER_PASS
    ):
        _predict_sites(cohort, site_names).write.mode("append").parquet(staging_dir)
    schema = "site string, true_label int, probability double, predicted_label int"
    predictions = labels.sparkSession.read.schema(schema).parquet(staging_dir)

    return (
        predictions.groupBy("site")
        .agg(
            count("*").alias("n_test"),
            avg("probability").alias("mean_probability"),
            *metrics.confusion_counts()
        )
        .select(
            "site",
            (cohort.n_samples - col("n_test")).alias("n_train"),
            "n_test",
            (col("tp") + col("fn")).alias("n_test_als"),
            "mean_probability",
            metrics.accuracy(),
            metrics.f1(),
        )
    )


def _predict_sites(cohort: Cohort, site_names: tuple[str, ...]) -> DataFrame:
    """Predict the given sites as held-out folds 1, 2 and so on. Other sites go in fold 0, which is never held out."""
    site_array = array_literal(site_names)
    site_cohort = replace(
        cohort,
        rows=cohort.rows.withColumn(
            "folds", array(array_position(site_array, col("site")))
        ),
    )
    moments = FoldMoments(site_cohort)
    fits = [
        FitSpec(cohort.all_columns, fold_no=fold_no)
        for fold_no in range(1, len(site_names) + 1)
    ]
    predictions = predict_logistic_out_of_fold(
        site_cohort, {fit: moments.training_scaling(fit) for fit in fits}
    )
    return predictions.withColumn("site", get(site_array, "fit_no"))
