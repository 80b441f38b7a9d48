"""Per-sample feature definitions and the distributed feature matrix."""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, expr, get, posexplode, when

from fraglens.functions.labels import comparison_class
from fraglens.functions.scalars import array_literal, double_array, is_finite
from fraglens.workspace import get_core_count

# Feature names by family, in matrix order. Motif features are named after the cohort's most frequent motifs.
INSERT_SIZE_FEATURES = (
    "insert_mean",
    "insert_median",
    "insert_stddev",
    "insert_min",
    "insert_max",
    "insert_q25",
    "insert_q75",
    "n_fragments",
)
# Legacy result files omit the prefix from insert size statistics. Matrices read from them keep those names.
SHORT_SIZE_NAMES = {name: name.removeprefix("insert_") for name in INSERT_SIZE_FEATURES}
METHYLATION_RATES = (
    "cpg_meth_rate",
    "chg_meth_rate",
    "chh_meth_rate",
    "overall_meth_rate",
)
METHYLATION_FEATURES = (
    *METHYLATION_RATES,
    "total_cpg",
    "total_chg",
    "total_chh",
    "n_reads",
)
MOTIF_PREFIXES = ("start_", "end_")
REGION_COUNTS = ("region1_count", "region2_count", "region3_count")
POSITION_FEATURES = (*REGION_COUNTS, "total_fragments")

NON_FEATURE_COLUMNS = ("sample_id", "disease_status")
LONG_FORMAT_COLUMNS = ("sample_id", "feature", "feature_no", "value", "disease_status")


def get_output_feature_names(
    features: Sequence[str], legacy_headers: bool
) -> tuple[str, ...]:
    """Return the feature names, mapped to the names legacy consumers expect if `legacy_headers` is set."""
    return tuple(
        SHORT_SIZE_NAMES.get(name, name) if legacy_headers else name
        for name in features
    )


def feature_group(feature: str) -> str | None:
    """Return a feature's group for feature selection, or None if it has no group (e.g. `total_fragments`)."""
    if feature in INSERT_SIZE_FEATURES or feature in SHORT_SIZE_NAMES.values():
        return "insert_size"
    if feature in METHYLATION_FEATURES:
        return "methylation"
    if feature in REGION_COUNTS:
        return "positions"
    if any(prefix in feature for prefix in MOTIF_PREFIXES):
        return "motifs"
    return None


@dataclass(frozen=True)
class FeatureMatrix:
    """A distributed matrix with one row per sample.

    `rows` has `sample_id`, an array of doubles called `values`, and any additional columns such as
    `disease_status`. `features` names the array's elements. Names are stored outside the schema because
    motif names come from the data: 'start_AAAA' and 'start_aaaa' are distinct features, but would collide as
    case-insensitive Spark column names.
    """

    features: tuple[str, ...]
    rows: DataFrame

    @classmethod
    def from_columns(cls, df: DataFrame) -> Self:
        """Build a matrix that treats every column except `sample_id` and `disease_status` as a feature."""
        columns = df.columns
        aliases = [
            name if name in NON_FEATURE_COLUMNS else f"feature_{index}"
            for index, name in enumerate(columns)
        ]
        passthrough_cols = [name for name in columns if name in NON_FEATURE_COLUMNS]
        values = double_array(
            alias for alias in aliases if alias not in passthrough_cols
        )
        rows = df.toDF(*aliases).select(*passthrough_cols, values.alias("values"))
        return cls(
            tuple(name for name in columns if name not in passthrough_cols), rows
        )

    @classmethod
    def side_by_side(cls, *matrices: Self) -> Self:
        """Inner join matrices on `sample_id` and concatenate their features."""
        features = tuple(name for matrix in matrices for name in matrix.features)
        if duplicate_names := sorted(
            name for name, count in Counter(features).items() if count > 1
        ):
            raise ValueError(
                f"Feature families share column names: {', '.join(duplicate_names)}"
            )
        dfs_by_alias = {
            f"values_{index}": matrix.rows for index, matrix in enumerate(matrices)
        }
        aliased_dfs = [
            df.select("sample_id", col("values").alias(name))
            for name, df in dfs_by_alias.items()
        ]
        joined_df = reduce(
            lambda left, right: left.join(right, "sample_id"), aliased_dfs
        )
        return cls(
            features,
            joined_df.select("sample_id", concat(*dfs_by_alias).alias("values")),
        )

    def with_rows(self, rows: DataFrame) -> Self:
        return replace(self, rows=rows)

    def labelled(self, labels_df: DataFrame) -> Self:
        """Add `disease_status`, which is null for samples missing from `labels_df`."""
        return self.with_rows(
            self.rows.join(labels_df.select(*NON_FEATURE_COLUMNS), "sample_id", "left")
        )

    def places_of(self, features: Sequence[str]) -> tuple[int, ...]:
        """Return the 0-based indices of `features` in `values`."""
        if unknown := [name for name in features if name not in self.features]:
            raise ValueError(f"The matrix has no features called: {', '.join(unknown)}")
        return tuple(self.features.index(name) for name in features)

    def select(self, features: Sequence[str]) -> Self:
        """Select `features` in the given order, preserving duplicates."""
        rows = self.rows.withColumn(
            "values",
            double_array(f"values[{index}]" for index in self.places_of(features)),
        )
        return replace(self, features=tuple(features), rows=rows)

    def complete(self) -> Self:
        """Keep the samples whose features are all non-null and finite."""
        return self.with_rows(self.rows.filter(is_complete()))

    def cases_and_controls(self) -> Self:
        """Keep the samples labelled as cases or controls."""
        return self.with_rows(self.rows.filter(comparison_class().isNotNull()))

    def spread(self) -> Self:
        """Repartition by `sample_id` if there are fewer input files than cores.

        Use this to increase parallelism before exploding each row into dozens of rows.
        """
        n_cores = get_core_count(self.rows.sparkSession)
        needs_repartition = len(self.rows.inputFiles()) < n_cores
        return (
            self.with_rows(self.rows.repartition(n_cores, "sample_id"))
            if needs_repartition
            else self
        )

    def feature_of_cell(self, name_mapper: Callable[[str], str | None] = str) -> Column:
        """Look up the feature name for a row's `feature_no`, optionally transformed by `name_mapper`."""
        return get(
            array_literal(map(name_mapper, self.features)), col("feature_no") - 1
        )

    def to_columns(self) -> DataFrame:
        """Convert to wide format: `sample_id`, one column per feature, and `disease_status` if present."""
        status_cols = (
            ["disease_status"] if "disease_status" in self.rows.columns else []
        )
        exprs = [f"values[{index}]" for index in range(len(self.features))]
        return self.rows.selectExpr("sample_id", *exprs, *status_cols).toDF(
            "sample_id", *self.features, *status_cols
        )

    def to_cells(self) -> DataFrame:
        """Convert to long format with `feature`, 1-based `feature_no` and `value`. Non-finite values become null."""
        passthrough_cols = [name for name in self.rows.columns if name != "values"]
        value = col("value")
        exploded_df = self.rows.select(
            *passthrough_cols, posexplode("values").alias("place", "value")
        )
        return exploded_df.withColumn("feature_no", col("place") + 1).select(
            *passthrough_cols,
            self.feature_of_cell().alias("feature"),
            "feature_no",
            when(is_finite(value), value).alias("value"),
        )


def is_complete() -> Column:
    """Return true for matrix rows whose values are all non-null and finite."""
    # `arrays_overlap` returns null rather than false if an element is null, hence the null-safe comparison.
    return expr(
        "arrays_overlap(values, array(double('NaN'), double('inf'), double('-inf'))) <=> false"
    )
