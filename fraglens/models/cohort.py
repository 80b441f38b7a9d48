"""Training data preparation and fold assignment for the labelled, complete samples of a feature matrix."""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    sequence,
    shiftleft,
    shiftright,
    xxhash64,
    zeroifnull,
)

from fraglens.features import FeatureMatrix
from fraglens.functions.labels import modelling_label
from fraglens.operators.running import RunningAggregate, with_running_aggregates
from fraglens.workspace import materialize

SEED = 42
N_FOLDS = 5
N_REPLICATES = 20
MIN_DRAW = 100

SAMPLES_PER_PARTITION = 10_000
MIN_PARTITIONS = 2
MAX_PARTITIONS = 2_048
# Above this many partitions, partial sums are aggregated on the cluster before being collected to the driver.
MAX_COLLECTED_SUMS = 16
# Number of leading hash bits used to split each class's shuffled samples into range buckets.
SHUFFLE_RANGE_BITS = 8


class FitSpec(NamedTuple):
    """The matrix `columns`, replicate and held-out fold for one model fit. By default no fold is held out."""

    columns: tuple[int, ...]
    replicate_no: int = 0
    fold_no: int = -1


class SampleBlock(NamedTuple):
    """A block of cohort samples as arrays: feature `values`, `labels`, and `folds` per replicate."""

    values: np.ndarray
    labels: np.ndarray
    folds: np.ndarray

    @classmethod
    def from_arrow(cls, batch: pa.RecordBatch) -> Self:
        values, folds = (
            batch[name].flatten().to_numpy().reshape(batch.num_rows, -1)
            for name in ("values", "folds")
        )
        return cls(values, batch["label"].to_numpy(), folds)

    def held_out(self, fit: FitSpec) -> np.ndarray:
        return self.folds[:, fit.replicate_no] == fit.fold_no


def get_labelled_samples(matrix: FeatureMatrix) -> DataFrame:
    """Return the samples with no missing features, adding a binary `label` column."""
    return (
        matrix.complete()
        .rows.withColumn("label", modelling_label())
        .drop("disease_status")
    )


def assign_stratified_folds(
    samples: DataFrame, n_replicates: int = N_REPLICATES
) -> DataFrame:
    """Assign each sample a fold per replicate, such that fold sizes differ by at most 1 overall and per label.

    Samples are ordered by label and a seeded hash of their id, then assigned round-robin. The result depends
    only on ids, labels and seeds.
    """
    replicate_no = explode(sequence(lit(0), lit(n_replicates - 1)))
    hashed_df = (
        samples.select("sample_id", "label", replicate_no.alias("replicate_no"))
        .withColumn("seed", col("replicate_no") + SEED)
        .withColumn("draw", xxhash64("seed", "sample_id"))
    )
    range_bucket = shiftleft("label", SHUFFLE_RANGE_BITS) + shiftright(
        "draw", 64 - SHUFFLE_RANGE_BITS
    )
    numbered_df = with_running_aggregates(
        hashed_df,
        ["replicate_no"],
        ["draw", "sample_id"],
        range_bucket,
        turn=RunningAggregate(F.sum, lit(1)),
    )
    fold_no = (zeroifnull("turn") % N_FOLDS).cast("int")
    return numbered_df.select(
        "sample_id", "replicate_no", "seed", "label", fold_no.alias("fold_no")
    )


def _collect_folds_per_sample(samples: DataFrame, n_replicates: int) -> DataFrame:
    fold_exprs = ", ".join(
        f"max(fold_no) FILTER (WHERE replicate_no = {replicate_no})"
        for replicate_no in range(n_replicates)
    )
    return (
        assign_stratified_folds(samples, n_replicates)
        .groupBy("sample_id")
        .agg(expr(f"array({fold_exprs}) AS folds"))
    )


@dataclass(frozen=True)
class Cohort:
    """Samples prepared for training. `rows` has `sample_id`, `label`, `values` and `folds` (one per replicate).

    Rows are materialized to shared storage, partitioned and sorted only by id. This makes seeded fits reproducible
    regardless of input order or cluster size, and lets every pass over the data tolerate executor loss.
    """

    features: tuple[str, ...]
    rows: DataFrame
    n_samples: int
    n_cases: int
    n_replicates: int
    n_partitions: int

    @classmethod
    def of(cls, matrix: FeatureMatrix, n_replicates: int = 0) -> Self:
        """Build a cohort from the complete samples of a labelled matrix. With no replicates, all are in fold 0."""
        samples = get_labelled_samples(matrix)
        n_samples, n_cases = samples.agg(
            count("*"), count_if(col("label") == 1)
        ).first()
        n_partitions = min(
            max(math.ceil(n_samples / SAMPLES_PER_PARTITION), MIN_PARTITIONS),
            MAX_PARTITIONS,
        )
        if n_replicates:
            samples = samples.join(
                _collect_folds_per_sample(samples, n_replicates).hint("shuffle_hash"),
                "sample_id",
            )
        else:
            samples = samples.withColumn("folds", array(lit(0)))
        rows = materialize(
            samples.repartition(n_partitions, "sample_id").sortWithinPartitions(
                "sample_id"
            )
        )
        return cls(
            matrix.features, rows, n_samples, n_cases, n_replicates, n_partitions
        )

    def select(self, features: Sequence[str]) -> Self:
        """Return a cohort with the same samples and folds, restricted to `features`."""
        projected = FeatureMatrix(self.features, self.rows).select(features)
        return replace(self, features=projected.features, rows=projected.rows)

    @property
    def all_columns(self) -> tuple[int, ...]:
        return tuple(range(len(self.features)))

    @property
    def can_fit(self) -> bool:
        """Whether both classes are present."""
        return 0 < self.n_cases < self.n_samples

    @property
    def can_cross_validate(self) -> bool:
        """Whether there are enough samples for every fold to contain both classes."""
        return min(self.n_cases, self.n_samples - self.n_cases) >= N_FOLDS

    def fold_fits(self, columns: tuple[int, ...]) -> list[FitSpec]:
        """Return a `FitSpec` per replicate and fold, or an empty list if the cohort is too small to cross-validate."""
        replicates = range(self.n_replicates if self.can_cross_validate else 0)
        return [
            FitSpec(columns, replicate_no, fold_no)
            for replicate_no in replicates
            for fold_no in range(N_FOLDS)
        ]

    def draw(self, max_samples: int) -> SampleBlock:
        """Collect a stratified sample of at most `max_samples` rows, selected by a seeded hash of their ids.

        The minority class makes up at least 10% if it has enough rows, so that every training set includes it.
        """
        if max_samples < MIN_DRAW:
            raise ValueError(
                f"Training takes a bound of at least {MIN_DRAW} samples, not {max_samples}"
            )
        sample_size = min(max_samples, self.n_samples)
        n_controls = self.n_samples - self.n_cases
        n_cases = max(
            round(sample_size * self.n_cases / self.n_samples),
            min(self.n_cases, sample_size // 10),
        )
        n_cases = min(n_cases, sample_size - min(n_controls, sample_size // 10))
        sampling_key = xxhash64(lit("draw"), lit(SEED), "sample_id") / 2.0**64 + 0.5

        def sample_class(label: int, n_requested: int, n_available: int) -> DataFrame:
            # Pre-filter so that the final sort and limit only see on the order of `n_requested` rows.
            candidates_df = self.rows.filter(
                (col("label") == label)
                & (sampling_key <= (2 * n_requested + 100) / max(n_available, 1))
            )
            return (
                candidates_df.select("sample_id", "label", "values", "folds")
                .orderBy(sampling_key, "sample_id")
                .limit(n_requested)
            )

        sampled_df = sample_class(1, n_cases, self.n_cases).union(
            sample_class(0, sample_size - n_cases, n_controls)
        )
        return SampleBlock.from_arrow(
            sampled_df.toArrow().sort_by("sample_id").combine_chunks().to_batches()[0]
        )

    def add_up(
        self, partial_sum: Callable[[Iterator[SampleBlock]], np.ndarray]
    ) -> np.ndarray:
        """Reduce each partition's blocks to a vector with `partial_sum` and sum the vectors, in a single pass."""

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            vector = partial_sum(SampleBlock.from_arrow(batch) for batch in batches)
            yield pa.record_batch({"cell": np.arange(len(vector)), "value": vector})

        sums_df = self.rows.select("label", "values", "folds").mapInArrow(
            aggregate_partition, "cell bigint, value double"
        )
        if self.n_partitions > MAX_COLLECTED_SUMS:
            sums_df = sums_df.groupBy("cell").agg(F.sum("value").alias("value"))
        indices, values = (column.to_numpy() for column in sums_df.toArrow().columns)
        return np.bincount(indices, values)
