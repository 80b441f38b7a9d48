"""Binary classification metrics. The positive label is 1, and undefined metrics default to 0."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, stddev_pop

from fraglens.functions.scalars import ratio_or_zero

CONFUSION_CELLS = ("tp", "fp", "fn", "tn")
METRICS = ("accuracy", "precision", "sensitivity", "f1")

# Round summary statistics so that equal scores tie regardless of floating-point summation order.
SCORE_DECIMALS = 9


def predicted_label(probability: Column) -> Column:
    return (probability > 0.5).cast("int")


def confusion_counts() -> list[Column]:
    """Return aggregates that compute the four confusion matrix counts from `true_label` and `predicted_label`."""
    actual = col("true_label") == 1
    predicted = col("predicted_label") == 1
    conditions = (
        actual & predicted,
        ~actual & predicted,
        actual & ~predicted,
        ~actual & ~predicted,
    )
    return [
        count_if(condition).alias(name)
        for name, condition in zip(CONFUSION_CELLS, conditions, strict=True)
    ]


def accuracy() -> Column:
    tp, fp, fn, tn = map(col, CONFUSION_CELLS)
    return ratio_or_zero(tp + tn, tp + fp + fn + tn).alias("accuracy")


def precision() -> Column:
    return ratio_or_zero("tp", col("tp") + col("fp")).alias("precision")


def sensitivity() -> Column:
    return ratio_or_zero("tp", col("tp") + col("fn")).alias("sensitivity")


def f1() -> Column:
    twice_tp = 2 * col("tp")
    return ratio_or_zero(twice_tp, twice_tp + col("fp") + col("fn")).alias("f1")


def mean_and_stddev_aggregates(*columns: str) -> list[Column]:
    """Return `<column>_mean` and `<column>_sd` (population standard deviation) aggregates for each column."""
    return [
        F.round(agg_func(column), SCORE_DECIMALS).alias(f"{column}_{suffix}")
        for column in columns
        for suffix, agg_func in (("mean", avg), ("sd", stddev_pop))
    ]
