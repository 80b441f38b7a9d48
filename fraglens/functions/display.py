"""Label and number formatting for charts and reports."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    left,
    length,
    lit,
    replace,
    rpad,
    when,
)

SHORT_NAME_LENGTH = 20
METRIC_LABEL_WIDTH = 13


def feature_title(feature: str) -> str:
    """Convert a feature name to title case, e.g. 'cpg_meth_rate' to 'Cpg Meth Rate'."""
    return " ".join(word.capitalize() for word in feature.split("_"))


def format_motif_label(feature: Column) -> Column:
    """Abbreviate a motif feature name, e.g. 'start_AAAA' to 'S:AAAA' and 'end_TTTT' to 'E:TTTT'."""
    return replace(replace(feature, lit("start_"), lit("S:")), lit("end_"), lit("E:"))


def legend_category(feature: Column) -> Column:
    """Return a feature's legend category in the importance chart. Read and region counts map to 'Insert Size'."""
    return (
        when(feature.rlike("cpg|chg|chh|meth"), "Methylation")
        .when(feature.rlike("start_|end_"), "End Motifs")
        .otherwise("Insert Size")
    )


def short_name(name: Column) -> Column:
    truncated = concat(left(name, lit(SHORT_NAME_LENGTH)), lit("..."))
    return when(length(name) > SHORT_NAME_LENGTH, truncated).otherwise(name)


def format_metric_line(metric: Column, mean: Column, stddev: Column) -> Column:
    """Format a report line such as 'Sensitivity: 0.750 ± 0.063', using decimal half-up rounding."""
    label = rpad(concat(metric, lit(":")), METRIC_LABEL_WIDTH, " ")
    numbers = [
        number.cast("decimal(12, 3)").cast("string") for number in (mean, stddev)
    ]
    return concat(label, concat_ws(" ± ", *numbers))
