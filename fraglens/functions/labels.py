"""Three mappings from `disease_status` to a class label. Statuses must match exactly."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

# Reserved status values in the sample sheet.
CASE = "als"
CONTROL = "ctrl"
UNKNOWN = "unknown"

CLASSES = (CASE, CONTROL)


def modelling_label() -> Column:
    """Return the label for classifiers: 1 for cases and 0 for any other status, including null."""
    return when(col("disease_status") == CASE, 1).otherwise(0)


def comparison_class() -> Column:
    """Return the class for statistical comparisons: the status for cases and controls, otherwise null."""
    status = col("disease_status")
    return when(status.isin(*CLASSES), status)


def coverage_class() -> Column:
    """Return the class for coverage tracks: null for 'unknown', with all other listed non-cases as controls."""
    status = col("disease_status")
    return when(status == CASE, CASE).when(~status.eqNullSafe(UNKNOWN), CONTROL)
