"""The grid of candidate feature sets for feature selection."""

import json
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    flatten,
    from_json,
    lit,
    posexplode,
    size,
    transform,
    try_element_at,
)

from fraglens.features import feature_group


def resolve_feature_lists(
    combinations: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Resolve each combination to an ordered list of `features`, keeping duplicates and ignoring unknown groups."""
    features_by_group = defaultdict(list)
    for feature in features:
        if group := feature_group(feature):
            features_by_group[group].append(feature)
    lookup = from_json(lit(json.dumps(features_by_group)), "map<string, array<string>>")
    feature_arrays = array_compact(
        transform("feature_groups", lambda group: try_element_at(lookup, group))
    )
    return combinations.select(
        "combination_id", "combination", flatten(feature_arrays).alias("features")
    ).withColumn("n_features", size("features"))


def expand_combinations(combinations: DataFrame, features: Sequence[str]) -> DataFrame:
    """Explode each combination's feature list into rows. `same_as_id` is the lowest ID with an identical list."""
    group_lookup = from_json(
        lit(json.dumps({name: feature_group(name) for name in features})),
        "map<string, string>",
    )
    return (
        resolve_feature_lists(combinations, features)
        .withColumn(
            "same_as_id", F.min("combination_id").over(Window.partitionBy("features"))
        )
        .select("*", posexplode("features").alias("place", "feature"))
        .select(
            "combination_id",
            (col("place") + 1).alias("feature_no"),
            "combination",
            try_element_at(group_lookup, col("feature")).alias("feature_group"),
            "feature",
            "n_features",
            "same_as_id",
        )
    )
