"""Tests that skew-handling operators, which split hot keys, match their naive equivalents."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, spark_partition_id

from fraglens.operators import joins
from fraglens.operators.order_statistics import compute_exact_quantiles
from fraglens.operators.running import RunningAggregate, with_running_aggregates
from tests.support import assert_same_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def skewed(spark):
    return spark.range(3_000, numPartitions=12).selectExpr(
        "if(id % 2 = 0, 'hot', string(id % 7)) AS sample_id",
        "id AS place",
        "nullif(hash(id) % 5, 0) AS value",
    )


@pytest.fixture(scope="module")
def lookup(spark):
    return spark.createDataFrame(
        pa.table({"sample_id": ["hot", "1", "1", "absent"], "name": list("abcd")})
    )


@pytest.mark.parametrize("stretch_length", [None, 1, 64])
def test_running_aggregates(skewed, stretch_length):
    preceding_window = (
        Window.partitionBy("sample_id")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = skewed.select(
        "*",
        F.sum("value").over(preceding_window),
        F.min("value").over(preceding_window),
    )
    bucket = floor(col("place") / stretch_length) if stretch_length else None
    running_sum = RunningAggregate(F.sum, col("value"))
    running_min = RunningAggregate(F.min, col("value"))
    assert_same_rows(
        with_running_aggregates(
            skewed,
            ["sample_id"],
            ["place"],
            bucket,
            total=running_sum,
            least=running_min,
        ),
        expected_df,
    )


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_lookup_join_spreads_hot_key_across_partitions(
    skewed, lookup, configure, how
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    joined_df = joins.join_dimension(skewed, lookup, ["sample_id"], how)
    assert_same_rows(joined_df, skewed.join(lookup, "sample_id", how))
    sample_partitions = collect_sorted_rows(
        joined_df.select("sample_id", spark_partition_id())
    )
    assert (
        len({partition for sample, partition in sample_partitions if sample == "hot"})
        > 3
    )


def test_lookup_table_size_is_estimated_from_content(spark):
    wide_df = spark.range(3).selectExpr(
        "id", "repeat('x', 1000) AS name", "struct(repeat('é', 500)) AS nested"
    )
    assert 6_000 < joins.estimate_size_in_bytes(wide_df) < 6_200
    assert joins.estimate_size_in_bytes(wide_df.limit(0)) == 0


@pytest.mark.parametrize("limit", [1, 10])
def test_filter_by_samples_using_predicate_or_join(skewed, lookup, monkeypatch, limit):
    monkeypatch.setattr(joins, "MAX_LISTED_KEYS", limit)
    assert_same_rows(
        joins.filter_by_samples(skewed, lookup),
        skewed.filter("sample_id IN ('hot', '1')"),
    )


def test_quantiles_of_large_groups_are_exact(spark):
    rng = np.random.default_rng(0)
    groups = {
        "continuous": rng.lognormal(size=60_002),
        "tied": rng.integers(4, size=20_000).astype(float),
        "two levels": np.repeat([1.0, 9.0], 6_000),
        "constant": np.full(10_000, 0.1),
        "small": np.array([3.0, -1.0]),
    }
    table = pa.concat_tables(
        pa.table({"group": [name] * len(values), "value": values})
        for name, values in groups.items()
    )
    fractions = {"q1": 0.25, "q2": 0.5, "q3": 0.75}
    expected = [
        (name, *np.quantile(values, list(fractions.values())).tolist())
        for name, values in groups.items()
    ]
    assert_same_rows(
        compute_exact_quantiles(
            spark.createDataFrame(table).repartition(7), ["group"], fractions
        ),
        expected,
    )
