import math
from collections import Counter

import pytest
from pyspark.sql.functions import desc, lit, xxhash64

from fraglens.operators import read_qc
from tests.support import alignments, make_record, collect_sorted_rows

DEPTHS = {"deep": 3_000, "middle": 400, "upper middle": 500, "": 1}


@pytest.fixture(scope="module")
def uneven(spark):
    """Build samples of varying depth, with one to three mapped or unmapped records per read name."""
    return alignments(
        spark,
        [
            make_record(
                sample_id=sample,
                qname=f"r{read_id:04d}",
                pos=read_id,
                flag=(99, 77)[read_id % 2],
                tags=None,
            )
            for sample, depth in DEPTHS.items()
            for read_id in range(depth)
            for _ in range(1 + read_id % 3)
        ],
    )


@pytest.fixture(scope="module")
def thinned(uneven):
    return collect_sorted_rows(read_qc.downsample(uneven))


def test_downsamples_to_lower_median_depth_keeping_all_records_per_read_name(
    uneven, thinned
):
    sampled_keys = {row[:2] for row in thinned}
    assert Counter(sample for sample, _ in sampled_keys) == {
        "deep": 400,
        "middle": 400,
        "upper middle": 400,
        "": 1,
    }
    assert thinned == [
        row for row in collect_sorted_rows(uneven) if row[:2] in sampled_keys
    ]


def test_downsampling_is_uniform(thinned):
    read_ids = {int(row[1][1:]) for row in thinned if row[0] == "deep"}
    for is_in_half in (
        lambda read_id: read_id < 1_500,
        lambda read_id: read_id % 2 == 0,
    ):
        assert abs(
            sum(map(is_in_half, read_ids)) / len(read_ids) - 0.5
        ) < 2 / math.sqrt(len(read_ids))


def test_downsampling_keeps_lowest_hashes_regardless_of_row_order_and_bucket_count(
    uneven, thinned, monkeypatch
):
    hashes_df = uneven.filter("sample_id = 'deep'").select(
        xxhash64(lit(42), "sample_id", "qname"), "qname"
    )
    expected_names = {
        name for _, name in sorted(set(collect_sorted_rows(hashes_df)))[:400]
    }
    assert {row[1] for row in thinned if row[0] == "deep"} == expected_names

    monkeypatch.setattr(read_qc, "TICKET_BAND_BITS", 3)
    assert (
        collect_sorted_rows(
            read_qc.downsample(uneven.orderBy(desc("pos")).repartition(3))
        )
        == thinned
    )


def test_target_depth_is_configurable(uneven):
    sampled_df = (
        read_qc.downsample(uneven, target=2).select("sample_id", "qname").distinct()
    )
    assert sampled_df.count() == 7
    with pytest.raises(ValueError, match="at least 1"):
        read_qc.downsample(uneven, target=0)


def test_distinct_molecules_are_estimated_within_two_percent(spark):
    molecule_counts = {"one": 1, "few": 30, "many": 5_000, "deep": 200_000}
    duplicated_df = (
        spark.createDataFrame(list(molecule_counts.items()), "sample_id string, n int")
        .selectExpr("sample_id", "explode(sequence(0, 3 * n - 1)) AS number")
        .selectExpr(
            "sample_id", "number div 30 AS pos", "number div 3 % 10 + 1 AS tlen"
        )
        .withColumns({"flag": lit(99), "rname": lit("chr21")})
    )
    estimates = collect_sorted_rows(
        read_qc.estimate_distinct_fragments(duplicated_df.repartition(4))
    )
    assert len(estimates) == len(molecule_counts)
    for sample, n_fragments, estimate, duplicate_rate in estimates:
        assert n_fragments == 3 * molecule_counts[sample]
        assert abs(estimate - molecule_counts[sample]) <= 0.02 * molecule_counts[sample]
        assert duplicate_rate == pytest.approx(1 - estimate / n_fragments)
