"""Tests for the four feature families, using inputs small enough to verify by hand."""

from random import Random

import pytest

from fraglens.operators import insert_sizes, methylation, motifs, positions
from fraglens.operators.matrix import build_matrix_from_reads
from tests.support import alignments, assert_same_rows, make_record, collect_sorted_rows


@pytest.fixture(scope="module")
def reads(spark):
    return alignments(
        spark,
        [
            make_record(
                pos=5_010_000, tlen=150, seq="ACGTACGTAA", tags=["XM:Z:..Z.h.x..z"]
            ),
            make_record(
                flag=147,
                pos=5_010_100,
                tlen=-150,
                seq="TTTTACGTAA",
                tags=["XM:Z:..Z.h.X..z"],
            ),
            make_record(
                flag=65, pos=6_000_000, tlen=180, seq="GGGGACGTAA", tags=["XM:Z:ZZZZ"]
            ),
            make_record(pos=7_000_000, tlen=0, seq="CCCCACGTAA", tags=["XM:Z:HHh."]),
            make_record(pos=5_999_999, tlen=120, seq="ACG", tags=["XM:Z:zzz"]),
            make_record(pos=15_569_994, tlen=200, seq="NNACGGTTAA", tags=["XM:Z:..."]),
            make_record(pos=15_569_995, tlen=40, seq="AAAACCGGTT", tags=["XM:Z:Z"]),
            make_record(pos=31_139_989, tlen=160, seq="ACGTTTTTTT", tags=None),
            make_record(sample_id="unpaired", flag=65),
        ],
    )


def test_insert_size_features(reads):
    summary = insert_sizes.summarize_sizes(insert_sizes.count_fragments_by_size(reads))
    assert_same_rows(
        summary, [("S", 134.0, 150.0, 53.51635264103861, 40, 200, 40, 150, 5)]
    )


def test_quartiles_use_floor_ranks_and_median_is_interpolated(spark):
    rows = [
        make_record(sample_id=f"n{n:02d}", tlen=10 * rank)
        for n in (1, 2, 3, 4, 10)
        for rank in range(1, n + 1)
    ]
    summary = insert_sizes.summarize_sizes(
        insert_sizes.count_fragments_by_size(alignments(spark, rows))
    )
    assert set(
        collect_sorted_rows(
            summary, "sample_id", "insert_q25", "insert_median", "insert_q75"
        )
    ) == {
        ("n01", None, 10.0, None),
        ("n02", None, 15.0, 10),
        ("n03", None, 20.0, 20),
        ("n04", 10, 25.0, 30),
        ("n10", 20, 55.0, 70),
    }


def test_max_insert_sizes_do_not_overflow_or_lose_stddev_precision(spark):
    max_size = 2**31 - 1
    reads = alignments(
        spark, [make_record(tlen=max_size), make_record(tlen=max_size - 2)] * 3
    )
    summary = insert_sizes.summarize_sizes(insert_sizes.count_fragments_by_size(reads))
    assert collect_sorted_rows(
        summary, "insert_mean", "insert_median", "insert_stddev"
    ) == [(max_size - 1, max_size - 1, 1.0)]


def test_approximate_percentiles_are_observed_sizes_within_rank_error(spark):
    rng = Random(1)
    sizes = {
        "deep": sorted(rng.randint(1, 9_000) for _ in range(20_000)),
        "pair": [7, 9],
        "one": [5],
    }
    rows = [
        make_record(sample_id=sample, tlen=size)
        for sample in sizes
        for size in sizes[sample]
    ]
    estimates = insert_sizes.estimate_percentiles(
        alignments(spark, [*rows, make_record(tlen=-4)]).repartition(5)
    )
    assert collect_sorted_rows(estimates, "sample_id", "n_fragments") == [
        ("deep", 20_000),
        ("one", 1),
        ("pair", 2),
    ]
    for sample, n, *values in collect_sorted_rows(estimates):
        assert values == sorted(values)
        for fraction, value in zip(
            insert_sizes.PERCENTILES.values(), values, strict=True
        ):
            ranks = [
                rank
                for rank, size in enumerate(sizes[sample], start=1)
                if size == value
            ]
            assert min(abs(rank - fraction * n) for rank in ranks) <= 0.001 * n + 1


def test_motif_counts_in_file_order(reads):
    assert collect_sorted_rows(
        motifs.with_motif_rank(motifs.motif_counts(reads)),
        "side",
        "motif_rank",
        "motif",
        "n",
    ) == [
        ("end", 1, "TTTT", 1),
        ("start", 1, "ACGT", 2),
        ("start", 2, "NNAC", 1),
        ("start", 3, "AAAA", 1),
    ]


def test_motif_frequencies_are_normalized_by_side_total(reads):
    matrix = motifs.build_motif_matrix(motifs.motif_counts(reads), reads, top_n=2)
    assert matrix.features == ("start_ACGT", "start_AAAA", "end_TTTT")
    assert collect_sorted_rows(matrix.rows) == [
        ("S", [0.5, 0.25, 1.0]),
        ("unpaired", [0.0, 0.0, 0.0]),
    ]


def test_motif_counts_by_length_handle_duplicate_short_and_null_values(spark):
    # The incomplete records are synthetic.
    rows = [
        *[make_record(seq="ACGT", qual="555F")] * 2,
        make_record(seq="ACNT", qual="FF4F"),
        make_record(seq="ac", qual="*"),
        make_record(tlen=-150, seq="ACGT", qual="FF"),
        make_record(sample_id=None, seq="ACG", qual="4FF"),
        make_record(sample_id=None, seq="ACT", qual=None),
        *(make_record(seq=seq) for seq in ("*", "", None)),
        *(make_record(tlen=tlen) for tlen in (0, None)),
        *(make_record(flag=flag) for flag in (65, None)),
    ]
    expected = [
        ("S", 2, "start", "AC", 3, 3, 0.75),
        ("S", 2, "start", "ac", 1, 0, 0.25),
        ("S", 3, "start", "ACG", 2, 2, 2 / 3),
        ("S", 3, "start", "ACN", 1, 0, 1 / 3),
        ("S", 2, "end", "AC", 1, 1, 1.0),
        ("S", 3, "end", "ACG", 1, 0, 1.0),
        (None, 2, "start", "AC", 2, 1, 1.0),
        (None, 3, "start", "ACG", 1, 0, 0.5),
        (None, 3, "start", "ACT", 1, 1, 0.5),
    ]
    assert_same_rows(
        motifs.count_motifs_by_length(
            alignments(spark, rows).repartition(3), longest=3
        ),
        expected,
    )
    assert (
        collect_sorted_rows(motifs.count_motifs_by_length(alignments(spark, []))) == []
    )


def test_methylation_features(reads):
    expected = [
        ("S", 0.375, 0.5, 0.4, 0.4, 8, 2, 5, 6),
        ("unpaired", 0.0, 0.0, 0.0, 0.0, 0, 0, 0, 0),
    ]
    assert_same_rows(methylation.summarize_methylation(reads), expected)


def test_cpg_calls_are_mapped_to_reference_positions_by_cigar(spark):
    cigars = ["6M", "1S2M1I2M", "2M10D1X5N3=", "3H6M", "5M", "0M6M", "*"]
    reads = alignments(
        spark,
        [
            make_record(sample_id=cigar, pos=100, cigar=cigar, tags=["XM:Z:Z.zZ.z"])
            for cigar in cigars
        ],
    )
    positions_by_cigar = {cigar: [] for cigar in cigars}
    for cigar, position in collect_sorted_rows(
        methylation.extract_cpg_calls(reads), "sample_id", "site_pos"
    ):
        positions_by_cigar[cigar].append(position)
    ungapped = [100, 102, 103, 105]
    assert list(positions_by_cigar.values()) == [
        ungapped,
        [101, 103],
        [100, 112, 118, 120],
        ungapped,
        [],
        [],
        [],
    ]


def test_position_features(reads):
    assert collect_sorted_rows(positions.bin_counts(reads)) == [
        ("S", 5, 2),
        ("S", 15, 2),
        ("S", 31, 1),
    ]
    assert collect_sorted_rows(positions.summarize_positions(reads)) == [
        ("S", 3, 1, 1, 5),
        ("unpaired", 0, 0, 0, 0),
    ]


def test_bin_width_and_contig_length_are_configurable(reads):
    assert collect_sorted_rows(positions.bin_counts(reads, width=20_000_000)) == [
        ("S", 0, 4),
        ("S", 1, 1),
    ]
    assert collect_sorted_rows(
        positions.summarize_positions(reads, contig_length=16_000_000)
    )[0] == ("S", 1, 1, 3, 5)


def test_matrix_orders_feature_families_and_excludes_samples_without_fragments(reads):
    matrix = build_matrix_from_reads(reads)
    ((sample, values),) = collect_sorted_rows(matrix.rows)
    cells = list(zip(matrix.features, values, strict=True))
    assert sample == "S"
    assert cells[0] == ("insert_mean", 134.0)
    assert cells[8] == ("cpg_meth_rate", 0.375)
    assert cells[16:20] == [
        ("start_ACGT", 0.5),
        ("start_AAAA", 0.25),
        ("start_NNAC", 0.25),
        ("end_TTTT", 1.0),
    ]
    assert cells[20:] == [
        ("region1_count", 3),
        ("region2_count", 1),
        ("region3_count", 1),
        ("total_fragments", 5),
    ]
