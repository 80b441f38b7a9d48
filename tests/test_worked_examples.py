"""Small test cases with hand-computed results, for analyses otherwise validated only against their reference SQL."""

import math

import pytest

from fraglens.operators import (
    comparison,
    composition,
    coverage,
    methylation,
    positions,
    scoring,
    significance,
)
from fraglens.workspace import create_literal_df
from tests.support import (
    alignments,
    assert_same_rows,
    matrix,
    make_record,
    collect_sorted_rows,
    table,
)

MEGABASE = 1_000_000


def create_sample_classes_df(spark, **samples_by_class: str):
    rows = [
        (sample, class_name)
        for class_name, samples in samples_by_class.items()
        for sample in samples
    ]
    return create_literal_df(spark, rows, "sample_id string, class_name string")


def test_cpg_normalization_removes_bias_and_preserves_coverage_loss(spark):
    def make_bin_records(sample: str, bin_no: int, n_reads: int) -> list[dict]:
        calls = "z" * (bin_no + 1) + "." * (9 - bin_no)
        return [
            make_record(sample_id=sample, pos=bin_no * MEGABASE, tags=[f"XM:Z:{calls}"])
        ] * n_reads

    counts = {
        "biased": [10, 20, 30, 40, 50],
        "with a loss": [10, 20, 0, 40, 50],
        "steep": [0, 0, 0, 0, 50],
    }
    records = [
        read
        for sample, bin_counts in counts.items()
        for entry in enumerate(bin_counts)
        for read in make_bin_records(sample, *entry)
    ]
    normalized_pdf = (
        methylation.normalize_by_cpg_density(alignments(spark, records))
        .toPandas()
        .sort_values("bin_no")
    )
    pdfs_by_sample = dict(tuple(normalized_pdf.groupby("sample_id")))
    for sample, sample_pdf in pdfs_by_sample.items():
        assert sample_pdf.n.tolist() == counts[sample]
        assert sample_pdf.cpg_per_kb.tolist() == [100, 200, 300, 400, 500]
        assert (
            sample_pdf.expected_n.min() > 0
            and sample_pdf.expected_n.sum() == pytest.approx(sample_pdf.n.sum())
        )
    assert pdfs_by_sample["biased"].coverage_ratio.tolist() == pytest.approx([1] * 5)
    assert pdfs_by_sample["with a loss"].expected_n.tolist() == pytest.approx(
        [4, 14, 24, 34, 44]
    )


def test_counts_fragments_by_strand_of_origin(spark):
    records = [make_record(flag=flag) for flag in (99, 99, 147, 163, 3)] + [
        make_record(tlen=-150),
        make_record(flag=3, pos=MEGABASE),
    ]
    expected = [("S", "chr21", 0, 3, 1, 1, 0.75), ("S", "chr21", 1, 0, 0, 1, None)]
    assert (
        collect_sorted_rows(
            positions.count_fragments_by_strand_and_bin(alignments(spark, records))
        )
        == expected
    )


def test_motif_position_profile_and_enrichment(spark):
    reads_df = alignments(
        spark, [make_record(seq=seq) for seq in ("ACAC", "ACG", "TAC")]
    )
    expected = [
        ("start", "AC", 1, 0, 2, 2 / 3),
        ("start", "AC", 1, 1, 1, 1 / 3),
        ("start", "AC", 1, 2, 1, 1.0),
    ]
    assert_same_rows(
        composition.compute_motif_position_profile(reads_df, k=2, top_n=1), expected
    )
    enrichment_df = composition.compute_motif_enrichment(reads_df, k=2).select(
        "motif", "n", "background_n", "enrichment"
    )
    assert_same_rows(
        enrichment_df,
        [("AC", 2, 4, (2 / 3) / (4 / 7)), ("TA", 1, 1, (1 / 3) / (1 / 7))],
    )


def test_dinucleotides_ignore_case_and_exclude_unknown_bases(spark):
    composition_df = composition.dinucleotide_composition(
        alignments(spark, [make_record(seq="acgNCG"), make_record(seq="T")])
    )
    assert composition_df.count() == 16
    assert_same_rows(
        composition_df.where("n > 0"),
        [("S", "AC", 1, 1 / 3, 4 / 6), ("S", "CG", 2, 2 / 3, 4 / 6)],
    )


def test_coverage_runs_merge_across_adjacent_fragments_and_bin_boundaries(spark):
    spans = [(10, 10), (15, 10), (25, 5), (MEGABASE - 5, 10)]
    runs_df = coverage.compute_coverage_runs(
        alignments(spark, [make_record(pos=pos, tlen=tlen) for pos, tlen in spans])
    )
    expected = [(10, 15, 1), (15, 20, 2), (20, 30, 1), (MEGABASE - 5, MEGABASE + 5, 1)]
    assert collect_sorted_rows(runs_df, "start_pos", "end_pos", "depth") == expected


def test_gene_fragment_counts_use_half_open_interval_overlap(spark):
    reads_df = alignments(
        spark, [make_record(pos=pos, tlen=10) for pos in (90, 91, 100, 199, 200)]
    )
    region_rows = [
        (1, "gene", "G", "chr21", 100, 200),
        (2, "promoter", "P", "chr21", 1, 999),
    ]
    regions_df = table(spark, "genome_regions", region_rows)
    assert collect_sorted_rows(
        coverage.count_fragments_per_gene(reads_df, regions_df)
    ) == [("S", 1, "G", 3, 2, 400_000.0)]


def test_binding_site_offsets_are_strand_aware(spark):
    reads_df = alignments(
        spark,
        [
            make_record(pos=midpoint - 5, tlen=10)
            for midpoint in (4_975, 5_000, 6_000, 9_000)
        ],
    )
    sites = [
        (1, "binding_site", name, "chr21", 4_990, 5_010, strand)
        for name, strand in (("up", "+"), ("down", "-"))
    ]
    profile_df = coverage.compute_binding_site_profile(
        reads_df,
        table(spark, "genome_regions", sites),
        create_sample_classes_df(spark, als="S"),
    )
    offsets = [("down", -1_000), ("down", 0), ("down", 20), ("up", -30), ("up", 0)]
    assert collect_sorted_rows(profile_df) == [
        (factor, "als", offset, 1, 250_000.0) for factor, offset in offsets
    ]


def test_boxplot_statistics_with_outlier(spark):
    features_df = matrix(
        spark,
        [[value] for value in (1, 2, 3, 4, 100, 5, 7, 999)],
        ["als"] * 5 + ["ctrl", "ctrl", None],
    )
    columns = (
        "class_name",
        "n",
        "q1",
        "median",
        "q3",
        "whisker_low",
        "whisker_high",
        "n_outliers",
    )
    expected = [("als", 5, 2, 3, 4, 1, 4, 1), ("ctrl", 2, 5.5, 6, 6.5, 5, 7, 0)]
    assert (
        collect_sorted_rows(
            comparison.compute_boxplot_comparison(features_df), *columns
        )
        == expected
    )
    assert collect_sorted_rows(comparison.find_outliers(features_df)) == [
        ("s0004", "f0", "als", "high", 100, -1, 7)
    ]


def test_differential_methylation_of_one_region(spark):
    calls_by_sample = {
        "A": "ZZZZ....",
        "B": "ZZzz....",
        "C": "ZZzz....",
        "D": "zzzz....",
    }
    reads_df = alignments(
        spark,
        [
            make_record(sample_id=sample, tags=[f"XM:Z:{calls}"])
            for sample, calls in calls_by_sample.items()
        ],
    )
    regions_df = table(
        spark, "genome_regions", [(7, "promoter", None, "chr21", 1_000, 1_004)]
    )
    levels_df = methylation.compute_region_methylation(
        methylation.extract_cpg_calls(reads_df), regions_df
    )
    # With two degrees of freedom, p = 1 - |t| / sqrt(t^2 + 2).
    t_stat = -math.sqrt(2)
    p_value = 1 - math.sqrt(2) / 2
    results_df = significance.run_region_methylation_tests(
        levels_df, create_sample_classes_df(spark, als="AB", ctrl="CD")
    )
    assert_same_rows(
        results_df, [(7, "promoter", 2, 2, 0.75, 0.25, t_stat, p_value, p_value)]
    )


def create_predictions_df(spark, replicates: list[dict[int, str]]):
    """Build fold predictions for four samples (the first two are cases), with the same labels for both models of a combination."""
    rows = [
        (
            1,
            combination_id,
            model,
            replicate_no,
            0,
            f"s{sample_no}",
            int(sample_no < 2),
            int(label),
        )
        for replicate_no, predictions in enumerate(replicates)
        for combination_id, labels in predictions.items()
        for sample_no, label in enumerate(labels)
        for model in ("RF", "LR")
    ]
    return table(spark, "fold_predictions", rows)


def test_rank_stability_across_replicates_with_tie(spark):
    predictions_df = create_predictions_df(
        spark, [{1: "1100", 2: "1100", 3: "0000"}, {1: "1000", 2: "0000", 3: "1100"}]
    )
    columns = ("combination_id", "n_first", "mean_rank", "best_rank", "worst_rank")
    expected = [(1, 1, 1.5, 1, 2), (2, 1, 2.0, 1, 3), (3, 1, 2.0, 1, 3)]
    assert (
        collect_sorted_rows(
            scoring.compute_rank_stability(
                scoring.compute_fold_confusion_matrices(predictions_df)
            ),
            *columns,
        )
        == expected
    )


def test_ensemble_uses_top_four_combinations_and_predicts_negative_on_tie(spark):
    predictions_df = create_predictions_df(
        spark, [{1: "1100", 2: "1110", 3: "1000", 4: "1010", 5: "0111"}]
    )
    leaderboard_df = scoring.build_leaderboard(
        scoring.compute_fold_confusion_matrices(predictions_df),
        predictions_df.select("combination_id").distinct(),
    )
    assert_same_rows(
        scoring.compute_ensemble_scores(predictions_df, leaderboard_df),
        [(1, 0, 4, 2, 0.75, 2 / 3)],
    )


def test_coverage_artifact_detection_includes_empty_bins(spark):
    rows = [
        ("A", 1, 1),
        ("A", 1, 3),
        ("B", 1, 4),
        ("B", 2, 8),
        ("B", 3, 0),
        ("empty", 1, 0),
    ]
    artifacts_df = positions.detect_coverage_artifacts(
        create_literal_df(spark, rows, "sample_id string, bin_no bigint, n bigint")
    )
    assert_same_rows(
        artifacts_df,
        [
            ("A", 4, 2.0, 1, 4, 2.0, math.sqrt(2)),
            ("B", 12, 2 / 3, 1, 4, 6.0, -2 / math.sqrt(6)),
        ],
    )
