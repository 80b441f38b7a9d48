"""Tests for jobs that publish to downstream consumers: frozen models, per-contig matrices and legacy headers."""

import json
from pathlib import Path
from random import Random

import numpy as np
import pytest

from fraglens.operators.matrix import FeatureSettings, build_matrix_from_reads
from fraglens.plans import consumers, deployment, genome_wide, layout
from fraglens.sources.matrix import read_matrix
from fraglens.sources.tables import table_path
from tests.support import (
    alignments,
    assert_same_rows,
    reference_logistic_probabilities,
    read_output_text,
    make_record,
    collect_sorted_rows,
    make_sam_line,
    write_files,
    write_table,
)


def make_read_pairs(
    sample_id: str, min_insert_size: int, n_pairs: int = 12, **overrides
) -> list[dict]:
    rng = Random(sample_id)
    return [
        make_record(
            sample_id=sample_id,
            seq="".join(rng.choices("AT", k=3)),
            pos=rng.randrange(300),
            tlen=sign * rng.randint(min_insert_size, min_insert_size + 60),
        )
        | overrides
        for sign in (1, -1) * n_pairs
    ]


def test_score_delivery_uses_frozen_motifs_and_scaling(spark, tmp_path, output):
    statuses = {f"S{i}": ("als", "ctrl")[i % 2] for i in range(8)}
    train_reads = [
        read
        for sample, status in statuses.items()
        for read in make_read_pairs(sample, 120 if status == "als" else 150)
    ]
    reads_path = write_table(tmp_path / "reads.parquet", "alignments", train_reads)
    sheet_path = write_table(
        tmp_path / "sheet.parquet",
        "sample_sheet",
        [(1, *entry) for entry in statuses.items()],
    )
    settings = FeatureSettings(contig_length=300, motif_length=2, motif_count=3)
    model_path = f"{tmp_path}/model"
    deployment.freeze_model(spark, reads_path, sheet_path, model_path, *settings)
    Path(reads_path).write_bytes(b"unreadable")

    new_reads = {
        "S0": make_read_pairs("S0", 170),
        "new": make_read_pairs("new", 110) + make_read_pairs("new", 110, seq="GGG"),
        "shallow": make_read_pairs("shallow", 110, n_pairs=2),
        "unpaired": make_read_pairs("unpaired", 110, flag=65),
    }
    sam_lines = {
        sample: [make_sam_line(**read) for read in reads]
        for sample, reads in new_reads.items()
    }
    files = {
        f"{sample}.sam": "\n".join(["a cut line, made up", *lines])
        for sample, lines in sam_lines.items()
    }
    scores = collect_sorted_rows(
        deployment.score_delivery(
            spark, model_path, write_files(tmp_path / "delivery", files), output
        )
    )

    train_matrix = build_matrix_from_reads(alignments(spark, train_reads), settings)
    test_matrix = build_matrix_from_reads(
        alignments(spark, new_reads["S0"] + new_reads["new"]),
        settings._replace(motif_count=99),
    )
    aligned_rows = (
        collect_sorted_rows(matrix.select(train_matrix.features).rows)
        for matrix in (train_matrix, test_matrix)
    )
    train_values, test_values = (
        np.array([values for _, values in rows]) for rows in aligned_rows
    )
    expected = reference_logistic_probabilities(
        train_values, np.array(list(statuses.values())) == "als", test_values
    )
    assert [row[3] for row in scores[:2]] == pytest.approx(expected, abs=1e-6)
    assert [row[:3] + row[4:] for row in scores[:2]] == [
        ("S0", 12, True, "ctrl"),
        ("new", 24, False, "als"),
    ]
    assert scores[2:] == [
        ("shallow", 2, False, None, None),
        ("unpaired", 0, False, None, None),
    ]
    assert spark.read.parquet(f"{output}/{layout.QUARANTINE}").count() == 4


def test_builds_separate_matrix_per_contig(spark, tmp_path, output):
    contig_lengths = {"chr1": 300, "odd/name": 90}
    reads_by_contig = {}
    for contig in (*contig_lengths, "unlisted"):
        reads_by_contig[contig] = make_read_pairs(
            f"on {contig}", 100, rname=contig
        ) + make_read_pairs("both", len(contig), rname=contig)
    bins = [("chr1", 0, 200), ("chr1", 1, 100), ("odd/name", 0, 90), ("no reads", 0, 5)]
    input_paths = (
        write_table(
            tmp_path / "reads.parquet",
            "alignments",
            [read for reads in reads_by_contig.values() for read in reads],
        ),
        write_table(tmp_path / "bins.parquet", "genome_bins", bins),
        write_table(tmp_path / "sheet.parquet", "sample_sheet", [(1, "both", "als")]),
    )
    features_df = genome_wide.extract_by_contig(
        spark, *input_paths, output, motif_length=3, motif_count=2
    )
    assert set(collect_sorted_rows(features_df, "contig")) == {("chr1",), ("odd/name",)}
    for contig, length in contig_lengths.items():
        partition_dir = f"{output}/{layout.CONTIGS}/contig={contig.replace('/', '%2F')}"
        published = read_matrix(spark, f"{partition_dir}/{layout.FEATURE_MATRIX}")
        expected = build_matrix_from_reads(
            alignments(spark, reads_by_contig[contig]), FeatureSettings(length, 3, 2)
        )
        assert published.features == expected.features
        assert_same_rows(published.rows.select("sample_id", "values"), expected.rows)


def test_legacy_outputs_use_consistent_feature_names(spark, odd_tables, output):
    table_names = ("alignments", "sample_sheet", "fold_predictions", "cohort_features")
    combinations_path = table_path(odd_tables, "feature_combinations")
    consumers.publish_legacy_tables(
        spark,
        *(table_path(odd_tables, name) for name in table_names),
        output,
        combinations_path,
    )
    best_configs = [
        json.loads(read_output_text(study_dir))
        for study_dir in Path(output, layout.BEST_FEATURES).glob("study_id=*")
    ]
    header = read_matrix(spark, f"{output}/{layout.FEATURE_MATRIX}").features
    assert header[:8] == (
        "mean",
        "median",
        "stddev",
        "min",
        "max",
        "q25",
        "q75",
        "n_fragments",
    )
    assert (
        len(best_configs)
        == len(list(Path(output, layout.CLASSIFICATION).glob("study_id=*/part-*")))
        == 3
    )
    assert not any(
        name.startswith("insert_")
        for config in best_configs
        for name in config["features"]
    )
