"""Tests for per-sample text files: extraction output and consistent downstream reads across source types."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from fraglens.operators import insert_sizes, motifs, positions
from fraglens.operators.matrix import build_matrix_from_reads
from fraglens.plans import assembly, extraction, layout
from fraglens.sources import stage_files
from fraglens.sources.tables import table_path
from fraglens.workspace import get_core_count, get_shuffle_partitions
from tests.support import (
    alignments,
    assert_same_rows,
    get_file_mtimes,
    read_output_text,
    make_record,
    collect_sorted_rows,
    write_files,
    write_table,
)

RECORDS = [
    *(
        make_record(pos=5_000_000 + size, tlen=size, seq="ACGTT", tags=["XM:Z:Zzzz"])
        for size in (100, 110, 130)
    ),
    make_record(pos=40_000_000, tlen=140, seq="acgt"),
    make_record(tlen=-100, seq="TTTTT"),
    *(
        make_record(sample_id=sample, tlen=size)
        for sample in ("007", "Ü/1=%")
        for size in (5, 6, 7, 9)
    ),
    make_record(sample_id="unpaired", flag=65),
]
KINDS = [
    "insert_sizes",
    "end_motifs",
    "position_bins",
    *(summary.kind for summary in stage_files.SUMMARIES),
]


@pytest.fixture(scope="module")
def extracted(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("extraction")
    extraction.extract_features(
        spark,
        write_table(folder / "reads.parquet", "alignments", RECORDS),
        f"{folder}/out",
    )
    return f"{folder}/out"


def test_published_file_contents(extracted):
    def read_sample_text(kind: str, sample: str) -> str:
        return read_output_text(Path(extracted, kind, f"sample_id={sample}"))

    assert sorted(read_sample_text("insert_sizes", "S").split()) == [
        "100",
        "110",
        "130",
        "140",
    ]
    assert read_sample_text("end_motifs", "S").splitlines() == [
        "=== START MOTIFS ===",
        "      3 ACGT",
        "      1 acgt",
        "=== END MOTIFS ===",
        "      1 TTTT",
    ]
    assert (
        read_sample_text("end_motifs", "unpaired")
        == "=== START MOTIFS ===\n=== END MOTIFS ===\n"
    )
    assert (
        read_sample_text("position_bins", "S")
        == "# Position bins (1Mb windows)\n5 3\n40 1\n"
    )
    assert read_sample_text("position_stats", "unpaired") == "unpaired 0 0 0 0\n"
    assert read_sample_text("methylation", "S") == "S 0.25 0.0 0.0 0.25 12 0 0 3\n"
    header, *rows = read_output_text(
        f"{extracted}/{layout.POSITION_SUMMARY}"
    ).splitlines()
    assert (
        header == "sample_id region1_count region2_count region3_count total_fragments"
    )
    assert len(rows) == 4 and "S 3 0 1 4" in rows


def test_published_files_round_trip(spark, extracted):
    reads = alignments(spark, RECORDS)
    sizes = stage_files.parse_size_lists(
        stage_files.read_lines(spark, extracted, stage_files.INSERT_SIZES)
    )
    assert_same_rows(
        sizes.drop("n_skipped"), insert_sizes.count_fragments_by_size(reads)
    )
    motif_files = stage_files.read_files(
        spark, f"{extracted}/end_motifs", stage_files.END_MOTIFS
    )
    assert_same_rows(
        stage_files.parse_motif_files(motif_files), motifs.motif_counts(reads)
    )
    bin_files = stage_files.read_files(spark, extracted, stage_files.POSITION_BINS)
    assert_same_rows(
        stage_files.parse_bin_files(bin_files), positions.bin_counts(reads)
    )


def test_per_family_extraction_matches_full_extraction(
    spark, extracted, tmp_path, output
):
    def read_contents(folder: str) -> set[tuple]:
        parts = (
            part
            for part in get_file_mtimes(folder)
            if part.parent.name != layout.MOTIF_FEATURES
        )
        return {
            (part.parent.relative_to(folder), line)
            for part in parts
            for line in part.read_text().splitlines()
        }

    reads_path = write_table(tmp_path / "reads.parquet", "alignments", RECORDS)
    for family in ("insert-sizes", "end-motifs", "methylation", "positions"):
        extraction.extract_features(spark, reads_path, output, family)
    assert read_contents(output) == read_contents(extracted)


def test_high_depth_sample_is_split_into_part_files_despite_insert_size_skew(
    spark, output, monkeypatch
):
    monkeypatch.setattr(stage_files, "SIZES_PER_PART", 10)
    sizes = [5] * 10 + [7] + [150] * 95 + [170] * 4
    extraction.publish_insert_sizes(
        alignments(spark, [make_record(tlen=size) for size in sizes]), output
    )
    folder = Path(output, "insert_sizes/sample_id=S")
    assert sorted(map(int, read_output_text(folder).splitlines())) == sizes
    assert len(list(folder.glob("part-*"))) > 3


def test_extraction_without_samples_reads_back_empty(spark, output):
    extraction.publish_position_bins(alignments(spark, []), output)
    assert (
        collect_sorted_rows(
            stage_files.read_files(spark, output, stage_files.POSITION_BINS)
        )
        == []
    )


def test_archived_files_in_output_folder_are_not_overwritten(spark, tmp_path):
    reads = alignments(spark, RECORDS)
    write_files(tmp_path / "end_motifs", {"A_end_motifs.txt": "archived"})
    write_files(tmp_path, {layout.POSITION_SUMMARY: "archived"})
    for publish in (extraction.publish_end_motifs, extraction.publish_position_summary):
        with pytest.raises(FileExistsError, match="choose another output folder"):
            publish(reads, str(tmp_path))
    assert (tmp_path / "end_motifs/A_end_motifs.txt").read_text() == "archived"
    assert (tmp_path / layout.POSITION_SUMMARY).read_text() == "archived"


def test_partial_output_from_interrupted_write_is_overwritten(spark, tmp_path):
    write_files(tmp_path / "position_bins/_temporary", {})
    write_files(tmp_path / "position_bins/sample_id=stale", {"part-00000.txt": "1 1"})
    extraction.publish_position_bins(alignments(spark, [make_record()]), str(tmp_path))
    assert collect_sorted_rows(
        stage_files.read_files(spark, str(tmp_path), stage_files.POSITION_BINS),
        "sample_id",
    ) == [("S",)]


def test_matrix_from_published_files_matches_matrix_from_reads(
    spark, extracted, tmp_path, output, caplog
):
    caplog.set_level("INFO", "fraglens")
    write_files(tmp_path, {"sheet.csv": "Run,disease_status\n007,als\nabsent,ctrl\n"})
    assembled = assembly.assemble_matrix(
        spark, extracted, f"{tmp_path}/sheet.csv", output
    )
    expected = build_matrix_from_reads(alignments(spark, RECORDS))
    assert assembled.features == expected.features
    assert collect_sorted_rows(
        assembled.rows, "sample_id", "values"
    ) == collect_sorted_rows(expected.rows)
    assert collect_sorted_rows(assembled.rows, "sample_id", "disease_status") == [
        ("007", "als"),
        ("S", None),
        ("Ü/1=%", None),
    ]
    assert "Combined 3 samples with 23 features" in caplog.text
    header = read_output_text(f"{output}/{layout.FEATURE_MATRIX}").splitlines()[0]
    assert header == ",".join(["sample_id", *expected.features, "disease_status"])


def test_extraction_and_assembly_preserve_null_quartiles_of_low_depth_samples(
    spark, tmp_path, output
):
    records = [
        make_record(sample_id=f"has{n}", tlen=100 + size)
        for n in (1, 2, 3, 4)
        for size in range(n)
    ]
    extraction.extract_features(
        spark, write_table(tmp_path / "reads.parquet", "alignments", records), output
    )
    write_files(tmp_path, {"sheet.csv": "Run,disease_status\n"})
    assembled = assembly.assemble_matrix(
        spark, output, f"{tmp_path}/sheet.csv", f"{tmp_path}/assembled"
    )
    assert collect_sorted_rows(
        assembled.rows, "sample_id", "values"
    ) == collect_sorted_rows(build_matrix_from_reads(alignments(spark, records)).rows)
    assert collect_sorted_rows(assembled.complete().rows, "sample_id") == [("has4",)]


@pytest.mark.parametrize(
    "families", [["all"], ["insert-sizes", "end-motifs", "positions"]]
)
def test_extraction_respects_settings(spark, tmp_path, output, families):
    records = [
        make_record(pos=pos, seq=seq)
        for pos, seq in ((99, "ACG"), (100, "ACT"), (199, "TTT"), (200, "A"))
    ]
    reads_path = write_table(tmp_path / "reads.parquet", "alignments", records)
    settings = {
        "contig_length": 300,
        "motif_length": 2,
        "motif_count": 1,
        "legacy_headers": True,
    }
    for family in families:
        extraction.extract_features(spark, reads_path, output, family, **settings)
    assert read_output_text(f"{output}/position_stats/sample_id=S") == "S 1 2 1 4\n"
    assert read_output_text(f"{output}/end_motifs/sample_id=S").split()[4:8] == [
        "2",
        "AC",
        "1",
        "TT",
    ]
    header = read_output_text(f"{output}/{layout.INSERT_SIZE_SUMMARY}").splitlines()[0]
    assert header == "sample_id mean median stddev min max q25 q75 n_fragments"
    if families == ["all"]:
        assert read_output_text(f"{output}/{layout.MOTIF_FEATURES}").splitlines() == [
            "sample_id,start_AC",
            f"S,{2 / 3}",
        ]


@pytest.mark.parametrize("kind", KINDS)
def test_folder_and_table_sources_return_same_rows(spark, odd_tables, tmp_path, kind):
    files = {
        f"run {name}": text
        for name, text in collect_sorted_rows(
            pq.read_table(table_path(odd_tables, "stage_files"))
        )
    }
    parquet_path = write_table(
        tmp_path / "packed.parquet", "stage_files", files.items()
    )
    write_files(tmp_path / "any subfolder", files)
    assert_same_rows(
        stage_files.read_files(spark, str(tmp_path), kind),
        stage_files.read_files(spark, parquet_path, kind),
    )
    line_dfs = [
        stage_files.read_lines(spark, source, kind).filter("text != ''")
        for source in (str(tmp_path), parquet_path)
    ]
    assert_same_rows(*line_dfs)


def test_invalid_summary_files_are_reported_with_reason(spark, tmp_path, output):
    # The malformed files are synthetic.
    texts = {
        "sound": "sound 1  2 3\r\n",
        "cut": "cut 1 2",
        "moved": "x 1 2 3 6",
        "nan": "nan 1 2 -nan 6",
        "empty": "",
    }
    source = write_files(
        tmp_path / "in",
        {f"{sample}_position_stats.txt": text for sample, text in texts.items()},
    )
    assembly.collect_summaries(spark, source, output)
    assert (
        read_output_text(f"{output}/{layout.POSITION_SUMMARY}").splitlines()[-1]
        == "sound 1 0 2 3"
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{output}/{layout.INVALID_STAGE_FILES}"),
        "sample_id",
        "problem",
    ) == [
        ("cut", "wrong_field_count"),
        ("empty", "wrong_field_count"),
        ("moved", "wrong_sample_id"),
        ("nan", "bad_number"),
    ]


def test_file_listing_is_not_embedded_in_query_plan(spark, tmp_path, capsys):
    source = write_files(tmp_path, {"A_end_motifs.txt": "", "B_end_motifs.txt": "x"})
    files = stage_files.read_files(spark, source, stage_files.END_MOTIFS)
    files.explain()
    assert "LocalTableScan" not in capsys.readouterr().out
    assert collect_sorted_rows(files, "sample_id", "text") == [("A", ""), ("B", "x")]


def test_sample_file_writes_are_distributed_across_all_tasks(spark, output):
    reads = alignments(spark, [make_record(sample_id=f"S{i}") for i in range(60)])
    extraction.publish_end_motifs(reads, output)
    extraction.publish_position_bins(reads, output)
    for kind in (stage_files.END_MOTIFS, stage_files.POSITION_BINS):
        task_ids = [
            part.name.split("-")[1] for part in get_file_mtimes(f"{output}/{kind}")
        ]
        assert (len(task_ids), len(set(task_ids))) == (
            60,
            get_shuffle_partitions(spark),
        )


def test_partition_discovery_parallelism_is_capped_at_core_count(
    spark, tmp_path, configure
):
    configure("spark.sql.sources.parallelPartitionDiscovery.threshold", 32)
    n_samples = 40 + get_core_count(spark)
    context = spark.sparkContext
    for i in range(n_samples):
        write_files(
            tmp_path / f"position_bins/sample_id=S{i}", {"part-00000.txt": "1 1"}
        )
    write_files(tmp_path / "position_bins", {"_SUCCESS": ""})
    context.setLocalProperty("spark.jobGroup.id", "listing")
    try:
        files = stage_files.read_files(spark, str(tmp_path), stage_files.POSITION_BINS)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert files.count() == n_samples
    tracker = context.statusTracker()
    (stage,) = (
        stage
        for job in tracker.getJobIdsForGroup("listing")
        for stage in tracker.getJobInfo(job).stageIds
    )
    assert tracker.getStageInfo(stage).numTasks == get_core_count(spark)


def test_reads_published_files_in_external_session_with_own_checkpoint_dir(
    spark, tmp_path
):
    settings = {"spark.checkpoint.dir": str(tmp_path / "shared")}
    external_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.newSession(), settings
    )
    write_files(tmp_path / "position_bins/sample_id=S", {"part-00000.txt": "1 1"})
    write_files(tmp_path / "position_bins", {"_SUCCESS": ""})
    files = stage_files.read_files(
        external_session, str(tmp_path), stage_files.POSITION_BINS
    )
    assert collect_sorted_rows(files, "sample_id", "text") == [("S", "1 1")]
