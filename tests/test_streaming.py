"""Tests for stream restarts, batch replay and late data. Parity with batch results is tested separately against SQL."""

import os
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import pytest

from fraglens.plans import layout
from fraglens.sources.alignments import read_alignments
from fraglens.sources.tables import SCHEMAS
from fraglens.streaming import monitors, watch
from fraglens.streaming.arrivals import replay_table
from fraglens.streaming.ingest import ingest_files
from fraglens.streaming.runner import CHECKPOINT_FOLDER, STATE_PARTITIONS_SETTING
from tests.bam_writer import encode_bam
from tests.support import (
    get_file_mtimes,
    make_record,
    collect_sorted_rows,
    make_sam_line,
    write_files,
    write_table,
)

EARLY_RECORDS = [
    make_record(
        tlen=100,
        seq="AAAA",
        tags=["XM:Z:Z"],
        sequenced_at=datetime(2025, 3, 1, 23, 59, 59),
    ),
    make_record(sample_id="quiet", seq="AAAA", sequenced_at=datetime(2025, 4, 30)),
]
LATE_RECORDS = [
    make_record(
        tlen=size, seq="CCCC", tags=["XM:Z:z"], sequenced_at=datetime(2025, 3, 1)
    )
    for size in (100, 200, 400)
]


def delete_last_checkpoint_commit(output_dir: str) -> None:
    """Simulate a crash between writing and committing the last batch, so that it is replayed on restart."""
    (commits_dir,) = Path(output_dir, CHECKPOINT_FOLDER).glob("*/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("table", "columns", "expected"),
    [
        (
            "insert-sizes",
            ("sample_id", "insert_median", "n_fragments"),
            [("S", 150.0, 4), ("quiet", 150.0, 1)],
        ),
        (
            "methylation",
            ("sample_id", "cpg_meth_rate", "n_reads"),
            [("S", 0.25, 4), ("quiet", 0.0, 0)],
        ),
        ("top-motifs", ("motif_rank", "motif", "n"), [(1, "CCCC", 3), (2, "AAAA", 2)]),
        (
            "daily-yield",
            ("sequenced_on", "n_records"),
            [(date(2025, 3, 1), 4), (date(2025, 4, 30), 1)],
        ),
    ],
)
def test_reads_are_counted_exactly_once_across_restarts(
    spark, tmp_path, output, table, columns, expected
):
    def run_stream() -> list[tuple]:
        return collect_sorted_rows(
            watch.watch_reads(spark, f"{tmp_path}/in", output, table), *columns
        )

    write_table(tmp_path / "in/early.parquet", "alignments", EARLY_RECORDS)
    assert run_stream() != expected
    os.utime(
        write_table(tmp_path / "in/late.parquet", "alignments", LATE_RECORDS),
        (1e9, 1e9),
    )
    assert run_stream() == expected
    delete_last_checkpoint_commit(output)
    assert run_stream() == expected
    mtimes_before = get_file_mtimes(output)
    assert run_stream() == expected
    assert get_file_mtimes(output) == mtimes_before


def test_state_partition_count_is_independent_of_shuffle_partitions(
    spark, tmp_path, output, configure
):
    configure("spark.sql.shuffle.partitions", 5_000)
    configure(STATE_PARTITIONS_SETTING, 11)
    write_table(tmp_path / "in/early.parquet", "alignments", EARLY_RECORDS)
    watch.watch_reads(spark, f"{tmp_path}/in", output)
    assert len(list(Path(output, CHECKPOINT_FOLDER).glob("*/state/0/[0-9]*"))) == 11
    assert spark.conf.get("spark.sql.shuffle.partitions") == "5000"


@contextmanager
def unreadable(folder: str) -> Iterator[None]:
    """Temporarily corrupt the existing data files under a folder, so that any job reading them fails."""
    original_contents = {path: path.read_bytes() for path in get_file_mtimes(folder)}
    assert original_contents
    for path in original_contents:
        path.write_bytes(b"unreadable")
    yield
    for path, content in original_contents.items():
        path.write_bytes(content)


def test_late_batch_reads_histograms_only_for_affected_samples(spark, tmp_path, output):
    write_table(tmp_path / "in/early.parquet", "alignments", EARLY_RECORDS[1:])
    watch.watch_reads(spark, f"{tmp_path}/in", output, "insert-sizes")
    write_table(tmp_path / "in/late.parquet", "alignments", LATE_RECORDS)
    with unreadable(f"{output}/insert_size_counts"):
        summary_df = watch.watch_reads(spark, f"{tmp_path}/in", output, "insert-sizes")
    assert collect_sorted_rows(summary_df, "sample_id", "n_fragments") == [
        ("S", 3),
        ("quiet", 1),
    ]


def test_batch_writes_only_changed_rows(spark, tmp_path, output):
    for name, records in (("early", EARLY_RECORDS), ("late", LATE_RECORDS)):
        write_table(tmp_path / f"in/{name}.parquet", "alignments", records)
        watch.watch_reads(spark, f"{tmp_path}/in", output, "insert-sizes")
    assert collect_sorted_rows(
        spark.read.parquet(f"{output}/insert_size_summary/version=1"), "sample_id"
    ) == [("S",)]


def test_coverage_track_resumes_after_restart(spark, tmp_path, output):
    write_files(
        tmp_path, {"sheet.csv": "Run,disease_status\nS,als\nquiet,\nhidden,unknown\n"}
    )
    later_records = [make_record(pos=2_000_000)] * 3 + [
        make_record(sample_id="hidden"),
        make_record(sample_id="unlisted"),
    ]
    for name, records in (("early", EARLY_RECORDS), ("later", later_records)):
        write_table(tmp_path / f"in/{name}.parquet", "alignments", records)
        track_df = watch.watch_coverage(
            spark, f"{tmp_path}/in", f"{tmp_path}/sheet.csv", output
        )
    assert collect_sorted_rows(track_df) == [
        ("als", 0, 1, 25.0),
        ("als", 2, 3, 75.0),
        ("ctrl", 0, 1, 100.0),
    ]


def test_late_sheet_row_does_not_overwrite_higher_numbered_row(spark, tmp_path, output):
    write_table(
        tmp_path / "in/1.parquet",
        "sample_sheet",
        [(5, "A", "als"), (2, "B", "als"), (9, None, "als")],
    )
    watch.watch_sheet(spark, f"{tmp_path}/in", output)
    delete_last_checkpoint_commit(output)
    write_table(
        tmp_path / "in/2.parquet", "sample_sheet", [(1, "A", "ctrl"), (7, "B", None)]
    )
    assert collect_sorted_rows(watch.watch_sheet(spark, f"{tmp_path}/in", output)) == [
        ("A", 5, "als", 1, 2),
        ("B", 7, None, 0, 2),
    ]


def test_sam_lines_are_deduplicated_within_and_across_batches(spark, tmp_path, output):
    initial_lines = [
        ("A.sam", 1, "@HD"),
        ("A.sam", 20_000, make_sam_line()),
        ("A.sam", 3, "cut"),
        ("B.sam.tmp", 1, make_sam_line()),
    ]
    write_table(tmp_path / "in/1.parquet", "sam_lines", initial_lines * 2)
    assert collect_sorted_rows(watch.watch_lines(spark, f"{tmp_path}/in", output)) == [
        ("A.sam", "A", 1, 1, 1, 150)
    ]
    delete_last_checkpoint_commit(output)
    write_table(
        tmp_path / "in/2.parquet",
        "sam_lines",
        [*initial_lines, ("A.sam", 2, make_sam_line())],
    )
    assert collect_sorted_rows(watch.watch_lines(spark, f"{tmp_path}/in", output)) == [
        ("A.sam", "A", 2, 1, 2, 300)
    ]


def test_late_batch_reads_only_affected_alignment_and_quarantine_partitions(
    spark, tmp_path, output
):
    def make_lines(file_name: str, first_line_no: int) -> list[tuple]:
        return [
            (file_name, first_line_no, make_sam_line()),
            (file_name, first_line_no + 1, "cut"),
        ]

    write_table(tmp_path / "in/1.parquet", "sam_lines", make_lines("A.sam", 1))
    watch.watch_lines(spark, f"{tmp_path}/in", output)
    write_table(
        tmp_path / "in/2.parquet",
        "sam_lines",
        make_lines("A.sam", 90_000_000) + make_lines("B.sam", 1),
    )
    with unreadable(f"{output}/{layout.ALIGNMENTS}"), unreadable(
        f"{output}/{layout.QUARANTINE}"
    ):
        watch.watch_lines(spark, f"{tmp_path}/in", output)
    counts_df = watch.watch_lines(spark, f"{tmp_path}/in", output)
    assert collect_sorted_rows(counts_df, "sample_id", "n_records", "n_rejected") == [
        ("A", 2, 2),
        ("B", 1, 1),
    ]


@pytest.mark.parametrize(
    ("file_format", "set_aside"),
    [("sam", layout.QUARANTINE), ("bam", layout.DAMAGED_FILES)],
)
def test_only_new_alignment_files_are_loaded(
    spark, tmp_path, output, file_format, set_aside
):
    def run_ingestion(contents_by_sample: dict) -> list[tuple]:
        files = {
            f"{sample}.{file_format}": content
            for sample, content in contents_by_sample.items()
        }
        ingest_files(
            spark,
            write_files(tmp_path / "in", files | {"A.tmp": valid_content}),
            output,
            file_format,
        )
        return collect_sorted_rows(
            read_alignments(spark, f"{output}/{layout.ALIGNMENTS}")
            .groupBy("sample_id")
            .count()
        )

    valid_content = (
        encode_bam([make_record()] * 2)
        if file_format == "bam"
        else f"{make_sam_line()}\n{make_sam_line()}\n"
    )
    assert run_ingestion({"A": valid_content}) == [("A", 2)]
    assert run_ingestion({"B [1]": valid_content, "damaged": "made up"}) == [
        ("A", 2),
        ("B [1]", 2),
    ]
    delete_last_checkpoint_commit(output)
    assert run_ingestion({}) == [("A", 2), ("B [1]", 2)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output}/{set_aside}"), "file_name"
    ) == [(f"damaged.{file_format}",)]


@pytest.mark.parametrize("n_files", [1, 6])
def test_stored_table_is_replayed_in_multiple_batches(spark, tmp_path, output, n_files):
    for file_no in range(n_files):
        write_table(
            tmp_path / f"in/{file_no}.parquet",
            "alignments",
            [make_record()] * (12 // n_files),
        )
    daily_yield_df = monitors.monitor_daily_yield(
        replay_table(spark, f"{tmp_path}/in", SCHEMAS["alignments"]), output
    )
    assert collect_sorted_rows(daily_yield_df, "n_records") == [(12,)]
    assert len(list(Path(output, "daily_yield").glob("version=*"))) == 3
