import gzip
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, count

from fraglens.plans import layout
from fraglens.plans.ingest import ingest_sam, validate_sam
from fraglens.sources import alignments
from fraglens.sources.alignments import read_alignments, replace_samples
from fraglens.sources.sam import read_sam
from fraglens.streaming.ingest import ingest_files
from tests.support import (
    get_file_mtimes,
    make_record,
    collect_sorted_rows,
    make_sam_line,
    table,
    write_files,
    write_table,
)

# The malformed lines are synthetic.
LINES = [
    "@HD\tVN:1.6",
    make_sam_line(tags=["NM:i:1", "XM:Z:..Z"]),
    "",
    "cut\t99\tchr21",
    make_sam_line(flag="0x2", pos="x"),
    make_sam_line(pos=2**31),
    make_sam_line(mapq="+4"),
    make_sam_line(pnext=" 1"),
    make_sam_line(tlen="1.0"),
    make_sam_line(tlen=-(2**31), seq="*", qual="*"),
]


def test_ingests_folder_and_quarantines_malformed_lines(spark, tmp_path, output):
    files = {
        "A.deduplicated.sorted_ds10mill_chr21.sam": "\n".join(LINES) + "\n",
        "A.sam": make_sam_line(tags=["XG:Z:CT"]) + "\r\n",
        "Ü+1 %.sam": make_sam_line(),
        "empty.sam": "",
        "B.sam.tmp": make_sam_line(),
        "C.sam.gz": gzip.compress(make_sam_line().encode()),
    }
    source = write_files(tmp_path / "delivery", files)
    first_run_rows = collect_sorted_rows(
        ingest_sam(spark, source, output), "sample_id", "line_no", "tlen", "tags"
    )
    assert first_run_rows == [
        ("A", 1, 150, ["XG:Z:CT"]),
        ("A", 2, 150, ["NM:i:1", "XM:Z:..Z"]),
        ("A", 10, -(2**31), []),
        ("Ü+1 %", 1, 150, []),
    ]
    reasons = [
        "empty",
        "too_few_fields",
        "bad_flag",
        "bad_pos",
        "bad_mapq",
        "bad_pnext",
        "bad_tlen",
    ]
    quarantined_rows = collect_sorted_rows(
        spark.read.parquet(f"{output}/{layout.QUARANTINE}"),
        "line_no",
        "reason",
        "line_text",
    )
    assert quarantined_rows == list(zip(range(3, 10), reasons, LINES[2:9], strict=True))
    assert (
        collect_sorted_rows(
            ingest_sam(spark, source, output), "sample_id", "line_no", "tlen", "tags"
        )
        == first_run_rows
    )


def test_line_numbers_are_preserved_across_input_splits(
    spark, tmp_path, output, configure
):
    configure("spark.sql.files.maxPartitionBytes", 3_000)
    configure("spark.sql.files.openCostInBytes", 1)
    line_counts = {"deep": 900, "shallow": 3, "middle": 70}
    files = {
        f"{sample}.sam": "\n".join(
            make_sam_line(pos=i, seq="A" * (9_000 if i == 50 else 8))
            for i in range(1, n + 1)
        )
        for sample, n in line_counts.items()
    }
    ingested_df = ingest_sam(spark, write_files(tmp_path / "delivery", files), output)
    expected = sorted(
        (sample, i, i) for sample, n in line_counts.items() for i in range(1, n + 1)
    )
    assert collect_sorted_rows(ingested_df, "sample_id", "line_no", "pos") == expected


def test_reading_low_depth_sample_prunes_other_partitions(
    spark, tmp_path, output, monkeypatch
):
    monkeypatch.setattr(alignments, "RECORDS_PER_STRETCH", 3)
    line_counts = {"007": 5, "other": 2, "shallow": 1}
    files = {
        f"{sample}.sam": "\n".join([make_sam_line()] * n)
        for sample, n in line_counts.items()
    }
    ingest_sam(spark, write_files(tmp_path / "delivery", files), output)

    alignments_path = Path(output, layout.ALIGNMENTS)
    assert {
        folder.name.partition("=")[2] for folder in alignments_path.glob("*=*")
    } == {"of-007", "of-other", "of-shallow"}
    for part in get_file_mtimes(alignments_path / "sample_folder=of-other"):
        part.write_bytes(b"unreadable")
    selected_df = read_alignments(
        spark, str(alignments_path), samples=["007", "shallow"]
    )
    assert collect_sorted_rows(selected_df.groupBy("sample_id").agg(count("seq"))) == [
        ("007", 5),
        ("shallow", 1),
    ]


def test_replace_samples_fully_overwrites_ingested_samples(
    spark, tmp_path, output, monkeypatch
):
    monkeypatch.setattr(alignments, "RECORDS_PER_STRETCH", 3)
    files = {
        "deep.sam": "\n".join([make_sam_line()] * 8),
        "shallow.sam": make_sam_line(),
        "kept.sam": make_sam_line(),
    }
    ingest_sam(spark, write_files(tmp_path / "delivery", files), output)
    path = f"{output}/{layout.ALIGNMENTS}"

    with pytest.raises(ValueError, match="all 3 stretches"):
        replace_samples(
            table(spark, "alignments", [make_record(sample_id="deep")]), path
        )
    new_records = [
        make_record(sample_id=sample, qname=f"r{i}", tlen=7)
        for sample in ("deep", "shallow")
        for i in range(40)
    ]
    replace_samples(table(spark, "alignments", new_records), path)
    counts = read_alignments(spark, path).groupBy("sample_id", "tlen").count()
    assert collect_sorted_rows(counts) == [
        ("deep", 7, 40),
        ("kept", 150, 1),
        ("shallow", 7, 40),
    ]


def test_records_are_shuffled_once_for_table_source_and_never_for_file_source(
    spark, tmp_path, capsys
):
    lines_path = write_table(
        tmp_path / "lines.parquet", "sam_lines", [("A.sam", 1, make_sam_line())] * 2
    )
    for source, n_shuffles in (
        (lines_path, 1),
        (write_files(tmp_path / "delivery", {"A.sam": make_sam_line()}), 0),
    ):
        records = read_sam(spark, source).records
        records.explain()
        plan = capsys.readouterr().out
        assert (plan.count("Exchange hashpartitioning"), plan.count("FileScan")) == (
            n_shuffles,
            1,
        )
        assert "staging" not in str(records.inputFiles())
        assert collect_sorted_rows(records, "line_no") == [(1,)]


def test_folder_without_sam_files_returns_empty_tables(spark, tmp_path, output):
    source = write_files(tmp_path / "delivery", {"notes.txt": "nothing yet"})
    assert ingest_sam(spark, source, output).count() == 0
    assert validate_sam(spark, source, output).count() == 0


def make_single_record_sam_files() -> dict[str, str]:
    """Return SAM text by file name for many samples, each with one valid record and one synthetic malformed line."""
    return {
        f"{sample}.sam": f"{make_sam_line()}\nunreadable"
        for sample in ["Ü+1 %", *(f"{i:03d}" for i in range(79))]
    }


@pytest.mark.parametrize("packed", [False, True], ids=["folder", "table"])
def test_low_depth_samples_share_files_and_remain_individually_readable(
    spark, tmp_path, output, monkeypatch, packed
):
    monkeypatch.setattr(alignments, "RECORDS_PER_OWN_FOLDER", 50)
    files = make_single_record_sam_files() | {
        "deep.sam": "\n".join([make_sam_line()] * 50)
    }
    lines = [
        (name, line_no, line)
        for name, text in files.items()
        for line_no, line in enumerate(text.splitlines(), start=1)
    ]
    source = write_files(tmp_path / "delivery", files)
    if packed:
        source = write_table(tmp_path / "lines.parquet", "sam_lines", lines)
    ingested_rows = collect_sorted_rows(
        ingest_sam(spark, source, output), "file_name", "line_no"
    )
    assert ingested_rows == sorted(
        (name, line_no) for name, line_no, line in lines if line != "unreadable"
    )

    alignments_path = Path(output, layout.ALIGNMENTS)
    quarantine_path = Path(output, layout.QUARANTINE)
    assert [folder.name for folder in alignments_path.glob("*=of-*")] == [
        "sample_folder=of-deep"
    ]
    assert (
        len(get_file_mtimes(alignments_path)) <= 33
        and len(get_file_mtimes(quarantine_path)) <= 32
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(quarantine_path)), "file_name"
    ) == sorted(zip(make_single_record_sam_files()))

    assert read_alignments(spark, str(alignments_path), samples=["deep"]).count() == 50
    for part in get_file_mtimes(alignments_path):
        if not {"007", "Ü+1 %"} & set(
            pq.ParquetFile(part).read()["sample_id"].to_pylist()
        ):
            part.write_bytes(b"unreadable")
    selected_df = read_alignments(spark, str(alignments_path), samples=["007", "Ü+1 %"])
    assert collect_sorted_rows(selected_df.groupBy("sample_id").agg(count("seq"))) == [
        ("007", 1),
        ("Ü+1 %", 1),
    ]


def test_replace_samples_preserves_other_samples_in_shared_partition(
    spark, tmp_path, output
):
    ingested_df = ingest_sam(
        spark,
        write_files(tmp_path / "delivery", make_single_record_sam_files()),
        output,
    )
    path = f"{output}/{layout.ALIGNMENTS}"
    unchanged_rows = collect_sorted_rows(ingested_df.filter("sample_id != '007'"))
    mtimes_before = get_file_mtimes(path)
    for tlen in (7, 8):
        replace_samples(
            table(
                spark,
                "alignments",
                [make_record(sample_id=sample, tlen=tlen) for sample in ("007", "new")],
            ),
            path,
        )
    stored_df = read_alignments(spark, path, ingested_df.schema)
    is_replaced = col("sample_id").isin("007", "new")
    assert collect_sorted_rows(stored_df.filter(is_replaced), "sample_id", "tlen") == [
        ("007", 8),
        ("new", 8),
    ]
    assert collect_sorted_rows(stored_df.filter(~is_replaced)) == unchanged_rows
    assert len(mtimes_before.items() - get_file_mtimes(path).items()) == 1


def test_streaming_ingest_does_not_duplicate_records_in_shared_partitions(
    spark, tmp_path, output
):
    files = make_single_record_sam_files()
    ingest_sam(spark, write_files(tmp_path / "delivery", files), output)
    landing_folder = write_files(
        tmp_path / "arriving", dict.fromkeys(["007.sam", "new.sam"], files["007.sam"])
    )
    ingest_files(spark, landing_folder, output, "sam")
    for name in (layout.ALIGNMENTS, layout.QUARANTINE):
        assert collect_sorted_rows(
            spark.read.parquet(f"{output}/{name}"), "file_name"
        ) == sorted(zip([*files, "new.sam"]))
