from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from fraglens.plans import incremental, layout
from fraglens.plans.incremental import ResultStore
from fraglens.sources import versioned
from fraglens.sources.alignments import read_alignments
from fraglens.sources.versioned import UpsertTable
from fraglens.workspace import create_literal_df
from tests.support import (
    alignments,
    assert_same_rows,
    get_file_mtimes,
    make_record,
    collect_sorted_rows,
    make_sam_line,
    write_files,
)

UNCHANGED = [
    make_record(sample_id="same"),
    make_record(sample_id="same", tlen=99, tags=None),
    make_record(sample_id="", flag=65),
]
BEFORE = [
    *UNCHANGED,
    make_record(sample_id="grown"),
    make_record(sample_id="edited", seq="AAAAAAAA"),
    make_record(sample_id="emptied"),
]
AFTER = [
    *reversed(UNCHANGED),
    *[make_record(sample_id="grown")] * 2,
    make_record(sample_id="edited", seq="CCCCCCCC"),
    make_record(sample_id="emptied", flag=65),
    make_record(sample_id="new"),
]


def test_extracts_only_new_and_changed_samples(spark, output):
    incremental.extract_changed_samples(alignments(spark, BEFORE), output)
    mtimes_before = get_file_mtimes(output)

    second_run_df = incremental.extract_changed_samples(
        alignments(spark, AFTER), output
    )
    assert dict(collect_sorted_rows(second_run_df, "sample_id", "action")) == {
        "": "skipped",
        "same": "skipped",
        "grown": "redone",
        "edited": "redone",
        "emptied": "redone",
        "new": "added",
    }
    assert mtimes_before.items() < get_file_mtimes(output).items()
    for name, extract in incremental.RESULT_TABLES.items():
        assert_same_rows(
            ResultStore(spark, output).read(name), extract(alignments(spark, AFTER))
        )

    mtimes_before = get_file_mtimes(output)
    third_run_df = incremental.extract_changed_samples(alignments(spark, AFTER), output)
    assert set(collect_sorted_rows(third_run_df, "action")) == {("skipped",)}
    assert get_file_mtimes(output) == mtimes_before


def test_failed_update_is_not_visible_to_readers(spark, output):
    def fail(_records) -> None:
        raise OSError("lost")

    store = ResultStore(spark, output)
    store.update(alignments(spark, BEFORE))
    committed_rows = collect_sorted_rows(store.overview())
    with pytest.raises(OSError, match="lost"):
        store.update(alignments(spark, AFTER), fail)
    assert collect_sorted_rows(store.overview()) == committed_rows

    assert store.update(alignments(spark, AFTER)).filter("was_stale").count() == 4
    assert (
        dict(collect_sorted_rows(store.overview(), "sample_id", "n_fragments"))["grown"]
        == 2
    )


def test_merge_delivery_overwrites_delivered_samples_and_is_idempotent(
    spark, tmp_path, output
):
    existing_records = [
        make_record(sample_id="kept"),
        *[make_record(sample_id="resequenced")] * 3,
    ]
    incremental.upsert_sample_records(alignments(spark, existing_records), output)
    (unchanged_partition,) = Path(output, layout.SAMPLE_RECORDS).glob("*kept")
    partition_mtimes = get_file_mtimes(unchanged_partition)

    files = {
        "resequenced.sam": make_sam_line(tlen=70),
        "new.sam": make_sam_line(tlen=80),
        "kept.sam": "@HD\nunreadable",
    }
    delivery_dir = write_files(tmp_path / "delivery", files)
    merged_df = incremental.merge_delivery(spark, delivery_dir, output)
    assert collect_sorted_rows(
        merged_df, "sample_id", "action", "n_records_before", "n_records", "insert_mean"
    ) == [
        ("kept", "kept", 1, 1, 150.0),
        ("new", "inserted", 0, 1, 80.0),
        ("resequenced", "replaced", 3, 1, 70.0),
    ]
    records_df = read_alignments(spark, f"{output}/{layout.SAMPLE_RECORDS}")
    assert collect_sorted_rows(records_df, "sample_id", "tlen") == [
        ("kept", 150),
        ("new", 80),
        ("resequenced", 70),
    ]
    assert get_file_mtimes(unchanged_partition) == partition_mtimes

    mtimes_before = get_file_mtimes(output)
    incremental.merge_delivery(spark, delivery_dir, output)
    assert get_file_mtimes(output) == mtimes_before


def test_table_upserts_across_snapshots_and_ignores_uncommitted_versions(
    spark, output, monkeypatch
):
    monkeypatch.setattr(versioned, "SNAPSHOT_INTERVAL", 2)
    schema = StructType.fromDDL("key string, value int")
    table = UpsertTable(spark, output, schema, ("key",))
    expected = {}
    assert table.read().count() == 0
    with pytest.raises(FileNotFoundError):
        versioned.read_current(spark, output)
    changes = [{"a": 1, "b": 2}, {"b": None}, {"c": 3}, {"a": 4}]
    for version in (0, 1, 2, 2, 3, 3):
        table.write(create_literal_df(spark, changes[version].items(), schema), version)
        expected |= changes[version]
        assert collect_sorted_rows(table.read()) == sorted(expected.items())

    write_files(Path(output, "version=4"), {"part-00000.parquet": "cut short"})
    assert table.latest_version() == 3
    assert collect_sorted_rows(versioned.read_current(spark, output, "key")) == sorted(
        expected.items()
    )
    assert not any("version=1" in path for path in table.read().inputFiles())
