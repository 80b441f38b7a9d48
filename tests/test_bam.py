import gzip
import struct
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from fraglens.plans import layout
from fraglens.plans.ingest import ingest_bam
from fraglens.queries import features, loading
from fraglens.sources import bam
from fraglens.sources.bam import read_bam
from fraglens.sources.bam_records import decode_records
from fraglens.sources.tables import RECORD_FIELDS, table_path
from tests.bam_writer import encode_bam, compress_bgzf, encode_record, header
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    make_record,
    collect_sorted_rows,
    write_files,
    write_table,
)

EDGE_CASE_RECORDS = [
    make_record(
        tags=[
            f"X{i}:i:{value}"
            for i, value in enumerate((-1, 200, -300, 60_000, -70_000, 4_000_000_000))
        ]
    ),
    make_record(
        tags=[
            "XA:A:!",
            "XF:f:0.25",
            "XH:H:1AE3",
            "XM:Z:",
            "CO:Z:a b:é",
            "XB:B:s,-1,300",
            "XC:B:f,1.5",
            "XD:B:C",
        ]
    ),
    make_record(
        flag=77,
        rname="*",
        pos=0,
        mapq=0,
        cigar="*",
        rnext="*",
        pnext=0,
        tlen=0,
        seq="*",
        qual="*",
    ),
    make_record(
        rnext="chr20",
        mapq=255,
        cigar="1H2S3M4I5D6N1P1=1X",
        tlen=-250_000,
        seq="ACGTN=MRWYB",
        qual="*",
    ),
    make_record(qname="q" * 200, seq="GATTACA" * 300, qual="!5I~FF:" * 300),
    make_record(),
    make_record(),
]


def random_records(n: int) -> list[dict]:
    rng = Random(n)
    return [
        make_record(
            qname=f"r{i}",
            pos=rng.randrange(10**7),
            tlen=rng.choice([-9, 150, 170]),
            seq=seq,
            qual="F" * 31,
        )
        for i in range(n)
        for seq in ["".join(rng.choices("ACGT", k=31))]
    ]


def to_numbered_rows(
    file_name: str, sample_id: str, records: list[dict]
) -> list[tuple]:
    return [
        (file_name, i, sample_id, *map(record.get, RECORD_FIELDS))
        for i, record in enumerate(records, start=1)
    ]


def test_ingest_decodes_records_and_reports_corrupt_files(spark, tmp_path, output):
    valid_bam = encode_bam(EDGE_CASE_RECORDS, block_bytes=100)
    record_bytes = encode_record(make_record())
    # These corruption cases are synthetic.
    corrupt_files = {
        "empty.bam": b"",
        "text.bam": b"@HD\tVN:1.6\n" * 10,
        "no end.bam": valid_bam[:-28],
        "cut block.bam": valid_bam[:-40] + valid_bam[-28:],
        "checksum.bam": valid_bam[:-36] + bytes([valid_bam[-36] ^ 1]) + valid_bam[-35:],
        "other content.bam": compress_bgzf(b"BAI\1" + bytes(20)),
        "cut header.bam": compress_bgzf(header()[:-2]),
        "cut record.bam": compress_bgzf(header() + record_bytes + record_bytes[:-1]),
        "unknown contig.bam": compress_bgzf(
            header() + record_bytes[:4] + struct.pack("<i", 9) + record_bytes[8:]
        ),
        "unknown tag type.bam": compress_bgzf(
            header() + encode_record(make_record(tags=["XX:Q:1"]))
        ),
    }
    name = "Ü+1 %.deduplicated.sorted_ds10mill_chr21.bam"
    files = {
        name: valid_bam,
        "no records.bam": encode_bam([]),
        "A.bam.bai": valid_bam,
        **corrupt_files,
    }

    records_df = ingest_bam(spark, write_files(tmp_path / "bam files", files), output)
    assert collect_sorted_rows(records_df) == to_numbered_rows(
        name, "Ü+1 %", EDGE_CASE_RECORDS
    )
    reported_files = collect_sorted_rows(
        spark.read.parquet(f"{output}/{layout.DAMAGED_FILES}"), "file_name"
    )
    assert reported_files == sorted((file_name,) for file_name in corrupt_files)


@pytest.mark.parametrize("packed", [False, True], ids=["folder", "table"])
def test_decodes_large_file_in_byte_ranges(spark, tmp_path, packed):
    records = [*random_records(1_500), *EDGE_CASE_RECORDS, *random_records(500)]
    large_bam = encode_bam(records, block_bytes=900)
    files = {
        "deep.bam": large_bam,
        "spoilt.bam": large_bam[:50_000] + bytes(9) + large_bam[50_009:],
        "one.bam": encode_bam([make_record()]),
    }
    source = write_files(tmp_path, files)
    if packed:
        source = write_table(tmp_path / "packed.parquet", "bam_files", files.items())

    delivery = read_bam(spark, source, range_bytes=3_000)
    assert collect_sorted_rows(delivery.records) == to_numbered_rows(
        "deep.bam", "deep", records
    ) + to_numbered_rows("one.bam", "one", [make_record()])
    assert collect_sorted_rows(delivery.damaged, "file_name") == [("spoilt.bam",)]


def test_range_decoding_ignores_false_record_boundaries(spark, tmp_path):
    embedded_bytes = b"".join(map(encode_record, random_records(60)))
    records = [
        *random_records(20),
        make_record(tags=[f"XB:B:C,{','.join(map(str, embedded_bytes))}"]),
        *random_records(30),
    ]
    source = write_files(tmp_path, {"A.bam": encode_bam(records, block_bytes=500)})
    assert collect_sorted_rows(
        read_bam(spark, source, range_bytes=1_500).records
    ) == to_numbered_rows("A.bam", "A", records)


def test_decodes_small_files_in_size_limited_batches(monkeypatch):
    content = encode_bam(EDGE_CASE_RECORDS)
    batch_sizes = []

    def decode_records_spy(records, contigs):
        batch_sizes.append(len(records))
        return decode_records(records, contigs)

    monkeypatch.setattr(bam, "decode_records", decode_records_spy)
    monkeypatch.setattr(bam, "SMALL_FILE_BYTES", 40 * len(content))
    full_range = {
        "size": len(content),
        "content": content,
        "range_start": 0,
        "range_end": len(content),
    }
    list(bam._decode_ranges(full_range | {"file_name": f"{i}.bam"} for i in range(100)))
    assert batch_sizes == [n_files * len(EDGE_CASE_RECORDS) for n_files in (40, 40, 20)]


def test_batching_tracks_record_numbers_contigs_and_errors_per_file(spark, tmp_path):
    samples = {
        f"S{i}": [*random_records(i % 3), *EDGE_CASE_RECORDS[: i % 8]]
        for i in range(120)
    }
    files = {
        f"{name}.bam": encode_bam(records, block_bytes=300)
        for name, records in samples.items()
    }
    samples["renamed"] = [make_record(rname="chr22")]
    files["renamed.bam"] = compress_bgzf(
        header().replace(b"chr21", b"chr22") + encode_record(make_record())
    )
    # These corruption cases are synthetic.
    files["open tag.bam"] = compress_bgzf(
        header() + encode_record(make_record(tags=["XX:Z:a"]))[:-1] + b"b"
    )
    files["cut.bam"] = files["S1.bam"][:-1]

    delivery = read_bam(
        spark, write_table(tmp_path / "packed.parquet", "bam_files", files.items())
    )
    expected = [
        row
        for name, records in samples.items()
        for row in to_numbered_rows(f"{name}.bam", name, records)
    ]
    assert_same_rows(delivery.records, expected)
    assert collect_sorted_rows(delivery.damaged, "file_name") == [
        ("cut.bam",),
        ("open tag.bam",),
    ]


def test_matrix_from_bam_matches_matrix_from_reads(spark, tmp_path):
    samples = {
        "A": random_records(40),
        "B": [*EDGE_CASE_RECORDS, make_record(tags=["XM:Z:Zz.xXhH."])],
    }
    files = [(f"{name}.bam", encode_bam(records)) for name, records in samples.items()]
    write_table(tmp_path / "bam_files.parquet", "bam_files", files)
    rows = [
        record | {"sample_id": name}
        for name, records in samples.items()
        for record in records
    ]
    write_table(tmp_path / "alignments.parquet", "alignments", rows)
    write_table(tmp_path / "sample_sheet.parquet", "sample_sheet", [(1, "A", "als")])
    expected_df = features.feature_matrix_from_reads(spark, str(tmp_path))
    assert_same_rows(
        features.feature_matrix_from_bam(spark, str(tmp_path)), expected_df
    )


def test_matrix_from_bam_compacts_small_files(spark, tmp_path, output, monkeypatch):
    insert_sizes = {f"S{i:02d}": 100 + i for i in range(80)}
    files = [
        (f"{name}.bam", encode_bam([make_record(tlen=size)]))
        for name, size in insert_sizes.items()
    ]
    write_table(tmp_path / "bam_files.parquet", "bam_files", files)
    write_table(tmp_path / "sample_sheet.parquet", "sample_sheet", [(1, "S00", "als")])
    monkeypatch.setattr(features, "new_folder", lambda *_: output)
    features_df = features.feature_matrix_from_bam(spark, str(tmp_path))
    assert collect_sorted_rows(
        features_df.filter("feature = 'insert_mean'"), "sample_id", "value"
    ) == list(insert_sizes.items())
    assert 0 < len(get_file_mtimes(Path(output, layout.ALIGNMENTS))) <= 32


def count_records(file_bytes: bytes) -> int:
    """Count BAM records with a sequential scan. Return 0 if the file is truncated or fails to decompress."""
    try:
        content = gzip.decompress(file_bytes)
    except (EOFError, OSError):
        return 0

    def skip_length_prefixed(offset: int) -> int:
        return offset + 4 + struct.unpack_from("<i", content, offset)[0]

    offset, n_records = skip_length_prefixed(4) + 4, 0
    for _ in range(struct.unpack_from("<i", content, offset - 4)[0]):
        offset = skip_length_prefixed(offset) + 4
    while offset < len(content):
        offset, n_records = skip_length_prefixed(offset), n_records + 1
    return n_records if file_bytes.endswith(compress_bgzf(b"")) else 0


def test_sample_study_record_counts_match_sequential_scan(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    files = collect_sorted_rows(pq.read_table(table_path(data_dir, "bam_files")))
    expected = {
        name: n
        for name, content in files
        if name.endswith(".bam") and (n := count_records(content))
    }
    assert (
        dict(
            collect_sorted_rows(
                loading.bam_ingest(spark, data_dir).groupBy("file_name").count()
            )
        )
        == expected
    )
