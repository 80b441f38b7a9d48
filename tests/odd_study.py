"""Generate a small synthetic study with boundary values, duplicates and malformed records."""

import math
from datetime import datetime, timedelta
from itertools import product
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from fraglens.features import (
    INSERT_SIZE_FEATURES,
    METHYLATION_FEATURES,
    POSITION_FEATURES,
)
from tests.support import make_record, make_sam_line, write_table

SAMPLES = ["A", "a", "B 1", "Ü=é%41", "", "007", "C", "D", "E", "F", "G", "H", 'q"x,y']
STATUSES = [
    "als",
    "ctrl",
    "als",
    "ctrl",
    "als",
    "ctrl",
    "als",
    "ctrl",
    None,
    "unknown",
    "ALS",
    "",
    "ctrl ",
]
POSITIONS = [
    -5,
    0,
    1,
    8_185,
    8_192,
    999_999,
    1_000_000,
    15_569_994,
    15_569_995,
    31_139_988,
    31_139_989,
    50_000_000,
]
SEQUENCES = [
    "*",
    "",
    "ACG",
    "ACGT",
    "acgtACGT",
    "NNACGGTT",
    "ÄCGTÄCGT",
    "TTTTTTTTT",
    "AC GTAAC",
    "GATTACA" * 30,
]
QUALITIES = ["*", "FF", "FFFFFFFF", "554FFFFF", "FFFF!FFF", "éFFFFFFF"]
CIGARS = [
    "8M",
    "8M",
    "2S6M",
    "3M2I3M",
    "3M5D5M",
    "4=1X3=",
    "4M9000N4M",
    "2H8M1P",
    "08M",
    "0M8M",
    "9M",
    "8",
    "8m",
    "*",
]
TAGS = [
    None,
    [],
    [None, "XM:Z:zZ..hH.Z"],
    ["XM:Z:"],
    ["NM:i:1", "XM:Z:Z.z.xXhH", "XR:Z:CT", "XG:Z:GA"],
    ["XR:Z:", "XR:Z:GA", "XM:Z:ZZZZZZZZ", "XM:Z:zzzzzzzz"],
    ["XM:Z:é.Z.Uu.z", "XG:Z:ct"],
    ["XM:i:3", "xm:Z:Zz", "CO:Z:XM:Z:ZZ"],
]
MOTIFS = [
    *("".join(bases) for bases in product("at", repeat=4)),
    "aaca",
    "acaa",
    "tgtt",
    "ttgt",
]
FEATURES = [
    *INSERT_SIZE_FEATURES,
    *METHYLATION_FEATURES,
    *(f"{side}_{motif}" for side in ("start", "end") for motif in MOTIFS),
    *POSITION_FEATURES,
]


def write_edge_case_study(output_dir: Path, seed: int = 0) -> str:
    rng = Random(seed)
    tables = {
        "alignments": _make_alignments(rng),
        "sam_lines": _make_sam_lines(rng),
        "sample_sheet": _make_sample_sheet(rng),
        "stage_files": _make_stage_files(rng),
        "fold_predictions": _make_fold_predictions(rng),
        "feature_combinations": [
            (
                1,
                "A name of more than twenty letters",
                ["positions", "insert_size", "positions"],
            ),
            (2, 'Größe, "quoted"', ["Motifs", None, "methylation"]),
            (3, "", []),
            (4, "Two\nlines", ["methylation"]),
            (6, "Motifs", ["motifs"]),
        ],
        "genome_regions": _make_regions(rng),
        "genome_bins": [
            (
                contig,
                bin_no,
                1_000_000,
                rng.choice([0.9, 0.5, 0.25, 0.0, None, math.nan, math.inf, -1.0]),
            )
            for contig, bin_no in product(("chr21", "chr20"), (0, 1, 2, 15, 31))
        ],
    }
    for name, rows in tables.items():
        write_table(output_dir / f"{name}.parquet", name, rng.sample(rows, len(rows)))
    pq.write_table(_make_cohort(rng), output_dir / "cohort_features.parquet")
    return str(output_dir)


def _make_alignments(rng: Random) -> list[dict]:
    rows = [
        make_record(sample_id="improper", flag=65),
        make_record(sample_id="single"),
        make_record(sample_id="right", tlen=-9),
    ]
    for length in (1_023, 1_024, 1_025, 1_027, 1_028, 3_100):
        seq, methylation_calls = (
            "".join(rng.choices(alphabet, k=length)) for alphabet in ("ACGT", "Zz.h")
        )
        for cigar in (f"{length}M", f"2S1M7D{length - 3}M"):
            rows.append(
                make_record(
                    sample_id="long",
                    cigar=cigar,
                    seq=seq,
                    tags=[f"XM:Z:{methylation_calls}"],
                )
            )
    for i in range(700):
        size = rng.choice([0, 1, 2, 150, 150, 167, 170, 181, 9_000])
        shared_fields = {
            "sample_id": rng.choice(SAMPLES),
            "qname": f"r{i // 3}",
            "rname": rng.choice(["chr21", "chr21", "chr21", "chr20", "CHR21", "*"]),
            "pos": rng.choice(POSITIONS) + rng.choice([0, 0, 0, 3, 150]),
            "sequenced_at": datetime(2025, 3, 1)
            + timedelta(hours=rng.randrange(72), microseconds=-i % 2),
        }
        for tlen in rng.choice(
            [(size, -size)] * 5 + [(size,), (-size,), (size, size), (size, -size - 1)]
        ):
            mate = make_record(
                **shared_fields,
                tlen=tlen,
                flag=rng.choice(
                    [99, 147, 83, 163] * 3 + [3, 195, 65, 77, 355, 611, 1123, 2147]
                ),
                cigar=rng.choice(CIGARS),
                seq=rng.choice(SEQUENCES),
                qual=rng.choice(QUALITIES),
                tags=rng.choice(TAGS),
            )
            rows += [mate] * rng.choice([1, 1, 1, 1, 2])
    return rows


def _make_sam_lines(rng: Random) -> list[tuple]:
    headers = [
        "@HD\tVN:1.6",
        "@SQ\tSN:chr21\tLN:46709983",
        "@SQ\tLN:3000\tSN:chr21\tLN:5",
        "@SQ\tSN:chr21\tLN:0",
        "@SQ\tSN:chr20\tSN:chr21\tLN:9999999999",
        "@SQ\tSN:chr20\tLN:12x\tLN:30",
        "@SQX\tSN:chr21\tLN:7",
        "@SQ",
    ]
    malformed_lines = [
        "",
        " ",
        "\t" * 10,
        "cut\t99\tchr21",
        make_sam_line().rpartition("\t")[0],
        " @SQ",
        make_sam_line() + "\t\t",
    ]
    numeric_edge_cases = [
        "+5",
        " 5",
        "5 ",
        "1.0",
        "1e3",
        "",
        "-",
        "٣",
        2**31 - 1,
        2**31,
        -(2**31),
        "00000000000007",
    ]
    file_names = [
        "A.sam",
        "A.deduplicated.sorted_ds10mill_chr21.sam",
        "new one.sam",
        "N.sam",
        "T.sam.tmp",
        "U.SAM",
        ".sam",
    ]
    rows = [("headers.sam", 1, headers[0]), ("C.sam", 1, "foreign text")]
    for file_name, line_no in product(
        file_names, [*range(1, 60), 9_999, 10_000, 10_001, 5_000_000_000]
    ):
        candidate_lines = [
            rng.choice(headers),
            rng.choice(malformed_lines),
            make_sam_line(
                **{
                    rng.choice(["flag", "pos", "mapq", "pnext", "tlen"]): rng.choice(
                        numeric_edge_cases
                    )
                }
            ),
            make_sam_line(
                rname=rng.choice(["chr21", "chr20", "chrM"]),
                pos=rng.choice([999, 1_000, 2_000, *POSITIONS]),
                tlen=rng.choice([150, 150, 170, -150, 0]),
                tags=rng.choice(TAGS[3:]),
            ),
        ]
        rows += [
            (file_name, line_no, rng.choices(candidate_lines, [2, 1, 2, 6])[0])
        ] * rng.choice([1, 1, 1, 3])
    return rows


def _make_sample_sheet(rng: Random) -> list[tuple]:
    runs = [*SAMPLES, None, "i.1 ", " j.22", "J.3", "k.1.2"]
    earlier_entries = [(rng.choice(runs), rng.choice(STATUSES)) for _ in range(40)]
    notes = [None, "", 'a, "b"\r\nc', "Zürich"]
    return [
        (
            3 * row_id - 20,
            run,
            status,
            rng.choice([None, 61]),
            "plasma",
            rng.choice(["north", "île", None]),
            note,
        )
        for row_id, (run, status) in enumerate(
            [*earlier_entries, *zip(SAMPLES, STATUSES, strict=True)]
        )
        for note in [rng.choice(notes)]
    ]


def _make_stage_files(rng: Random) -> list[tuple]:
    def make_text(lines: list[str], n_lines: int) -> str:
        return rng.choice(["\n", "\r\n"]).join(
            rng.choices(lines, k=n_lines)
        ) + rng.choice(["", "\n"])

    def make_summary(sample: str, n_fields: int) -> str:
        fields = rng.choices(
            ["", "0", "12", "340", "0.75", "1e-05", "2E+3"], k=n_fields
        )
        if rng.random() < 0.2:
            fields[-1] = rng.choice(
                ["-nan", "-1", "1.", ".5", "1e999", "3 4", "3\t", "5\n6"]
            )
        return " ".join(
            [sample if rng.random() < 0.95 else "other", *fields]
        ) + rng.choice(["", "\n", "\r\n\n"])

    start_header = "=== START MOTIFS ==="
    end_header = "=== END MOTIFS ==="
    section_headers = [
        start_header,
        end_header,
        f"x {end_header} {start_header}",
        "=== END ===",
    ]
    motif_lines = [
        f"{rng.randrange(90):7d} {motif}"
        for motif in [*MOTIFS, "AAAA", "aaaa", "NNNN", "é`.,", '"q"'] * 2
    ]
    malformed_lines = [
        "",
        "3 a b",
        "x aaaa",
        "-4 aaaa",
        "1234567890123 aaaa",
        "\t5\ttttt\t",
        "0 cccc",
        "7\rgggg",
    ]
    bin_lines = [
        "# Position bins",
        "5 10",
        "5 2",
        " 6\t0 ",
        "0046 7",
        "12345 1",
        "7 x",
        "7 1 2",
        "9 999999999999",
        "",
    ]
    size_lines = [
        "150",
        "150",
        "167",
        " 170\t",
        "007",
        "0",
        "-3",
        "1.5",
        "1234567890",
        "999999999",
        "1 2",
        "",
        " ",
    ]
    files = dict.fromkeys(
        [
            "README.txt",
            "X_end_motifs.txt.bak",
            "empty_end_motifs.txt",
            "empty_insert_sizes.txt",
        ],
        "",
    )
    for sample in [*SAMPLES, "I", "j", "K.1"]:
        contents = {
            "end_motifs": make_text(
                [*section_headers * 2, *motif_lines, *malformed_lines], 90
            ),
            "position_bins": make_text(bin_lines, 8),
            "insert_sizes": make_text(size_lines, rng.choice([1, 3, 30])),
            "insert_stats": make_summary(sample, 8),
            "methylation": make_summary(sample, 8),
            "position_stats": make_summary(sample, 4),
        }
        files |= {
            f"{sample}_{kind}.txt": content
            for kind, content in contents.items()
            if rng.random() < 0.96
        }
    return list(files.items())


def _make_fold_predictions(rng: Random) -> list[tuple]:
    rows = []
    for study, combination, model, replicate in product(
        (1, 2, 3), range(1, 7), ("RF", "LR", "SVM"), range(3)
    ):
        for sample in range(rng.choice([0, 3, 10, 10, 10])):
            prediction = 0 if study == 3 else rng.choice([0, 1, 1, 2, None])
            row = (
                study,
                combination,
                model,
                replicate,
                sample % 5,
                f"s{sample}",
                sample % 3,
                prediction,
            )
            rows += [row] * rng.choice([1, 1, 2])
    return rows


def _make_regions(rng: Random) -> list[tuple]:
    rows = []
    for _ in range(90):
        kind = rng.choice(
            ["gene", "promoter", "enhancer", "cpg_island", "binding_site", "Gene"]
        )
        start = max(
            rng.choice(POSITIONS) + rng.choice([-9_000, -925, 0, 1, 4, 150, 1_075]), 1
        )
        end = start + rng.choice([0, 1, 3, 200, 20_000])
        name = rng.choice(["CTCF", "SPI1", None])
        contig = rng.choice(["chr21", "chr21", "chr20"])
        rows += [
            (kind, name, contig, start, end, rng.choice(["+", "-", None]))
        ] * rng.choice([1, 1, 2])
    return [(region_id, *row) for region_id, row in enumerate(rows)]


def _make_cohort(rng: Random) -> pa.Table:
    rows = []
    for i in range(70):
        row = {feature: rng.gauss(100, 5) for feature in FEATURES}
        status = rng.choice(STATUSES)
        row |= {
            "insert_min": 20,
            "insert_q25": rng.choice([150, 150, 150, 150, 151]),
            "chg_meth_rate": 0.1,
            "chh_meth_rate": 0.3 if status == "als" else 0.7,
            "n_reads": 10**10 + rng.randrange(1_000),
        }
        if i % 4 == 0:
            row[rng.choice(FEATURES[16:56])] = rng.choice(
                [None, math.nan, math.inf, -math.inf, 1e6]
            )
        rows.append({"sample_id": f"c{i}", **row, "disease_status": status})
    return pa.Table.from_pylist(rows)
