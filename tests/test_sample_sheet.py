import csv
import io
from itertools import product

import pytest

from fraglens.plans.ingest import load_sample_sheet
from fraglens.sources.sample_sheet import read_sample_sheet
from fraglens.sources.sinks import write_csv
from tests.support import read_output_text, collect_sorted_rows, table, write_files


@pytest.mark.parametrize(
    ("opening", "line_end"),
    [("", "\n"), ("\ufeff", "\r\n")],
    ids=["plain", "spreadsheet"],
)
def test_deduplicates_runs_keeping_last_row(spark, tmp_path, output, opening, line_end):
    lines = [
        "Run,Center,AGE,disease_status,note",
        'A,x,61,ctrl,"first, ""quoted""\nsecond line"',
        "B,x,n/a,ctrl,",
        "C,x,50,als,",
        ",x,1,als,",
        "B,x,n/a,als, padded ",
        "C,x,,,withdrawn",
    ]
    write_files(tmp_path, {"sheet.csv": opening + line_end.join(lines) + line_end})
    labels = load_sample_sheet(spark, f"{tmp_path}/sheet.csv", output)
    assert collect_sorted_rows(labels) == [
        ("A", "ctrl", 0, 61, None, None, 'first, "quoted"\nsecond line', 1, False),
        ("B", "als", 1, None, None, None, " padded ", 2, True),
        ("C", None, 0, None, None, None, "withdrawn", 2, True),
    ]


@pytest.mark.parametrize(
    ("text", "missing"),
    [("Run,status\nA,als", "disease_status"), ("", "run, disease_status")],
)
def test_rejects_sheet_missing_required_columns(spark, tmp_path, text, missing):
    write_files(tmp_path, {"sheet.csv": text})
    with pytest.raises(ValueError, match=f"lacks required columns: {missing}"):
        read_sample_sheet(spark, f"{tmp_path}/sheet.csv")


def test_multiple_files_require_row_id(spark, tmp_path):
    folder = write_files(
        tmp_path, dict.fromkeys(["a.csv", "b.csv"], "run,disease_status\nA,als")
    )
    with pytest.raises(ValueError, match="needs a column row_id"):
        read_sample_sheet(spark, folder)


def test_rejects_files_with_inconsistent_column_order(spark, tmp_path):
    files = {
        "a.csv": "row_id,run,disease_status\n1,A,als",
        "b.csv": "row_id,disease_status,run\n2,ctrl,B",
    }
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_sample_sheet(spark, write_files(tmp_path, files)).collect()


def test_ignores_unnamed_and_duplicate_columns(spark, tmp_path):
    write_files(
        tmp_path,
        {"sheet.csv": ",Run,x.y,X.Y,AGE,Age,disease_status\n0,A,1,2,61,old,als"},
    )
    sheet = read_sample_sheet(spark, f"{tmp_path}/sheet.csv")
    assert collect_sorted_rows(sheet, "run", "age", "disease_status") == [
        ("A", 61, "als")
    ]


def test_csv_round_trip_preserves_arbitrary_text(spark, output):
    tokens = [
        "",
        "a",
        " ",
        ",",
        '"',
        "'",
        "\\",
        "\n",
        "\r",
        "\t",
        "#",
        "\0",
        "é",
        "\ufeff",
        "\u2028",
        "😀",
    ]
    texts = [
        None,
        "null",
        "x" * 20_000,
        *sorted({"".join(parts) for parts in product(tokens, repeat=3)}),
    ]
    sheet = table(
        spark,
        "sample_sheet",
        [
            (row_id, text, text, None, text, text, text)
            for row_id, text in enumerate(texts)
        ],
    )
    write_csv(sheet.repartition(3), output)
    assert collect_sorted_rows(read_sample_sheet(spark, output)) == collect_sorted_rows(
        sheet
    )
    stdlib_reader = csv.DictReader(io.StringIO(read_output_text(output), newline=""))
    assert {row["run"] for row in stdlib_reader} >= set(texts[1:])
