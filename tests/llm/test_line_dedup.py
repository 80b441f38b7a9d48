import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from fraglens.llm import queries, sql
from fraglens.llm.line_dedup import dedup_lines, is_within_edit_distance
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    get_executed_plan,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows, run_sql


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def brute_force_dedup(
    rows: list[tuple], max_edits: int, min_near_length: int
) -> list[tuple]:
    def is_duplicate(line: str, other: str) -> bool:
        max_distance = max_edits if min(len(line), len(other)) >= min_near_length else 0
        return (
            line != ""
            and abs(len(line) - len(other)) <= max_distance
            and edit_distance(line, other) <= max_distance
        )

    seen, result = set(), []
    for doc_id, text in sorted(rows):
        retained_lines, removed_line_nos = [], []
        for line_no, raw_line in enumerate(text.split("\n")):
            line = raw_line.strip(" \t\r")
            if any(is_duplicate(line, other) for other in seen):
                removed_line_nos.append(line_no)
            else:
                retained_lines.append(raw_line)
            seen.add(line)
        result.append((doc_id, "\n".join(retained_lines), removed_line_nos))
    return result


def mutate_line(rng: random.Random, line: str) -> str:
    for _ in range(rng.randint(0, 4)):
        pos = rng.randint(0, len(line))
        line = (
            line[:pos]
            + rng.choice(["", "a", "b", "é", "😀", " "])
            + line[pos + rng.randint(0, 1) :]
        )
    return line


@given(st.text("abé", max_size=7), st.text("abé", max_size=7), st.integers(0, 3))
def test_is_within_edit_distance_matches_reference(left, right, max_distance):
    assert is_within_edit_distance(left, right, max_distance) == (
        edit_distance(left, right) <= max_distance
    )


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_dedup_lines_matches_brute_force(spark, max_edits):
    rng = random.Random(max_edits)
    base_lines = ["".join(rng.choices("abc", k=rng.randint(0, 16))) for _ in range(60)]
    doc_ids = rng.sample(range(-50, 500), 60)
    rows = [
        (doc_id, "\n".join(mutate_line(rng, rng.choice(base_lines)) for _ in range(6)))
        for doc_id in doc_ids
    ]
    assert_same_rows(
        dedup_lines(documents(spark, rows), max_edits, 5),
        brute_force_dedup(rows, max_edits, 5),
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_line = "".join(random.Random(0).choices("abcdefg ", k=200_000)) + "z"
    separator_line = "-" * 50_000
    rows = [
        (None, "Comes before every id"),
        (1, None),
        (2, ""),
        (3, "A row that is repeated\n\n \nComes before every id"),
        (3, "A row that is repeated\n\n \nComes before every id"),
        (4, "  A row that is repeated!\r\nYes\nYet\nYes"),
        (5, f"a{long_line}\n{separator_line}"),
        (6, f"b{long_line}\n{separator_line}-"),
    ]
    result_df = dedup_lines(with_conflicting_columns(documents(spark, rows))).cache()
    assert_conflicting_columns_preserved(result_df)
    assert_same_rows(
        result_df.select("doc_id", "text", "removed_lines"),
        [
            (None, "Comes before every id", []),
            (1, None, []),
            (2, "", []),
            (3, "A row that is repeated\n\n ", [3]),
            (3, "A row that is repeated\n\n ", [3]),
            (4, "Yes\nYet", [0, 3]),
            (*rows[6], []),
            (6, "", [0, 1]),
        ],
    )


def test_shared_line_is_kept_once_across_texts_with_same_id(spark):
    result_df = dedup_lines(documents(spark, [(1, "shared\none"), (1, "shared\ntwo")]))
    assert sorted(
        line
        for (text,) in collect_sorted_rows(result_df, "text")
        for line in text.split()
    ) == ["one", "shared", "two"]


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(dedup_lines(documents(spark, []))) == []


@pytest.mark.usefixtures("no_broadcasts")
def test_near_duplicate_detection_and_reassembly_reuse_text_shuffle(spark, output):
    rows = [
        (1, "A line that comes again"),
        (2, "A line that comes again!\nand one that stays"),
    ]
    with_conflicting_columns(documents(spark, rows)).write.parquet(output)
    plan = get_executed_plan(dedup_lines(spark.read.parquet(output)))
    assert "MapInArrow" in plan
    assert len(re.findall(r"FileScan parquet \[doc_id", plan)) == 1


def test_sample_corpus_matches_reference_sql(spark, tables):
    assert_same_rows(
        queries.deduplicated_lines(spark, tables),
        run_sql(tables, sql.get_query_sql("deduplicated_lines")),
    )
