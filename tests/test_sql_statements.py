"""Tests that every analysis with a SQL equivalent returns the same rows as DuckDB."""

from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from fraglens.queries import catalog, sql
from tests.support import assert_same_rows, run_sql

ANALYSES = catalog.analyses()
ANALYSES_WITH_SQL = sorted(ANALYSES.keys() & sql.names())
ANALYSES_WITH_LOOKUP_JOINS = [
    "binding_site_coverage",
    "contig_region_counts",
    "gene_fragment_counts",
    "mappability_normalized_bins",
    "region_methylation",
    "stream_class_coverage",
    "top_combination_ensemble",
]


@pytest.fixture(scope="module")
def studies(tables, odd_tables) -> dict[str, str]:
    return {"sample": tables, "odd": odd_tables}


@pytest.fixture(scope="module")
def analysis_runs(request, spark, studies) -> dict[tuple[str, str], Future]:
    """Run the analyses for the selected tests concurrently, since they mostly wait on query planning."""

    def run_analysis(study: str, name: str) -> pa.Table:
        return ANALYSES[name](spark, studies[study]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if "analysis_runs" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            (case["study"], case["name"]): pool.submit(run_analysis, **case)
            for case in cases
        }


def assert_matches_sql(actual: pa.Table, folder: str, name: str) -> None:
    expected = run_sql(folder, sql.build_statement(name))
    assert actual.column_names == expected.column_names
    assert expected.num_rows > 0
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("study", ["sample", "odd"])
@pytest.mark.parametrize("name", ANALYSES_WITH_SQL)
def test_analysis_matches_sql(analysis_runs, studies, name, study):
    assert_matches_sql(analysis_runs[study, name].result(), studies[study], name)


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("name", ANALYSES_WITH_LOOKUP_JOINS)
def test_analysis_matches_sql_with_lookup_tables_too_large_to_broadcast(
    spark, odd_tables, name
):
    assert_matches_sql(ANALYSES[name](spark, odd_tables).toArrow(), odd_tables, name)
