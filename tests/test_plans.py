"""Tests for physical plan and intermediate result properties that small-data output checks cannot reveal."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest

from fraglens import workspace
from fraglens.queries import catalog
from tests.support import get_file_mtimes, collect_sorted_rows

ANALYSES = catalog.analyses()


@pytest.fixture
def plan_of(spark, odd_tables, capsys, configure):
    configure("spark.sql.maxMetadataStringLength", 1_000)

    def explain(name: str) -> str:
        ANALYSES[name](spark, odd_tables).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "columns", "n_shuffles"),
    [
        ("insert_size_histogram", ["sample_id", "flag", "tlen"], 2),
        ("motif_vocabulary", ["sample_id", "flag", "tlen", "seq"], 3),
        ("variable_length_motifs", ["sample_id", "flag", "tlen", "seq", "qual"], 2),
        ("strand_methylation", ["sample_id", "flag", "tags"], 1),
        (
            "bin_size_and_methylation",
            ["sample_id", "flag", "rname", "pos", "tlen", "tags"],
            2,
        ),
        (
            "cpg_site_methylation",
            ["sample_id", "flag", "rname", "pos", "cigar", "tags"],
            2,
        ),
        ("dinucleotide_composition", ["sample_id", "flag", "seq"], 2),
    ],
)
def test_reads_are_scanned_once_and_partially_aggregated_in_jvm_before_shuffle(
    plan_of, name, columns, n_shuffles
):
    plan = plan_of(name)
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", read_schema) == columns
    assert plan.count("Exchange") == n_shuffles
    assert "partial_" in plan.rpartition("Exchange")[2].splitlines()[1]
    assert "Python" not in plan


@pytest.mark.parametrize("width", [3, 40])
def test_motif_length_rollup_follows_final_shuffle_sized_by_session_config(
    plan_of, configure, width
):
    configure(workspace.SHUFFLE_PARTITIONS_SETTING, width)
    last_stage, _, upstream_plan = plan_of("variable_length_motifs").partition(
        "Exchange "
    )
    assert "Generate" in last_stage and "Generate" not in upstream_plan
    assert re.match(
        rf"hashpartitioning\(sample_id#\d+, side#\d+, {2 * width}\), REPARTITION_BY_NUM",
        upstream_plan,
    )


def test_length_filter_is_pushed_down(plan_of):
    assert re.search(
        r"PushedFilters: \[.*GreaterThan\(tlen,0\)", plan_of("fragment_intervals")
    )


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize(
    "name",
    ["gene_fragment_counts", "region_methylation", "mappability_normalized_bins"],
)
def test_large_annotations_avoid_broadcast_and_cartesian_joins(plan_of, name):
    assert not re.search("Broadcast|Cartesian", plan_of(name))


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="Set spark.checkpoint.dir"):
        workspace.ensure_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    folder = spark.conf.get("spark.checkpoint.dir")
    assert workspace.new_folder(spark, "anything").startswith(f"{folder}/")
    assert folder in spark.sparkContext.getCheckpointDir()


def test_materialized_result_survives_loss_of_shuffle_output_and_cache(spark):
    uuid_df = workspace.materialize(
        spark.range(50)
        .repartition(3)
        .selectExpr("reflect('java.util.UUID', 'randomUUID')")
    )
    rows_before = collect_sorted_rows(uuid_df)

    context = spark.sparkContext._jsc
    context.sc().env().mapOutputTracker().removeOutputsOnExecutor(
        context.sc().env().executorId()
    )
    for cached_rdd in context.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert collect_sorted_rows(uuid_df) == rows_before


def test_staging_context_cleans_up_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_df = workspace.materialize(spark.range(3))
    outer_folder = workspace.create_staging_folder(spark)
    assert outer_folder.startswith("file:")
    mtimes_before = get_file_mtimes(checkpoint_dir)
    with workspace.staging():
        inner_df, _ = workspace.materialize_all(
            workspace.stage_table(outer_df), outer_df
        )
        result_df = workspace.stage_table(inner_df, outer_folder)
    assert get_file_mtimes(checkpoint_dir) == mtimes_before | get_file_mtimes(
        outer_folder.removeprefix("file:")
    )
    assert collect_sorted_rows(result_df) == collect_sorted_rows(outer_df)
