"""Tests for the jobs that read a feature matrix file, and for their outputs."""

import csv
import json
import math
import os

import numpy as np
import pyarrow.csv
import pytest
from pyspark.sql.functions import spark_partition_id

from fraglens.features import FeatureMatrix
from fraglens.plans import charts, layout, modelling, results
from fraglens.sources.feature_sets import validate_configs, read_configs
from fraglens.sources.matrix import write_feature_matrix, read_matrix
from fraglens.sources.tables import table_path
from tests.odd_study import FEATURES
from tests.support import (
    matrix,
    make_matrix_table,
    reference_logistic_probabilities,
    make_synthetic_cohort,
    read_output_text,
    collect_sorted_rows,
    table,
    write_files,
    write_table,
)

# Use the unprefixed names of the insert size statistics, as in legacy result files.
FEATURE_NAMES = [name.removeprefix("insert_") for name in FEATURES]
VALUES, STATUSES = make_synthetic_cohort(
    120, [3 * (name == "region2_count") for name in FEATURE_NAMES]
)


def write_matrix(path, values, statuses, feature_names=None) -> str:
    pyarrow.csv.write_csv(
        make_matrix_table(np.array(values), statuses, feature_names), path
    )
    return str(path)


def read_output_rows(output_dir: str) -> list[dict]:
    return list(csv.DictReader(read_output_text(output_dir).splitlines()))


@pytest.fixture(scope="module")
def matrix_csv(tmp_path_factory) -> str:
    return write_matrix(
        tmp_path_factory.mktemp("matrix") / "matrix.csv",
        VALUES,
        STATUSES,
        FEATURE_NAMES,
    )


def test_matrix_csv_round_trip_preserves_edge_case_names_and_values(spark, output):
    names = ["start_AAAA", "start_aaaa", 'end_a,"b', "end_`é.x"]
    original = matrix(
        spark,
        [[0.1 + 0.2, 1e-300, math.inf, 2**53], [math.nan, -0.5, -math.inf, 0]],
        ["", None],
        names,
    )
    write_feature_matrix(original, output)
    restored = read_matrix(spark, output)
    assert restored.features == tuple(names)
    assert repr(collect_sorted_rows(restored.rows)) == repr(
        collect_sorted_rows(original.rows)
    )


@pytest.mark.parametrize(
    ("status", "is_split"), [('a,"b"', True), ("two\nlines", False)]
)
def test_matrix_csv_is_splittable_unless_multiline(
    spark, tmp_path, configure, status, is_split
):
    configure("spark.sql.files.maxPartitionBytes", 20_000)
    statuses = [*STATUSES[:-1], status]
    restored_df = read_matrix(
        spark, write_matrix(tmp_path / "matrix.csv", VALUES, statuses, FEATURE_NAMES)
    ).rows
    assert (restored_df.select(spark_partition_id()).distinct().count() > 5) == is_split
    assert collect_sorted_rows(restored_df) == collect_sorted_rows(
        matrix(spark, VALUES, statuses, FEATURE_NAMES).rows
    )


def test_rejects_duplicate_column_names_across_feature_families(spark):
    family = matrix(spark, [[1, 2]], ["als"], ["total", "other"])
    with pytest.raises(ValueError, match="share column names: total"):
        FeatureMatrix.side_by_side(family, family.select(["total"]))


def test_classification_uses_best_combination_from_feature_selection(
    spark, matrix_csv, output
):
    leaderboard = (
        modelling.select_features(spark, matrix_csv, output, replicates=2)
        .toPandas()
        .set_index("combination_id")
    )
    assert leaderboard.n_features.sort_index().tolist() == [
        8,
        40,
        8,
        3,
        48,
        16,
        11,
        48,
        56,
        56,
        59,
    ]
    assert (
        leaderboard.best_f1_mean[[4, 7, 11]].min()
        > 0.85
        > 0.65
        > leaderboard.best_f1_mean.drop([4, 7, 11]).max()
    )
    assert leaderboard.rf_f1_mean[9] == leaderboard.rf_f1_mean[10]
    assert len(read_output_rows(f"{output}/{layout.LEADERBOARD}")) == 11

    best_config = json.loads(
        read_output_text(f"{output}/{layout.BEST_FEATURES}/study_id=1")
    )
    assert best_config["f1_score_mean"] == leaderboard.best_f1_mean.max()
    assert (
        "region2_count" in best_config["features"] and best_config["n_replicates"] == 2
    )

    modelling.classify(
        spark, matrix_csv, f"{output}/{layout.BEST_FEATURES}", output, replicates=2
    )
    classification_rows = read_output_rows(f"{output}/{layout.CLASSIFICATION}")
    assert [row["classifier"] for row in classification_rows] == [
        "Logistic Regression",
        "Random Forest",
    ]
    assert all(
        row["combination"] == best_config["combination"]
        and float(row["accuracy_mean"]) > 0.8
        for row in classification_rows
    )
    report = read_output_text(f"{output}/{layout.CLASSIFICATION_REPORT}/study_id=1")
    assert report.startswith(
        "Dataset: 120 samples\n  ALS: 54 samples\n  Control: 66 samples\n"
    )
    assert report.count(" ± ") == 8


def test_classifies_with_best_combination_of_each_logged_study(
    spark, matrix_csv, tmp_path, output
):
    best_by_study = {5: 4, 6: 3}
    predictions = [
        (
            study,
            combination,
            model,
            0,
            0,
            f"s{label}",
            label,
            label if combination == best_combination else 0,
        )
        for study, best_combination in best_by_study.items()
        for combination in best_by_study.values()
        for model in ("RF", "LR")
        for label in (0, 1)
    ]
    predictions_path = write_table(
        tmp_path / "log.parquet", "fold_predictions", predictions
    )
    published_df = results.rebuild_winners(spark, predictions_path, matrix_csv, output)
    expected = [(5, "Positions Only", 1.0), (6, "Methylation Only", 1.0)]
    assert (
        collect_sorted_rows(published_df, "study_id", "combination", "f1_score_mean")
        == expected
    )

    config_dir = f"{output}/{layout.BEST_FEATURES}"
    assert collect_sorted_rows(
        validate_configs(read_configs(spark, config_dir), FEATURE_NAMES), "verdict"
    ) == [("ok",), ("ok",)]
    for study, name, _ in expected:
        classification_df = modelling.classify(
            spark,
            matrix_csv,
            config_dir,
            output,
            replicates=1,
            study_id=study,
            legacy_headers=True,
        )
        assert collect_sorted_rows(classification_df, "classifier", "combination") == [
            ("Logistic Regression", name),
            ("Random Forest", name),
        ]

    path = f"{output}/{layout.CLASSIFICATION}"
    header, first_row, _ = read_output_text(f"{path}/study_id=1").splitlines()
    assert (
        header.startswith("Classifier,Feature_Combination,N_Features,Accuracy_Mean,")
        and header.count(",") == 11
    )
    assert first_row.startswith("Logistic Regression,Methylation Only,8,")
    columns = ["study_id", *results.LEGACY_CLASSIFICATION_HEADER]
    assert collect_sorted_rows(
        results.read_classification(spark, path), *columns
    ) == collect_sorted_rows(classification_df, *columns)


def test_selection_breaks_ties_by_lowest_combination_id_and_is_deterministic(
    spark, matrix_csv, tmp_path, output
):
    rows = [
        (7, "Later", ["positions"]),
        (5, "Earlier", ["positions"]),
        (1, "Empty", ["unknown"]),
    ]
    combinations_path = write_table(
        tmp_path / "grid.parquet", "feature_combinations", rows
    )
    first_run_df, second_run_df = (
        modelling.select_features(
            spark, matrix_csv, output, combinations_path, replicates=1
        )
        for _ in range(2)
    )
    assert collect_sorted_rows(first_run_df, "place", "combination") == [
        (1, "Earlier"),
        (2, "Later"),
    ]
    assert collect_sorted_rows(first_run_df) == collect_sorted_rows(second_run_df)


def test_classify_returns_no_rows_without_valid_feature_set(
    spark, matrix_csv, tmp_path, output
):
    config_dir = write_files(
        tmp_path / "sets", {"old.json": '{"combination": "Old", "features": ["gone"]}'}
    )
    assert (
        modelling.classify(spark, matrix_csv, config_dir, output, replicates=1).count()
        == 0
    )


def test_config_validation_matches_strict_json_parser(spark):
    valid = '{"combination": "Größe", "features": ["a", "b", "a"]}'
    texts = [
        *(
            valid,
            f" \n{valid}\r\n",
            f"{valid} x",
            valid * 2,
            f"{valid},{valid}",
            f"[{valid}]",
            valid[:-1],
            valid + "}",
        ),
        *(
            "",
            " ",
            "null",
            "3",
            '"text"',
            "[]",
            "{}",
            valid.replace('"', "'"),
            valid.replace("]", ",]"),
        ),
        '{"combination": "c", "features": ["a"]}, "other": 1',
        '{"combination": "c", "features": ["a"], "score": NaN}',
        '{"combination": "c", "features": ["a"], "score": 01}',
        '{"combination": "c\td", "features": ["a"]}',
        '{"combination": "\\u00e9\\n", "features": ["\\u0061"], "more": {"features": 1}, "broken": 1e999}',
        '{"combination": "", "features": ["B", "a", "", "B"]}',
        '{"combination": 1, "features": ["x"], "combination": "last", "features": ["b"]}',
        '{"combination": "c", "features": ["a"], "features": null}',
        '{"combination": {"k": 1, "k": 2}, "features": ["a"]}',
        '{"Combination": "c", "features": ["a"]}',
        *(
            f'{{"combination": {name}, "features": ["a"]}}'
            for name in ("1", "true", "null", '["c"]')
        ),
        *(
            f'{{"combination": "c", "features": {features}}}'
            for features in ("[]", '"a"', '[["a"]]')
        ),
        *(
            f'{{"combination": "c", "features": ["a", {entry}]}}'
            for entry in ("1", "null")
        ),
    ]

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    def reference_validate(text: str) -> tuple:
        try:
            config = json.loads(text, parse_constant=reject_constant)
            name = config.get("combination")
            features = config.get("features")
        except (ValueError, AttributeError):
            return "bad_json", None, None, None
        if not (
            isinstance(features, list)
            and features
            and all(isinstance(value, str) for value in [name, *features])
        ):
            return "incomplete", None, None, None
        unknown = [feature for feature in features if feature not in ("a", "b")]
        return "unknown_features" if unknown else "ok", name, features, unknown

    validated_rows = collect_sorted_rows(
        validate_configs(table(spark, "feature_configs", enumerate(texts)), ["a", "b"])
    )
    assert {texts[row[0]]: row[1:] for row in validated_rows} == {
        text: reference_validate(text) for text in texts
    }


def test_config_files_are_numbered_by_modification_time(spark, tmp_path):
    config_dir = write_files(
        tmp_path, {"a.json": '{\n"new": 1\n}', "b.json": "{}", "notes.txt": "other"}
    )
    os.utime(tmp_path / "b.json", (1, 1))
    assert collect_sorted_rows(read_configs(spark, config_dir)) == [
        (1, "{}"),
        (2, '{\n"new": 1\n}'),
    ]


def test_saved_model_scores_unlabelled_samples_by_feature_name(spark, tmp_path, output):
    values, statuses = make_synthetic_cohort(60, [1, 0, 2])
    statuses[:4] = [None, "ALS", "unknown", "other"]
    values[3, 1] = math.nan
    modelling.train_logistic(
        spark,
        write_matrix(tmp_path / "known.csv", values, statuses),
        output,
        known_only=True,
    )

    model_path = f"{output}/{layout.LOGISTIC_MODEL}"
    reordered_csv = write_matrix(
        tmp_path / "new.csv", values[:, ::-1], statuses, ["f2", "f1", "f0"]
    )
    *scored_rows, incomplete_row = collect_sorted_rows(
        modelling.score_unlabelled(spark, reordered_csv, model_path, output)
    )
    expected = reference_logistic_probabilities(
        values[4:], np.array(statuses[4:]) == "als", values[:3]
    )
    assert [row[2] for row in scored_rows] == pytest.approx(expected, abs=1e-6)
    assert [row[3] for row in scored_rows] == [
        "als" if probability > 0.5 else "ctrl" for probability in expected
    ]
    assert incomplete_row == ("s0003", "other", None, None)

    with pytest.raises(ValueError, match="matrix lacks: f2"):
        modelling.score_unlabelled(
            spark,
            write_matrix(tmp_path / "cut.csv", values[:, :2], statuses),
            model_path,
            output,
        )


def test_scores_are_null_when_training_data_has_one_class(spark, tmp_path, output):
    matrix_path = write_matrix(tmp_path / "cases.csv", [[1.0], [2.0]], ["als", None])
    assert (
        modelling.train_logistic(spark, matrix_path, output, known_only=True).count()
        == 0
    )
    scores_df = modelling.score_unlabelled(
        spark, matrix_path, f"{output}/{layout.LOGISTIC_MODEL}", output
    )
    assert collect_sorted_rows(scores_df) == [("s0001", None, None, None)]


def test_publishes_all_chart_tables_and_overwrites_existing_output(
    spark, matrix_csv, tmp_path
):
    write_files(
        tmp_path / "run_discriminative_motifs.csv",
        {"part-00000-earlier.csv": "feature\nstale\n"},
    )
    row_counts_df = charts.publish_comparisons(spark, matrix_csv, f"{tmp_path}/run_")
    assert dict(collect_sorted_rows(row_counts_df)) == {
        "feature_importances": 60,
        "top_feature_histograms": 180,
        "forest_confusion_matrix": 4,
        "methylation_comparison": 8,
        "insert_size_comparison": 6,
        "discriminative_motifs": 10,
    }
    ranking = [
        row["feature"]
        for row in read_output_rows(f"{tmp_path}/run_feature_importances.csv")
    ]
    histograms = read_output_rows(f"{tmp_path}/run_top_feature_histograms.csv")
    assert ranking[0] == "region2_count"
    assert {(int(row["importance_rank"]), row["feature"]) for row in histograms} == set(
        enumerate(ranking[:6], start=1)
    )


def test_rebuilds_text_report_for_each_logged_study(spark, odd_tables, output):
    predictions_path, combinations_path = (
        table_path(odd_tables, name)
        for name in ("fold_predictions", "feature_combinations")
    )
    results.rebuild_reports(spark, predictions_path, output, combinations_path)
    lines = read_output_text(
        f"{output}/{layout.CLASSIFICATION_REPORT}/study_id=3"
    ).splitlines()
    metrics = [line for line in lines if " ± " in line]
    assert lines.index("Logistic Regression") < lines.index("Random Forest")
    assert [line.partition(":")[0] for line in metrics] == [
        "Accuracy",
        "Precision",
        "Sensitivity",
        "F1-Score",
    ] * 2
    assert metrics[-1] == "F1-Score:    0.000 ± 0.000"
    assert (
        results.read_classification(spark, f"{output}/{layout.CLASSIFICATION}").count()
        == 6
    )


def test_run_summary_reads_single_study_files_without_id_columns(
    spark, tmp_path, output
):
    metrics = ",".join(
        f"{name}_Mean,{name}_SD"
        for name in ("Accuracy", "Precision", "Sensitivity", "F1")
    )
    files = {
        "board.csv": "combination,n_features,best_f1_mean\nA,1,0.5\nExactly twenty-one ch,2,0.7\nC,3,0.7\nD,4,0.6\n",
        "final.csv": f"Classifier,{metrics}\nLogistic Regression,1,2,3,4,5,6,7,8\nRandom Forest,9,9,9,9,9,9,9,9\n",
    }
    write_files(tmp_path, files)
    summary_df = results.summarize_runs(
        spark, f"{tmp_path}/board.csv", f"{tmp_path}/final.csv", output
    )
    assert collect_sorted_rows(
        summary_df, "place", "combination_id", "short_name", "f1_sd"
    ) == [
        (1, 2, "Exactly twenty-one c...", 8.0),
        (2, 3, "C", 8.0),
        (3, 4, "D", 8.0),
    ]
