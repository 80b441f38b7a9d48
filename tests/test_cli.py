import inspect
from pathlib import Path

import pytest

from fraglens import cli
from fraglens.queries import catalog


def test_parser_exposes_job_parameters_as_arguments():
    parsed = cli.build_parser().parse_args(
        ["select", "matrix.csv", "out", "--replicates", "5", "--scale-per-fold"]
    )
    assert vars(parsed) == {
        "command": "select",
        "matrix": "matrix.csv",
        "output": "out",
        "combinations": None,
        "replicates": 5,
        "scale_per_fold": True,
        "max_training_samples": 50_000,
        "conf": None,
    }


@pytest.mark.parametrize(
    "arguments",
    [[], ["study", "in"], ["study", "in", "sheet", "out", "--file-format", "cram"]],
)
def test_rejects_invalid_arguments_before_starting_session(arguments):
    with pytest.raises(SystemExit):
        cli.main(arguments)


def test_analyze_prints_and_saves_result(
    spark, odd_tables, output, capsys, monkeypatch
):
    session_configs = []
    monkeypatch.setattr(
        cli,
        "start_session",
        lambda _name, settings: session_configs.append(settings) or spark,
    )
    cli.main(
        [
            "analyze",
            "class_counts",
            odd_tables,
            "--output",
            output,
            "--conf",
            "spark.any=a=b",
        ]
    )
    assert session_configs == [{"spark.any": "a=b"}]
    assert "comparison" in capsys.readouterr().out
    assert spark.read.parquet(f"{output}/class_counts").count() == 3
    with pytest.raises(ValueError, match="Choose from: .*class_counts"):
        cli.main(["analyze", "class_count", odd_tables])


def test_every_analysis_is_documented():
    docs = (Path(__file__).parents[1] / "docs" / "analyses.md").read_text(
        encoding="utf-8"
    )
    for name, analysis in catalog.analyses().items():
        assert f"| `{name}` | {inspect.getdoc(analysis)} |" in docs
