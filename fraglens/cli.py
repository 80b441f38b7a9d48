"""Command-line interface. Each subcommand maps to a job function and derives its arguments from the signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from fraglens.plans import (
    assembly,
    charts,
    consumers,
    deployment,
    extraction,
    genome_wide,
    incremental,
    ingest,
    modelling,
    results,
    study,
)
from fraglens.queries import catalog
from fraglens.session import start_session
from fraglens.sources.sinks import publish_table
from fraglens.streaming import watch
from fraglens.streaming.ingest import ingest_files


def analyze(
    spark: SparkSession, name: str, tables: str, output: str | None = None
) -> DataFrame:
    """Run a built-in analysis on a directory of Parquet tables, optionally saving the result to `<output>/<name>`."""
    analyses = catalog.analyses()
    if name not in analyses:
        raise ValueError(
            f"There is no analysis called {name}. Choose from: {', '.join(sorted(analyses))}"
        )
    result_df = analyses[name](spark, tables)
    return publish_table(result_df, f"{output}/{name}") if output else result_df


COMMANDS: dict[str, Callable] = {
    "study": study.run_study,
    "ingest-sam": ingest.ingest_sam,
    "ingest-bam": ingest.ingest_bam,
    "validate-sam": ingest.validate_sam,
    "load-sheet": ingest.load_sample_sheet,
    "downsample": ingest.downsample_alignments,
    "extract": extraction.extract_features,
    "build-matrix": extraction.build_feature_matrix,
    "extract-genome": genome_wide.extract_by_contig,
    "resume-extraction": incremental.resume_extraction,
    "store-cohort": incremental.store_cohort,
    "merge-delivery": incremental.merge_delivery,
    "summarize-sizes": assembly.summarize_size_lists,
    "collect-summaries": assembly.collect_summaries,
    "motif-features": assembly.build_motif_features,
    "combine": assembly.combine_features,
    "assemble": assembly.assemble_matrix,
    "audit": assembly.audit_sample_set,
    "scan-coverage": assembly.scan_coverage,
    "assign-folds": modelling.assign_folds,
    "select": modelling.select_features,
    "classify": modelling.classify,
    "predict": modelling.predict_out_of_fold,
    "train": modelling.train_logistic,
    "score": modelling.score_unlabelled,
    "freeze-model": deployment.freeze_model,
    "score-delivery": deployment.score_delivery,
    "importances": charts.publish_importances,
    "compare": charts.publish_comparisons,
    "coverage-track": charts.publish_coverage_track,
    "compare-regions": charts.publish_region_comparison,
    "summarize-runs": results.summarize_runs,
    "rebuild-leaderboards": results.rebuild_leaderboards,
    "rebuild-winners": results.rebuild_winners,
    "rebuild-reports": results.rebuild_reports,
    "publish-legacy": consumers.publish_legacy_tables,
    "watch-files": ingest_files,
    "watch-lines": watch.watch_lines,
    "watch-reads": watch.watch_reads,
    "watch-coverage": watch.watch_coverage,
    "watch-sheet": watch.watch_sheet,
    "analyze": analyze,
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fraglens", description="Cell-free DNA fragment analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _session, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            _add_argument(command, parameter)
        command.add_argument(
            "--conf",
            action="append",
            type=_parse_setting,
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
    return parser


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text} is not KEY=VALUE")
    return key, value


def _add_argument(
    command: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    option = f"--{parameter.name.replace('_', '-')}"
    annotation = parameter.annotation
    type_kwargs = {
        "type": int if int in (annotation, *get_args(annotation)) else str,
        "choices": get_args(annotation) if get_origin(annotation) is Literal else None,
    }
    if parameter.default is parameter.empty:
        command.add_argument(parameter.name, **type_kwargs)
    elif annotation is bool:
        command.add_argument(option, action="store_true")
    else:
        command.add_argument(
            option,
            default=parameter.default,
            help="default: %(default)s",
            **type_kwargs,
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and show the first rows of the result if it is a DataFrame."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    spark_conf = dict(options.pop("conf") or [])
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fraglens").setLevel(logging.INFO)
    result = COMMANDS[command](
        start_session(f"fraglens {command}", spark_conf), **options
    )
    if isinstance(result, DataFrame):
        result.show()
