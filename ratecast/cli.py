"""Command-line interface with one subcommand per job and one option per job parameter."""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ratecast.errors import RatecastError
from ratecast.plans import (
    datasets,
    ingest,
    release,
    report,
    studies,
    taste,
    training,
    updates,
)
from ratecast.queries import get_all_queries
from ratecast.schemas import INPUT_SCHEMAS
from ratecast.session import build_session
from ratecast.sources.inputs import Inputs
from ratecast.sources.outputs import Table
from ratecast.streaming import effects, scoring, tables
from ratecast.streaming.runner import Pace

log = logging.getLogger("ratecast")


def run_query(
    spark: SparkSession, name: str, input_dir: str, output_dir: str = ""
) -> DataFrame:
    """Run a predefined query. If an output directory is given, write the full result there."""
    queries = get_all_queries()
    if name not in queries:
        raise RatecastError(
            f"there is no query {name!r}; choose from {', '.join(queries)}"
        )
    inputs = Inputs(spark, input_dir)
    inputs.check(*filter(inputs.has, INPUT_SCHEMAS))
    result = queries[name](spark, input_dir)
    return (
        Table(spark, f"{output_dir}/{name}").replace(result) if output_dir else result
    )


def export_table(
    spark: SparkSession, output_dir: str, name: str, target_dir: str
) -> DataFrame:
    """Export the current snapshot of a job's table to a new directory as plain Parquet for use by other tools."""
    keyed_readers = (
        updates.merged_ratings,
        updates.current_ratings,
        effects.user_effects,
        effects.movie_totals,
    )
    readers = {
        reader.__name__: reader for reader in (*keyed_readers, scoring.daily_scores)
    }
    table = (
        readers[name](spark, output_dir)
        if name in readers
        else Table(spark, f"{output_dir}/{name}")
    )
    table.read().write.parquet(target_dir, mode="errorifexists")
    return spark.read.parquet(target_dir)


COMMANDS: dict[str, Callable[..., DataFrame]] = {
    "query": run_query,
    "export": export_table,
    "ingest-files": ingest.ingest_rating_files,
    "ingest-archives": ingest.ingest_archives,
    "extract-lines": ingest.extract_lines,
    "quarantine-lines": ingest.quarantine_rating_lines,
    "validate": datasets.validate_ratings,
    "split-validation": datasets.split_for_validation,
    "split-test": datasets.split_for_testing,
    "prepare": datasets.prepare_datasets,
    "restore-cold-rows": datasets.build_development,
    "train": training.train_model,
    "predict": training.predict_ratings,
    "final-rmse": training.final_rmse,
    "tune": training.tune_and_refit,
    "cross-validate": training.cross_validate,
    "upsert-ratings": updates.upsert_ratings,
    "upsert-catalogue": updates.upsert_catalogue,
    "refresh-model": updates.refresh_model,
    "promote-model": release.promote_model,
    "archive-study": studies.archive_study,
    "age-study": studies.age_study,
    "age-study-diagnostics": studies.age_study_diagnostics,
    "report": report.build_report,
    "train-jointly": taste.fit_joint_effects,
    "svd": taste.residual_svd,
    "pca": taste.residual_pca,
    "predict-with-factors": taste.predict_with_factors,
    "predict-from-neighbors": taste.predict_from_neighbors,
    "tune-neighbors": taste.tune_neighbors,
    "similar-movies": taste.find_similar_movies,
    "recommend": taste.recommend_movies,
    "recommend-by-taste": taste.recommend_by_taste,
    "recommend-from-neighbors": taste.recommend_from_neighbors,
    "compare-recommenders": taste.compare_recommenders,
    "stream-lines": tables.ingest_lines,
    "stream-latest-ratings": tables.track_latest_ratings,
    "stream-movie-effects": effects.track_movie_effects,
    "stream-user-effects": effects.track_user_effects,
    "stream-scores": scoring.score_ratings,
    "stream-daily-rmse": scoring.monitor_daily_rmse,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print the first rows of its result, and return the exit code."""
    options = vars(_build_parser().parse_args(argv))
    job = COMMANDS[options.pop("command")]
    master = options.pop("master")
    n_rows = options.pop("show")
    if "follow_seconds" in options:
        options["pace"] = Pace(
            options.pop("files_per_batch"), options.pop("follow_seconds")
        )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        job(build_session(master), **options).show(n_rows, truncate=60)
    except (RatecastError, ValueError) as error:
        log.error("%s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ratecast", description="Analyse and predict movie ratings on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job).replace("``", "").replace(":func:", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            epilog=_format_query_list() if job is run_query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        type_hints = typing.get_type_hints(job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter, type_hints[parameter.name])
        subparser.add_argument(
            "--master", help="the Spark master; leave it out under spark-submit"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="how many result rows to print",
        )
    return parser


def _format_query_list() -> str:
    lines = [
        f"  {name:28}{inspect.getdoc(query)}"
        for name, query in get_all_queries().items()
    ]
    return "\n".join(["queries:", *lines]).replace("``", "")


def _add_option(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, param_type: type
) -> None:
    if param_type is Pace:
        parser.add_argument(
            "--files-per-batch",
            type=int,
            help="the most files that a micro-batch takes",
        )
        parser.add_argument(
            "--follow-seconds",
            type=int,
            help="keep running, and look for new files this often",
        )
        return
    kwargs = {"type": param_type}
    if typing.get_origin(param_type) is Sequence:
        kwargs = {"type": typing.get_args(param_type)[0], "nargs": "+"}
    if parameter.default is inspect.Parameter.empty:
        kwargs |= {"required": True}
    else:
        kwargs |= {"default": parameter.default, "help": "default: %(default)s"}
    parser.add_argument("--" + parameter.name.replace("_", "-"), **kwargs)
