"""Command-line interface. Each job is a subcommand whose arguments are derived from its function signature."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from tabmill.plans import samples
from tabmill.plans.cars import jobs as cars
from tabmill.plans.census import jobs as census
from tabmill.plans.flights import jobs as flights
from tabmill.plans.heart import jobs as heart
from tabmill.plans.passengers import jobs as passengers
from tabmill.plans.scores import jobs as scores
from tabmill.plans.wines import jobs as wines
from tabmill.plans.words import jobs as words
from tabmill.session import build_session

Jobs = dict[str, Callable[..., DataFrame]]

JOBS: Jobs = {
    "cars-consolidate": cars.consolidate_folder,
    "cars-merge": cars.merge_new_files,
    "cars-backfill": cars.backfill_catalog,
    "cars-stream": cars.stream_catalog,
    "census-load": census.load_records,
    "census-export": census.export_features,
    "census-even-out": census.rebalance_files,
    "flights-load": flights.load_monthly_files,
    "flights-extract": flights.write_monthly_partitions,
    "flights-study": flights.write_monthly_study,
    "flights-routes": flights.write_route_report,
    "flights-delays": flights.write_delay_report,
    "flights-stream": flights.stream_daily_delays,
    "heart-load": heart.load_exams,
    "heart-prepare": heart.prepare_table,
    "heart-cross-validate": heart.cross_validate_models,
    "heart-metrics": heart.cross_validate_metrics,
    "heart-tune": heart.tune_models,
    "heart-merge": heart.export_merged_branches,
    "heart-daily": heart.daily_best_model,
    "passengers-load": passengers.load_csv,
    "passengers-features": passengers.build_features,
    "sample-export": samples.export_sample,
    "scores-evaluate": scores.evaluate_log,
    "survival-tune": passengers.tune_forest,
    "survival-train": passengers.train_model,
    "survival-stream": passengers.stream_scores,
    "wine-daily": wines.select_feature_set,
    "word-count": words.save_word_counts,
    "word-stream": words.stream_word_counts,
}


def _get_job_parameters(function: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(function).parameters.values()
    return [parameter for parameter in parameters if parameter.name != "spark"]


def _add_arguments(parser: argparse.ArgumentParser, function: Callable) -> None:
    """Add an argument per parameter, positional if it has no default. Dataclasses expand to one per field."""
    for parameter in _get_job_parameters(function):
        annotation = parameter.annotation
        if dataclasses.is_dataclass(annotation):
            _add_arguments(parser, annotation)
        elif parameter.default is parameter.empty:
            parser.add_argument(parameter.name)
        else:
            parser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                default=parameter.default,
                help="default: %(default)s",
                **_get_argparse_options(annotation),
            )


def _get_argparse_options(annotation: type) -> dict[str, object]:
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    value_type = next(iter(get_args(annotation)), annotation)
    return {
        "type": value_type,
        "nargs": "+" if get_origin(annotation) is Sequence else None,
    }


def _build_job_kwargs(
    function: Callable, args: argparse.Namespace
) -> dict[str, object]:
    def resolve_value(parameter: inspect.Parameter) -> object:
        if dataclasses.is_dataclass(parameter.annotation):
            return parameter.annotation(**_build_job_kwargs(parameter.annotation, args))
        return getattr(args, parameter.name)

    return {
        parameter.name: resolve_value(parameter)
        for parameter in _get_job_parameters(function)
    }


def build_parser(jobs: Jobs = JOBS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="tabmill", description="Runs one job and shows its first rows."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _add_arguments(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tabmill").setLevel(logging.INFO)
    job = jobs[args.job]
    job(build_session(f"tabmill {args.job}"), **_build_job_kwargs(job, args)).show()
