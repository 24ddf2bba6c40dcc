"""Command-line interface: ``python -m sideline JOB --option value``. Options are derived from each job's signature."""

import argparse
import dataclasses
import inspect
import logging
import sys
import types
import typing
from collections.abc import Callable, Iterator, Mapping, Sequence

from pyspark.sql import DataFrame

from sideline.jobs import (
    calibration,
    feature_store,
    feed,
    history,
    retraining,
    scoring,
    studies,
    training,
    workflow,
)
from sideline.models.registry import RunNotFoundError
from sideline.plans import catalog
from sideline.schemas import MissingColumnsError
from sideline.session import build_session
from sideline.streaming import accuracy, enriched, monitors, tendencies, topic
from sideline.streaming import feed as live_feed

JOBS: list[Callable] = [
    history.store_seasons,
    history.store_features,
    history.store_labels,
    history.refresh_seasons,
    history.store_merged_plays,
    history.store_split,
    history.store_enriched_features,
    history.publish_plays,
    feed.store_feed_plays,
    feed.store_rejected_polls,
    feed.preview_feed,
    training.train_forest,
    training.train_network,
    training.train_boosted_trees,
    training.train_pregame,
    studies.study_forest,
    studies.study_network,
    studies.store_game_curves,
    studies.show_held_out_curve,
    studies.list_held_out_games,
    studies.track_network_epochs,
    studies.search_forest_settings,
    studies.compare_architectures,
    studies.climb_feature_ladder,
    studies.backtest_forest,
    studies.compare_enrichment,
    studies.predict_from_kickoff,
    scoring.evaluate_best_run,
    scoring.score_history,
    scoring.catch_up_predictions,
    scoring.promote_best_run,
    calibration.learn_corrections,
    calibration.correct_predictions,
    feature_store.fill_feature_store,
    feature_store.train_on_feature_store,
    workflow.retrain_and_serve,
    retraining.retrain_on_live_games,
    catalog.run_query,
    catalog.list_queries,
    topic.land_messages,
    topic.score_messages,
    topic.upsert_plays,
    topic.keep_game_board,
    topic.keep_swing_alerts,
    monitors.count_messages,
    monitors.estimate_tracked_plays,
    accuracy.monitor_accuracy,
    live_feed.score_feed,
    live_feed.mirror_feed,
    live_feed.bridge_feed,
    tendencies.keep_team_tendencies,
    enriched.score_messages_enriched,
    enriched.score_feed_enriched,
]

MAX_DISPLAY_ROWS = 60


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Dataclass parameters expand into one option per field."""
    parser = argparse.ArgumentParser(
        prog="sideline", description="Win probability jobs for American football."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        doc = inspect.getdoc(job).replace("``", "'")
        subparser = subparsers.add_parser(
            _to_kebab_case(job.__name__), help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--show",
            type=int,
            default=MAX_DISPLAY_ROWS,
            help="rows of the result to print",
        )
        for parameter in _iter_options(job):
            _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line and print a preview of its result."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(stream=sys.stderr, format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("sideline").setLevel(logging.INFO)
    job = options["job"]
    session_kwargs = (
        {"spark": build_session()}
        if "spark" in inspect.signature(job).parameters
        else {}
    )
    try:
        result = job(**session_kwargs, **_build_kwargs(job, options))
    except (FileExistsError, MissingColumnsError, RunNotFoundError) as error:
        sys.exit(f"sideline: {error}")
    if isinstance(result, DataFrame):
        result.show(options["show"], truncate=40)
    elif result is not None:
        print(result)


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")


def _get_parameters(target: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for parameter in inspect.signature(target).parameters.values()
        if parameter.name != "spark"
    ]


def _iter_options(target: Callable) -> Iterator[inspect.Parameter]:
    for parameter in _get_parameters(target):
        if dataclasses.is_dataclass(parameter.annotation):
            for field in _get_parameters(parameter.annotation):
                yield field.replace(default=getattr(parameter.default, field.name))
        else:
            yield parameter


def _build_kwargs(target: Callable, options: Mapping[str, object]) -> dict[str, object]:
    return {
        parameter.name: (
            parameter.annotation(**_build_kwargs(parameter.annotation, options))
            if dataclasses.is_dataclass(parameter.annotation)
            else options[parameter.name]
        )
        for parameter in _get_parameters(target)
    }


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    arg_type = parameter.annotation
    origin = typing.get_origin(parameter.annotation)
    if origin in (types.UnionType, typing.Union, Sequence):
        arg_type = typing.get_args(arg_type)[0]
    kwargs = (
        {"action": argparse.BooleanOptionalAction}
        if arg_type is bool
        else {"type": arg_type}
    )
    if origin is Sequence:
        kwargs["nargs"] = "+"
    if parameter.default is inspect.Parameter.empty:
        kwargs["required"] = True
    else:
        kwargs |= {
            "default": parameter.default,
            "help": f"default: {parameter.default}",
        }
    parser.add_argument(f"--{_to_kebab_case(parameter.name)}", **kwargs)
