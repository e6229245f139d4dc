"""Command-line interface for jobs and queries. Cluster settings come from spark-submit or spark-defaults.conf."""

from __future__ import annotations

import argparse
import ast
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass, replace
from datetime import date
from fractions import Fraction
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cardlens import plans, streaming
from cardlens.operators.imbalance import STRATEGIES
from cardlens.plans.all_reports import JOBS
from cardlens.plans.fraud.csv_scoring import score_csv_folder
from cardlens.sources.authorization_csv import ingest_folder, count_lines_by_status
from cardlens.sources.synthetic import write_data_folder
from cardlens.streaming.fraud import watch_csv_folder

# ``run`` options that are forwarded to queries with a parameter of the same name.
_QUERY_OPTIONS = {
    "output": {"help": "folder for the job's reports, tables, models or checkpoints"},
    "model_dir": {
        "help": "folder that holds saved_trees, such as the output of a retraining job"
    },
    "max_training_rows": {
        "type": int,
        "help": "fit models on a stratified sample of at most this many rows",
    },
    "jobs": {"nargs": "+", "choices": list(JOBS), "help": "which whole jobs to run"},
    "strategies": {
        "nargs": "+",
        "choices": STRATEGIES,
        "help": "which imbalance strategies to compare",
    },
    "ratio": {"type": Fraction, "help": "frauds per normal row after oversampling"},
    "exact_neighbours": {
        "action": argparse.BooleanOptionalAction,
        "help": "how oversampling finds neighbours",
    },
    "threshold": {"type": float, "help": "score from which a row is flagged"},
    "as_of": {
        "type": date.fromisoformat,
        "help": "day from which recency is counted back",
    },
    "before": {
        "type": date.fromisoformat,
        "help": "hold back this day's month of bookings and later ones",
    },
    "every": {
        "help": "keep a stream running with this trigger interval, such as '1 minute'"
    },
}


def available_queries() -> dict[str, Callable[..., DataFrame]]:
    """Discover public functions in ``plans`` and ``streaming`` whose first parameters are ``spark, data_dir``."""
    queries = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                is_query = list(inspect.signature(function).parameters)[:2] == [
                    "spark",
                    "data_dir",
                ]
                if (
                    is_query
                    and function.__module__ == module_info.name
                    and not name.startswith("_")
                ):
                    queries[name] = function
    return queries


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command."""
    arguments = _build_parser().parse_args(argv)
    arguments.command(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cardlens", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the queries and jobs").set_defaults(
        command=_list
    )

    run_parser = subparsers.add_parser("run", help="run a query, job or stream")
    run_parser.set_defaults(command=_run)
    run_parser.add_argument("name", help="one of the names that 'list' prints")
    run_parser.add_argument(
        "--data", required=True, help="folder that holds the input tables"
    )
    run_parser.add_argument(
        "--save",
        help="write all result rows to this new Parquet folder instead of showing the first",
    )
    for name, option_kwargs in _QUERY_OPTIONS.items():
        run_parser.add_argument(f"--{name.replace('_', '-')}", **option_kwargs)
    run_parser.add_argument(
        "--set",
        nargs="+",
        default=[],
        metavar="NAME=VALUE",
        help="any other parameter, or a setting inside one, as a Python literal: boosting.rounds=50 'ks=[3,4]'",
    )

    score_parser = subparsers.add_parser(
        "score-csv", help="load a folder of authorization CSV files and score its lines"
    )
    score_parser.set_defaults(command=_score)
    score_parser.add_argument("--inbox", required=True, help="folder of CSV files")
    score_parser.add_argument(
        "--model-dir", required=True, **_QUERY_OPTIONS["model_dir"]
    )
    score_parser.add_argument(
        "--output",
        required=True,
        help="folder of the authorization, quarantine and score tables",
    )

    ingest_parser = subparsers.add_parser(
        "ingest-csv", help="validate and load a folder of authorization CSV files"
    )
    ingest_parser.set_defaults(command=_ingest)
    watch_parser = subparsers.add_parser(
        "watch-csv", help="validate and load authorization CSV files as they land"
    )
    watch_parser.set_defaults(command=_watch)
    watch_parser.add_argument("--every", **_QUERY_OPTIONS["every"])
    for subparser in (ingest_parser, watch_parser):
        subparser.add_argument("--inbox", required=True, help="folder of CSV files")
        subparser.add_argument(
            "--output", required=True, help="folder of the typed and quarantined lines"
        )

    generate_parser = subparsers.add_parser(
        "generate", help="write synthetic input tables for the whole jobs"
    )
    generate_parser.set_defaults(command=_generate)
    generate_parser.add_argument(
        "--data", required=True, help="folder to write the tables to"
    )
    generate_parser.add_argument(
        "--scale", type=float, default=1.0, help="1 gives 50,000 authorizations"
    )
    return parser


def _create_session() -> SparkSession:
    """Get or create a SparkSession that cleans up checkpoints once no DataFrame references them."""
    builder = SparkSession.builder.appName("cardlens")
    return builder.config(
        "spark.cleaner.referenceTracking.cleanCheckpoints", "true"
    ).getOrCreate()


def _list(_: argparse.Namespace) -> None:
    for name, query in sorted(available_queries().items()):
        print(f"{name:32} {inspect.getdoc(query).splitlines()[0]}")


def _run(arguments: argparse.Namespace) -> None:
    query = available_queries().get(arguments.name)
    if query is None:
        raise SystemExit(f"there is no query {arguments.name!r}; see 'cardlens list'")
    options = {
        name: value
        for name in _QUERY_OPTIONS
        if (value := getattr(arguments, name)) is not None
    }
    parameters = inspect.signature(query).parameters
    for override in arguments.set:
        path, _, literal = override.partition("=")
        name, *field_path = path.split(".")
        try:
            options[name] = _replace_field(
                options.get(name, parameters[name].default),
                field_path,
                ast.literal_eval(literal),
            )
        except (KeyError, SyntaxError, ValueError):
            raise SystemExit(f"{arguments.name} cannot take {override}") from None
    unexpected = sorted(set(options) - set(parameters))
    if unexpected:
        raise SystemExit(f"{arguments.name} takes no {', '.join(unexpected)}")
    result = query(_create_session(), arguments.data, **options)
    if arguments.save:
        result.write.parquet(arguments.save)
    else:
        result.show(truncate=False)


def _replace_field(config: Any, field_path: Sequence[str], value: Any) -> Any:
    """Return a copy of a nested dataclass with one field replaced, or ``value`` if ``field_path`` is empty."""
    if not field_path:
        return value
    if not is_dataclass(config):
        raise KeyError(field_path[0])
    return replace(
        config,
        **{
            field_path[0]: _replace_field(
                vars(config)[field_path[0]], field_path[1:], value
            )
        },
    )


def _score(arguments: argparse.Namespace) -> None:
    scores = score_csv_folder(
        _create_session(), arguments.inbox, arguments.model_dir, arguments.output
    )
    scores.where("flagged").show(truncate=False)


def _ingest(arguments: argparse.Namespace) -> None:
    count_lines_by_status(
        ingest_folder(_create_session(), arguments.inbox, arguments.output)
    ).show(truncate=False)


def _watch(arguments: argparse.Namespace) -> None:
    parsed = watch_csv_folder(
        _create_session(), arguments.inbox, arguments.output, every=arguments.every
    )
    count_lines_by_status(parsed).show(truncate=False)


def _generate(arguments: argparse.Namespace) -> None:
    write_data_folder(_create_session(), arguments.data, arguments.scale)
