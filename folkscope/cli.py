"""Command-line interface: ``python -m folkscope JOB SOURCE [options]``.

Every function in :mod:`folkscope.plans` that takes a session and a source directory is exposed as a job, and its
remaining parameters become that job's options.
"""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from folkscope.plans import (
    chat,
    communities,
    crawl,
    crawled_reviews,
    graphs,
    members,
    network,
    numerals,
    photos,
    review_feed,
    streams,
)
from folkscope.session import build_session
from folkscope.workspace import temporary_stages

MODULES = (
    members,
    communities,
    graphs,
    network,
    photos,
    crawl,
    crawled_reviews,
    review_feed,
    numerals,
    chat,
    streams,
)

# argparse settings by parameter type. Other types, such as DataFrames, are only available to Python callers.
OPTION_TYPES = {
    str: {},
    str | None: {},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    bool: {"action": argparse.BooleanOptionalAction},
    date: {"type": date.fromisoformat},
    Sequence[str]: {"nargs": "+"},
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all job functions, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_") and _is_job(inspect.signature(function))
    }


def _is_job(signature: inspect.Signature) -> bool:
    return (
        list(signature.parameters)[:2] == ["spark", "source"]
        and signature.return_annotation is DataFrame
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="folkscope")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("source", help="folder of input tables or saved files")
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="rows of the result to print",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            if parameter.annotation in OPTION_TYPES:
                required = parameter.default is parameter.empty
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    required=required,
                    default=argparse.SUPPRESS,
                    help=None if required else f"default: {parameter.default}",
                    **OPTION_TYPES[parameter.annotation],
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, optionally save its result, and print the first rows."""
    options = vars(_build_parser().parse_args(argv))
    job, save_path, show_rows = (options.pop(name) for name in ("job", "save", "show"))
    spark = SparkSession.getActiveSession() or build_session()
    with temporary_stages(spark):
        result = job(spark, **options)
        if save_path:
            result.write.parquet(save_path)
            result = spark.read.parquet(save_path)
        if show_rows:
            result.show(show_rows, truncate=60)
