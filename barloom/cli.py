"""Command-line interface: `python -m barloom JOB DATA_DIR [options]`, with one option per job argument."""

import argparse
import inspect
import typing
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barloom.operators.features import WindowLengths
from barloom.plans import (
    bars,
    comovement,
    cross_asset,
    history,
    imports,
    indicators,
    market_models,
    panel,
    price_files,
    screen,
    signals,
    universe,
)
from barloom.session import build_session
from barloom.streaming import deliveries, downloads, landings

_JOB_MODULES = (
    *(imports, universe, history, price_files, bars, indicators, screen, signals),
    *(panel, comovement, cross_asset, market_models, deliveries, downloads, landings),
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name. A job is a public function with positional arguments `(spark, data_dir)`."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and not name.startswith("_")
        and inspect.getfullargspec(job).args == ["spark", "data_dir"]
    }


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse the command-line arguments."""
    parser = argparse.ArgumentParser(
        prog="barloom", description="Share-price analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.add_argument("data_dir", help="the folder of input tables")
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to a new Parquet folder"
        )
        subparser.add_argument(
            "--local-cores",
            type=int,
            metavar="N",
            help="run on N cores of this machine",
        )
        for param in list(inspect.signature(job).parameters.values())[2:]:
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}", **_argparse_kwargs(param)
            )
    return parser.parse_args(argv)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job, then write its result to Parquet or show the first rows."""
    job = discover_jobs()[args.job]
    job_kwargs = {
        name: getattr(args, name) for name in inspect.getfullargspec(job).kwonlyargs
    }
    result_df = job(spark, args.data_dir, **job_kwargs)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=40)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a single job in its own Spark session."""
    args = parse_arguments(argv)
    with build_session(args.local_cores) as spark:
        run(spark, args)


def _argparse_kwargs(param: inspect.Parameter) -> dict:
    if param.annotation is bool:
        return {"action": "store_true"}
    value_type = next(iter(typing.get_args(param.annotation)), param.annotation)
    kwargs = {
        "type": {date: date.fromisoformat, WindowLengths: _parse_spans}.get(
            value_type, value_type
        )
    }
    if typing.get_origin(param.annotation) is Sequence:
        kwargs["nargs"] = "+"
    if param.default is param.empty:
        return kwargs | {"required": True}
    return kwargs | {"default": param.default, "help": "default: %(default)s"}


def _parse_spans(text: str) -> WindowLengths:
    """Parse comma-separated window lengths, such as `20,50,14,5`."""
    return WindowLengths(*map(int, text.split(",")))
