"""Run any job from the command line. A job's options are the parameters of its function."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime

from pyspark.sql import DataFrame

from panelcast.functions.text import CRLF
from panelcast.models.boosting import BoostingSettings
from panelcast.plans import (
    evaluation,
    exchange,
    experiments,
    features,
    forecasting,
    loading,
    maintenance,
    profiling,
    promotion,
    routine,
    streams,
    submissions,
    training,
    workbooks,
)
from panelcast.session import build_session

_JOB_MODULES = (
    submissions,
    workbooks,
    loading,
    profiling,
    features,
    training,
    promotion,
    experiments,
    forecasting,
    routine,
    evaluation,
    exchange,
    maintenance,
    streams,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``plans`` whose first parameter is ``spark``, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters)) == "spark"
    }


def _add_options(
    subparser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        if parameter.name == "settings":
            for field in fields(BoostingSettings):
                subparser.add_argument(
                    _to_cli_flag(field.name),
                    type=field.type,
                    help=f"default: {field.default}",
                )
        elif parameter.name == "line_end":
            subparser.add_argument(
                "--lf", dest="line_end", action="store_const", const="\n", default=CRLF
            )
        elif parameter.annotation == Sequence[int]:
            subparser.add_argument(_to_cli_flag(parameter.name), type=int, nargs="+")
        else:
            arg_type = {
                int: int,
                int | None: int,
                datetime: datetime.fromisoformat,
            }.get(parameter.annotation, str)
            subparser.add_argument(
                _to_cli_flag(parameter.name),
                type=arg_type,
                required=parameter.default is parameter.empty,
            )


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="panelcast", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0].replace("%", "%%"),
            description=docstring,
            argument_default=argparse.SUPPRESS,
        )
        _add_options(subparser, job)
        subparser.add_argument(
            "--result",
            help="a new folder in which to keep the returned rows as Parquet",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and show the first rows of its result."""
    options = vars(_build_parser().parse_args(argv))
    job = discover_jobs()[options.pop("job")]
    result_dir = options.pop("result", None)
    if "settings" in inspect.signature(job).parameters:
        overridden_fields = [
            field.name for field in fields(BoostingSettings) if field.name in options
        ]
        options["settings"] = BoostingSettings(
            **{name: options.pop(name) for name in overridden_fields}
        )

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("panelcast").setLevel(logging.INFO)
    spark = build_session()
    result = job(spark, **options)
    if result_dir:
        result.write.parquet(result_dir)
        result = spark.read.parquet(result_dir)
    result.show(truncate=60)
