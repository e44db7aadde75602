"""Command-line interface: `python -m balancete JOB INPUT_DIR [OUTPUT_DIR] [options]`."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import date
from pkgutil import resolve_name
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from balancete.catalog import Job, jobs
from balancete.session import build_session
from balancete.sources.csv_export import export_csv
from balancete.sources.tables import with_unique_column_names
from balancete.streaming.batches import TriggerConfig


def _resolve_model(name: str) -> Any:
    try:
        return resolve_name(name)
    except (ImportError, AttributeError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"cannot load {name}: {error}") from error


# Keyword arguments for `add_argument`, keyed by the job parameter's type annotation.
_ARGUMENT_KWARGS_BY_TYPE: dict[str, dict[str, Any]] = {
    "int": {"type": int},
    "float": {"type": float},
    "str": {},
    "bool": {"action": argparse.BooleanOptionalAction},
    "date": {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    "Sequence": {"nargs": "+"},
    "Mapping": {"type": json.loads, "metavar": "JSON"},
    "Model": {"type": _resolve_model, "metavar": "MODULE:NAME"},
}


def _add_parameter(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    name = parameter.name
    required = parameter.default is parameter.empty
    if parameter.kind is not parameter.KEYWORD_ONLY:
        subparser.add_argument(name, nargs=None if required else "?", default=None)
    elif name == "pace":
        subparser.add_argument("--files-per-batch", type=int)
        subparser.add_argument(
            "--every", help="keep running, with a batch every '1 minute' or so"
        )
    elif name == "questions":
        subparser.add_argument("--questions", nargs="+", metavar="QUESTION")
    else:
        kwargs = _ARGUMENT_KWARGS_BY_TYPE[
            parameter.annotation.split()[0].partition("[")[0]
        ]
        subparser.add_argument(
            f"--{name.replace('_', '-')}", required=required, **kwargs
        )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving arguments from the job's signature."""
    parser = argparse.ArgumentParser(
        prog="balancete", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--save", metavar="PATH", help="write the whole result as Parquet"
        )
        subparser.add_argument(
            "--csv", metavar="PATH", help="write it as semicolon-separated CSV"
        )
        subparser.add_argument(
            "--show", type=int, metavar="ROWS", help="print so many rows instead"
        )
        subparser.set_defaults(job=job, save=None, csv=None, show=20)
    return parser


def _build_job_arguments(
    spark: SparkSession, options: dict[str, Any]
) -> dict[str, Any]:
    trigger = {
        name: options.pop(name)
        for name in ("files_per_batch", "every")
        if name in options
    }
    if trigger:
        options["pace"] = TriggerConfig(**trigger)
    if "questions" in options:
        options["questions"] = spark.createDataFrame(
            list(enumerate(options["questions"], 1)),
            "question_id bigint, question string",
        )
    return options


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line and save or print its result."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    if "questions" in options and not options.keys() & {"model", "url"}:
        parser.error("--questions needs a --model that writes their SQL")
    job: Job = options.pop("job")
    parquet_path, csv_path, num_rows = (
        options.pop(name) for name in ("save", "csv", "show")
    )

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("balancete").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        result_df = job(spark, **_build_job_arguments(spark, options))
    except (ValueError, AnalysisException) as error:
        parser.exit(1, f"balancete: error: {error}\n")
    if parquet_path:
        with_unique_column_names(result_df).write.parquet(parquet_path)
    if csv_path:
        export_csv(result_df, csv_path)
    if not parquet_path and not csv_path:
        result_df.show(num_rows, truncate=60)
