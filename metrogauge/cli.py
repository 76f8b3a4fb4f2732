"""Command-line interface: ``python -m metrogauge JOB --input FOLDER --output FOLDER``."""

from __future__ import annotations

import argparse
import ast
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from metrogauge.catalog import jobs
from metrogauge.session import build_session, size_shuffles
from metrogauge.sources.outputs import OutputFolder


def _parse_value(text: str) -> object:
    """Parse a Python literal such as ``80`` or ``{2021: (31, 40)}``, or return the raw string."""
    try:
        return ast.literal_eval(text)
    except (ValueError, SyntaxError):
        return text


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per keyword-only parameter."""
    parser = argparse.ArgumentParser(
        "metrogauge", description="Regional economic indicators."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job_fn in jobs().items():
        docstring = inspect.getdoc(job_fn)
        subparser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0],
            description=docstring,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument("--input", required=True, help="folder of input tables")
        subparser.add_argument(
            "--output", required=True, help="folder for reports and tables"
        )
        for option, default in (job_fn.__kwdefaults__ or {}).items():
            flag = f"--{option.replace('_', '-')}"
            subparser.add_argument(
                flag, type=_parse_value, default=default, help=f"default: {default}"
            )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a job and preview its result. Return exit code 1 if any report failed.

    If the job does not write its own outputs, save the result as Parquet at ``<output>/<job>``.
    """
    options = vars(build_parser().parse_args(argv))
    name, input_dir, output_dir = (
        options.pop(key) for key in ("job", "input", "output")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)

    spark = spark or build_session()
    size_shuffles(spark, input_dir)
    job_fn = jobs()[name]
    if "output_dir" in inspect.signature(job_fn).parameters:
        result_df = job_fn(spark, input_dir, output_dir, **options)
    else:
        result_df = job_fn(spark, input_dir, **options)
        result_df = OutputFolder(spark, output_dir).write_table(name, result_df)
    result_df.show(truncate=40)
    return int(
        "status" in result_df.columns
        and not result_df.filter("status = 'failed'").isEmpty()
    )
