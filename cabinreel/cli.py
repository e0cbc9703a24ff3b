"""The command line: list the jobs, run one, or run everything from a CSV export."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cabinreel.jobs import find_jobs, writes_tables
from cabinreel.plans.full_run import run_all
from cabinreel.plans.layers.bronze import load_bronze
from cabinreel.runtime.session import build_session
from cabinreel.sources.warehouse import Warehouse
from cabinreel.streaming.ingest import CsvIngest, stream_rating_files


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command and show the first rows of its result."""
    args = _parser().parse_args(argv)
    if args.command == "list":
        for name, job in find_jobs().items():
            print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")
        return
    spark = SparkSession.getActiveSession() or build_session()
    _run(spark, args).show(args.rows, truncate=60)


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.command == "all":
        return run_all(spark, args.input, args.output)
    if args.command == "load":
        return load_bronze(spark, args.input, args.output)
    if args.command == "ingest":
        return CsvIngest(spark, args.output).catch_up(
            stream_rating_files(spark, args.input)
        )
    job = find_jobs()[args.job]
    output_dir = f"{args.output}/{args.job}"
    result_df = (
        job(spark, args.input, output_dir)
        if writes_tables(job)
        else job(spark, args.input)
    )
    return Warehouse(spark, output_dir).publish("result", result_df)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cabinreel", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="name every job and say what it does")
    for name, description, input_help in (
        (
            "run",
            "run one job and store its result",
            "folder of Parquet tables or of a CSV export",
        ),
        (
            "all",
            "build all layers, reports and the catalog; resumes",
            "folder of a CSV export",
        ),
        ("load", "load a CSV export into bronze tables", "folder of a CSV export"),
        (
            "ingest",
            "append the rating files not yet loaded",
            "folder in which CSV files arrive",
        ),
    ):
        command = commands.add_parser(name, help=description, description=description)
        if name == "run":
            command.add_argument(
                "job", choices=find_jobs(), metavar="job", help="see `list`"
            )
        command.add_argument("input", help=input_help)
        command.add_argument("output", help="folder for the stored tables")
        command.add_argument(
            "--rows", type=int, default=20, help="rows to show (default 20)"
        )
    return parser
