"""Run a job from the command line: ``python -m rallylog JOB SOURCE [options]``.

Options are generated from each job's keyword arguments, so they stay in sync with its signature.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from rallylog.jobs import JOBS

# DataFrame debugging captures each column's Python call site, which is slower than planning most jobs.
_SESSION_CONFIG = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
_HELP = {
    "output": "folder for the job's stored tables and progress (default: scratch space)",
    "every": 'keep running, with a micro-batch at this interval, such as "10 seconds"',
    "files_per_batch": "work off a backlog in saved steps of this many files",
    "compression": 'codec of the written files, or "none" (default: %(default)s)',
    "feed": "the live feed, if it is not in the source folder",
    "log": "the batch log, if it is not in the source folder",
    "deliveries": "a table with the name, id and time of delivery of each export",
    "rules": "the field rules, if they are not in the source folder",
}


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_parser().parse_args(argv))
    job_name, save_path, num_rows = (
        options.pop(key) for key in ("job", "save", "show")
    )
    spark = (
        SparkSession.builder.appName(f"rallylog {job_name}")
        .config(map=_SESSION_CONFIG)
        .getOrCreate()
    )
    result_df = JOBS[job_name](spark, **options)
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(num_rows, truncate=40)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "rallylog", description="Analytics over tennis scoring logs."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.partition("\n")[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_options(subparser, job)
    return parser


def _add_options(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    parser.add_argument("source", help="a data folder, or the job's input itself")
    parser.add_argument(
        "--save", metavar="FOLDER", help="write the result there as Parquet"
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    for parameter in inspect.signature(job).parameters.values():
        default = parameter.default
        if default is parameter.empty:
            continue
        option = f"--{parameter.name.replace('_', '-')}"
        if isinstance(default, bool):
            parser.add_argument(
                option, default=default, action=argparse.BooleanOptionalAction
            )
            continue
        parser.add_argument(
            option,
            default=default,
            type=type(default) if isinstance(default, int | float) else str,
            nargs="+" if isinstance(default, tuple) else None,
            help=_HELP.get(parameter.name, "default: %(default)s"),
        )
