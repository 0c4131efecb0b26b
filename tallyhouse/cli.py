"""Run any job from the command line: ``python -m tallyhouse <job> <source> [--output FOLDER] [options]``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from tallyhouse.jobs import Job, all_jobs
from tallyhouse.session import build_session
from tallyhouse.streaming.runner import TriggerConfig


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    job_name, master, memory, save_path, show_rows = (
        options.pop(name) for name in ("job", "master", "memory", "save", "show")
    )
    if "every" in options:
        options["pace"] = TriggerConfig(
            options.pop("every"), options.pop("files_per_batch")
        )
    result_df = all_jobs()[job_name](build_session(master, memory=memory), **options)
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(show_rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "source", help="folder of input tables, or the output of an earlier job"
    )
    common_parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the result to this new folder as Parquet",
    )
    common_parser.add_argument(
        "--show",
        metavar="ROWS",
        type=int,
        default=20,
        help="rows to print without --save",
    )
    common_parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    common_parser.add_argument(
        "--memory", help="memory of a local Spark JVM, such as 8g"
    )

    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Keep and analyse the books of a trading venue."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in all_jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        _add_job_options(
            subparsers.add_parser(
                name, parents=[common_parser], help=summary, description=description
            ),
            job,
        )
    return parser


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    """Add options for the job parameters after ``(spark, source)``, inferring each type from its default."""
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        flag = f"--{parameter.name.replace('_', '-')}"
        default = parameter.default
        if isinstance(default, TriggerConfig):
            parser.add_argument(
                "--every",
                help="keep running, with a batch at this interval, such as '10 seconds'",
            )
            parser.add_argument(
                "--files-per-batch",
                type=int,
                help="the most files to take into one batch",
            )
        elif parameter.name == "output":
            parser.add_argument(
                flag,
                metavar="FOLDER",
                required=default is parameter.empty,
                help="versioned output",
            )
        elif isinstance(default, tuple):
            parser.add_argument(
                flag, nargs="+", default=default, help="default: %(default)s"
            )
        else:
            parser.add_argument(
                flag, type=type(default), default=default, help="default: %(default)s"
            )
