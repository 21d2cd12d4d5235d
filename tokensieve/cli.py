"""Command-line interface with one subcommand per job and an option for each of the job's keyword arguments."""

import argparse
import inspect
import textwrap
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from tokensieve.jobs import GROUPS, JOBS
from tokensieve.rules import Rules
from tokensieve.session import build_session
from tokensieve.sources.store import Store
from tokensieve.streaming.runner import Pace

# These options are required on the CLI because falling back to a default could purge or rank against the wrong time.
TIME_OPTIONS = ("now", "start", "end", "held_out_from")


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    job = JOBS[args.job]
    spark = build_session(args.job)
    job_kwargs = _build_job_kwargs(spark, job, args)
    result_df = job(spark, args.input, **job_kwargs)
    if args.output and "output" not in job_kwargs:
        store = Store(spark, args.output)
        with store.transaction():
            result_df = store.replace(args.job, result_df)
    if args.show:
        result_df.show(args.show)


def build_parser() -> argparse.ArgumentParser:
    overview = (
        textwrap.fill(
            f"{title}: {', '.join(job.__name__ for job in jobs)}",
            width=100,
            subsequent_indent="    ",
        )
        for title, jobs in GROUPS.items()
    )
    parser = argparse.ArgumentParser(
        prog="tokensieve",
        description="Screen, score and vet newly listed tokens.",
        epilog="\n".join(overview),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparsers = parser.add_subparsers(
        dest="job", metavar="JOB", required=True, help="a job below; each has --help"
    )
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(name, description=inspect.getdoc(job))
        parameters = inspect.signature(job).parameters
        subparser.add_argument(
            "--input", required=True, help="folder with the feeds and tables to read"
        )
        subparser.add_argument(
            "--output",
            required="output" in parameters,
            help="folder to publish tables in",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="result rows to print (default 20)",
        )
        for parameter in parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter.name, parameter.default)
    return parser


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    flag = f"--{name.replace('_', '-')}"
    if name == "rules":
        parser.add_argument(
            flag,
            type=_read_rules,
            default=default,
            metavar="TOML",
            help="file of changed rules",
        )
    elif name == "pace":
        parser.add_argument(
            "--files-per-batch",
            type=int,
            help="most files in one micro-batch (default all)",
        )
        parser.add_argument(
            "--poll-seconds",
            type=int,
            help="keep running, and look for new files this often",
        )
    elif name == "ids":
        parser.add_argument(
            flag, metavar="PARQUET", help="table whose column id names the tokens"
        )
    elif name in TIME_OPTIONS:
        parser.add_argument(flag, type=int, required=True, metavar="EPOCH_SECONDS")
    elif isinstance(default, tuple):
        parser.add_argument(
            flag,
            type=type(default[0]),
            nargs="+",
            default=default,
            help="default %(default)s",
        )
    else:
        parser.add_argument(
            flag, type=type(default), default=default, help="default %(default)s"
        )


def _read_rules(path: str) -> Rules:
    try:
        return Rules.from_toml(path)
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_job_kwargs(
    spark: SparkSession, job: Callable, args: argparse.Namespace
) -> dict[str, object]:
    parameters = inspect.signature(job).parameters
    job_kwargs = {
        name: value for name, value in vars(args).items() if name in parameters
    }
    if "pace" in parameters:
        job_kwargs["pace"] = Pace(args.files_per_batch, args.poll_seconds)
    if job_kwargs.get("ids"):
        job_kwargs["ids"] = spark.read.parquet(args.ids)
    return job_kwargs
