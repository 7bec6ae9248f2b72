"""Run jobs by name.

python -m vouchlens list
python -m vouchlens run referral_audit_run --input exports/today --output audits/today
python -m vouchlens run review_queue --input warehouse --output queues --set size=100
python -m vouchlens run stream_latest_log --input inbox --output state --set poll_every="1 hour"
python -m vouchlens together referral_report rewards_owed --input warehouse --output nightly
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from vouchlens.catalog import JOB_PACKAGES, Job, all_jobs, get_package_jobs
from vouchlens.functions.parsing import TRUE_VALUES
from vouchlens.plans.audit.lookups import materialize_joins
from vouchlens.session import build_session
from vouchlens.sources.csv_folder import read_csv_folder
from vouchlens.sources.drop_folders import read_drop_folders
from vouchlens.sources.parquet import replace_table
from vouchlens.sources.tables import Source, open_tables
from vouchlens.streaming.job import Pace

logger = logging.getLogger(__name__)

_READERS = {"csv": read_csv_folder, "drops": read_drop_folders}
_OPTION_PARSERS = {
    bool: lambda flag: flag.lower() in TRUE_VALUES,
    int: int,
    int | None: int,
    float: float,
    str: str,
    str | None: str,
    Sequence[int]: lambda value: [int(item) for item in value.split(",")],
    Sequence[str]: lambda value: value.split(","),
    date: date.fromisoformat,
    timedelta: lambda seconds: timedelta(seconds=float(seconds)),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        print(describe_jobs())
        return
    jobs = [all_jobs()[name] for name in args.jobs]
    is_single_job = args.command == "run"
    try:
        options = parse_options(jobs[0], args.set) if is_single_job else {}
    except ValueError as error:
        parser.error(str(error))
    for job in jobs:
        if (args.format or not is_single_job) and not _accepts_loaded_tables(job):
            parser.error(
                f"{job.__name__} opens its own input; run it alone and without --format."
            )

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("vouchlens").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    reader = _READERS.get(args.format)
    source = reader(spark, args.input) if reader else args.input
    if is_single_job:
        run_job(spark, jobs[0], source, args.output, options).show(truncate=40)
    else:
        run_jobs_on_shared_tables(spark, jobs, source, args.output)


def run_job(
    spark: SparkSession, job: Job, source: Source, output: str, options: dict
) -> DataFrame:
    """Run a job, saving its result to ``<output>/<job name>`` unless it writes its own outputs."""
    logger.info("Running %s into %s.", job.__name__, output)
    if _writes_own_outputs(job):
        return job(spark, source, output, **options)
    return replace_table(job(spark, source, **options), f"{output}/{job.__name__}")


def run_jobs_on_shared_tables(
    spark: SparkSession, jobs: Sequence[Job], source: Source, output: str
) -> None:
    """Materialize the audit joins once and run batch jobs, writing to ``<output>/<job name>``."""
    tables = materialize_joins(open_tables(spark, source))
    for job in jobs:
        folder = f"{output}/{job.__name__}" if _writes_own_outputs(job) else output
        run_job(spark, job, tables, folder, {})


def describe_jobs() -> str:
    """List each job with the first line of its docstring, grouped by package."""
    lines = []
    for package in JOB_PACKAGES:
        lines.append(f"{package}:")
        for name, job in get_package_jobs(package).items():
            lines.append(f"  {name:34}{inspect.getdoc(job).splitlines()[0]}")
    return "\n".join(lines)


def parse_options(job: Job, assignments: Sequence[str]) -> dict[str, object]:
    """Parse ``name=value`` strings into typed keyword arguments for a job.

    Streaming jobs also accept the fields of :class:`~vouchlens.streaming.job.Pace`.
    """
    trigger_parsers = (
        _option_parsers(Pace) if "pace" in inspect.signature(job).parameters else {}
    )
    parsers = {**_option_parsers(job), **trigger_parsers}
    options = {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        if name not in parsers:
            raise ValueError(
                f"{job.__name__} has no option {name!r}; it has {sorted(parsers)}."
            )
        options[name] = parsers[name](raw_value)
    trigger_kwargs = {
        name: options.pop(name) for name in trigger_parsers if name in options
    }
    return {**options, "pace": Pace(**trigger_kwargs)} if trigger_kwargs else options


def _option_parsers(target: Callable) -> dict[str, Callable[[str], object]]:
    return {
        name: _OPTION_PARSERS[parameter.annotation]
        for name, parameter in inspect.signature(target).parameters.items()
        if parameter.default is not parameter.empty and name not in ("output", "pace")
    }


def _writes_own_outputs(job: Job) -> bool:
    return "output" in inspect.signature(job).parameters


def _accepts_loaded_tables(job: Job) -> bool:
    source_param = inspect.signature(job).parameters.get("source")
    return source_param is not None and source_param.annotation == Source


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="vouchlens",
        description=__doc__,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    run_parser = subparsers.add_parser("run", help="run one job")
    together_parser = subparsers.add_parser(
        "together", help="run several batch jobs on one shared join"
    )
    for subparser, nargs in ((run_parser, 1), (together_parser, "+")):
        subparser.add_argument(
            "jobs", nargs=nargs, choices=sorted(all_jobs()), metavar="JOB"
        )
        subparser.add_argument("--input", required=True, help="the folder to read")
        subparser.add_argument("--output", required=True, help="the folder to write")
        subparser.add_argument(
            "--format",
            choices=sorted(_READERS),
            help="read seven CSV tables, or numbered folders of raw CSV files, instead of Parquet",
        )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job option; give dates as YYYY-MM-DD, durations in seconds and lists with commas",
    )
    return parser
