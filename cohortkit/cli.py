"""Build patient cohorts and run drug studies on health insurance claims."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from cohortkit.catalog import JOBS, STREAM_JOBS
from cohortkit.operators.code_lists import filter_lists_by_name
from cohortkit.plans.report import RULE_SETS, print_report
from cohortkit.plans.study import DIABETES_STUDY, Study
from cohortkit.session import build_session
from cohortkit.sources.layouts import DRUG_LISTS, TableSchema
from cohortkit.sources.raw_files import raw_tables
from cohortkit.sources.tables import Tables
from cohortkit.streaming.base import read_streams

_PATH_ERRORS = ("PATH_NOT_FOUND", "PATH_ALREADY_EXISTS")


def _get_job_summary(job: Callable) -> str:
    return inspect.getdoc(job).splitlines()[0].replace("``", "")


def _build_study_parser() -> argparse.ArgumentParser:
    study = DIABETES_STUDY
    parser = argparse.ArgumentParser(add_help=False)
    add = parser.add_argument_group("study definition").add_argument
    add("--condition", default=study.condition, help="name of the diagnosis in reports")
    add(
        "--codes",
        default=",".join(study.diagnosis.prefixes),
        help="code prefixes, as 401,402",
    )
    add("--all-slots", action="store_true", help="also read the twelfth carrier line")
    add(
        "--period",
        default=study.period,
        help="how a qualifying claim's yyyyMMdd date starts",
    )
    add(
        "--drug-list",
        default=study.drug_list,
        help="name of the study drug's code list",
    )
    add("--months", type=int, default=study.followup.months, help="length of follow-up")
    add(
        "--min-age",
        type=int,
        default=study.age.minimum,
        help="age limit on the index date",
    )
    return parser


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cohortkit", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, parents=parents, help=_get_job_summary(handler)
        )
        subparser.set_defaults(action=handler)
        return subparser.add_argument

    add = add_command("report", _print_report, _build_study_parser())
    add("data", help="folder with raw/<table>/ and lookup/<list>.txt")
    add(
        "--rules",
        choices=RULE_SETS,
        default="dates",
        help="compare dates as dates or as text",
    )
    add("--multiline", action="store_true", help="values may hold line breaks")

    add = add_command("run", _run_batch_job, _build_study_parser())
    add("job", choices=JOBS, metavar="job", help="one of the names that 'jobs' lists")
    add("data", help="folder of <table>.parquet, or of raw files with --raw")
    add("--raw", action="store_true", help="read CSV files and code files")
    add(
        "--partial",
        action="store_true",
        help="raw files need only the study's own columns",
    )
    add("--multiline", action="store_true", help="raw values may hold line breaks")
    add(
        "--load-date",
        type=date.fromisoformat,
        default=date.today(),
        help="when raw files came",
    )
    add("--folder", help="where a job that stores tables or a model keeps them")
    add(
        "--output",
        help="new folder to write the result to as Parquet, instead of showing it",
    )

    add = add_command("stream", _run_stream_job, _build_study_parser())
    add("job", choices=STREAM_JOBS)
    add(
        "data",
        help="folder of the Parquet tables that do not arrive: beneficiaries and lists",
    )
    add(
        "--landing",
        required=True,
        help="folder where Parquet files arrive under <table>/",
    )
    add(
        "--folder",
        required=True,
        help="where the job keeps its progress and its result",
    )
    add("--every", help="keep running, with a batch at this interval, such as '1 hour'")
    add(
        "--state-partitions",
        type=int,
        help="fixed by the first run; by default one per core",
    )

    add_command("jobs", _list_jobs)
    return parser


def _build_study(options: argparse.Namespace) -> Study:
    base = DIABETES_STUDY.with_all_slots() if options.all_slots else DIABETES_STUDY
    return replace(
        base,
        condition=options.condition,
        diagnosis=replace(base.diagnosis, prefixes=tuple(options.codes.split(","))),
        period=options.period,
        drug_list=options.drug_list,
        followup=replace(base.followup, months=options.months),
        age=replace(base.age, minimum=options.min_age),
    )


def _require_drug_list(tables: Tables, list_name: str) -> Tables:
    """Wrap ``tables`` so that loading the drug lists fails if ``list_name`` is not among them.

    The library treats an unknown list as empty. On the command line it is more likely a typo,
    which would silently result in zero exposed patients.
    """

    def load_table(layout: TableSchema) -> DataFrame:
        if (
            layout is DRUG_LISTS
            and filter_lists_by_name(tables[layout], [list_name]).isEmpty()
        ):
            rows = (
                tables[layout]
                .select("list_name")
                .distinct()
                .orderBy("list_name")
                .take(50)
            )
            available_lists = ", ".join(name for (name,) in rows) or "none"
            raise ValueError(
                f"There is no drug list {list_name!r}. The lists are: {available_lists}"
            )
        return tables[layout]

    return Tables(tables.spark, load_table)


def _build_job_kwargs(job: Callable, options: argparse.Namespace) -> dict:
    """Return the non-default ``study`` and ``folder`` kwargs, rejecting any the job doesn't take."""
    defaults = {"study": DIABETES_STUDY, "folder": None}
    requested = {"study": _build_study(options), "folder": options.folder}
    overrides = {
        name: value for name, value in requested.items() if value != defaults[name]
    }
    if unsupported := sorted(
        overrides.keys() - inspect.signature(job).parameters.keys()
    ):
        raise ValueError(f"{options.job} takes no {' and no '.join(unsupported)}")
    return overrides


def _print_report(options: argparse.Namespace) -> None:
    """Print a study's attrition report from raw files."""
    study = _build_study(options)
    tables = raw_tables(
        build_session(), options.data, study.needed_columns, options.multiline
    )
    print_report(_require_drug_list(tables, study.drug_list), study, options.rules)


def _run_batch_job(options: argparse.Namespace) -> None:
    """Run a batch job."""
    job = JOBS[options.job]
    job_kwargs = _build_job_kwargs(job, options)
    spark = build_session()
    if options.raw:
        required_cols = (
            _build_study(options).needed_columns if options.partial else None
        )
        tables = raw_tables(
            spark, options.data, required_cols, options.multiline, options.load_date
        )
    else:
        tables = Tables.from_parquet(spark, options.data)
    if "study" in inspect.signature(job).parameters:
        tables = _require_drug_list(tables, options.drug_list)
    result = job(spark, tables, **job_kwargs)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(100, truncate=False)


def _run_stream_job(options: argparse.Namespace) -> None:
    """Run a streaming job to incrementally update its output from newly arrived files."""
    job_class = STREAM_JOBS[options.job]
    job_kwargs = _build_job_kwargs(job_class, options)
    spark = build_session()
    job = job_class(spark, **job_kwargs)
    static_tables = _require_drug_list(
        Tables.from_parquet(spark, options.data), options.drug_list
    )
    streams = read_streams(spark, options.landing, static_tables)
    if options.every:
        query = job.start(
            streams, options.state_partitions, processingTime=options.every
        )
        query.awaitTermination()
    else:
        job.catch_up(streams, options.state_partitions)
        job.read().show(100, truncate=False)


def _list_jobs(_options: argparse.Namespace) -> None:
    """List the batch jobs."""
    width = max(map(len, JOBS))
    for name, job in JOBS.items():
        print(f"{name:{width}}  {_get_job_summary(job)}")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        options.action(options)
    except (ValueError, FileNotFoundError, AnalysisException) as error:
        if (
            isinstance(error, AnalysisException)
            and error.getCondition() not in _PATH_ERRORS
        ):
            raise
        parser.exit(2, f"{parser.prog}: {error}\n")
