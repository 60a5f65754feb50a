"""Command-line interface: ``monthly`` runs the scheduled loads, ``job`` runs one job, and ``list`` lists all jobs."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from pathlib import Path

from pyspark.sql import SparkSession

from sheetmart import jobs
from sheetmart.marts import MARTS, Mart
from sheetmart.plans.sites.alerts import record_alerts
from sheetmart.plans.sites.fetching import refresh_listing_pages
from sheetmart.plans.sites.harvest import Sources
from sheetmart.plans.sites.monthly import run_monthly_loads
from sheetmart.session import local_session
from sheetmart.sinks.database import Database, SqlPackageTable
from sheetmart.sinks.jdbc import JdbcPackageTable
from sheetmart.sinks.packages import PackageTable, Run, open_package_table
from sheetmart.sources.downloads import download
from sheetmart.sources.retries import RetryPolicy
from sheetmart.sources.sites import LISTING, TIMEOUTS, LiveSiteClient


def main(argv: Sequence[str] | None = None) -> int:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("sheetmart").setLevel(logging.INFO)
    return arguments.command(arguments)


def _list_jobs(_: argparse.Namespace) -> int:
    for name in jobs.__all__:
        print(f"{name:32}{inspect.getdoc(getattr(jobs, name)).splitlines()[0]}")
    return 0


def _run_job(arguments: argparse.Namespace) -> int:
    job = getattr(jobs, arguments.name)
    available_options = {"out_dir": arguments.out, "load_time": arguments.load_time}
    options = {
        name: value
        for name, value in available_options.items()
        if name in inspect.signature(job).parameters
    }
    result = job(_get_spark_session(arguments), arguments.data, **options)
    if arguments.save:
        result.write.parquet(arguments.save)
    else:
        result.show()
    return 0


def _run_month(arguments: argparse.Namespace) -> int:
    spark = _get_spark_session(arguments)
    sources = Sources.recorded(spark, arguments.data)
    if arguments.live:
        site_client = LiveSiteClient(
            dict(zip(TIMEOUTS, arguments.timeouts)),
            retries=RetryPolicy(arguments.attempts),
        )
        listings = download(
            sources.pages, site_client, f"{arguments.out}/listing_answers", LISTING
        )
        sources = replace(
            sources,
            pages=refresh_listing_pages(sources.pages, listings),
            sites=site_client,
        )
    tables = [
        _create_package_table(spark, arguments, mart)
        for mart in MARTS
        if mart.name in arguments.marts
    ]
    outcomes = run_monthly_loads(sources, tables, arguments.load_time, arguments.out)
    for outcome in outcomes:
        print(outcome)
    for mart in arguments.marts:
        if alerts := record_alerts(
            spark, arguments.out, mart, Run.of("sites", arguments.load_time)
        ):
            print(f"Layout alerts of mart {mart}: {dict(alerts)}")
    return int(any(outcome.error for outcome in outcomes))


def _create_package_table(
    spark: SparkSession, arguments: argparse.Namespace, mart: Mart
) -> PackageTable:
    if not arguments.warehouse:
        return open_package_table(
            spark, arguments.data, mart, f"{arguments.out}/{mart.name}"
        )
    settings = json.loads(Path(arguments.warehouse).read_text(encoding="utf-8"))
    table_name = settings.get("tables", {}).get(mart.name, mart.table)
    if "jdbc_url" in settings:
        return JdbcPackageTable(
            spark, mart, settings["jdbc_url"], table_name, settings.get("options")
        )
    return SqlPackageTable(
        spark,
        mart,
        Database(settings["client"], settings.get("options", {})),
        table_name,
    )


def _get_spark_session(arguments: argparse.Namespace) -> SparkSession:
    return (
        local_session()
        if arguments.local
        else SparkSession.builder.appName("sheetmart").getOrCreate()
    )


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--data", required=True, help="folder with the input tables"
    )
    common_parser.add_argument(
        "--local", action="store_true", help="use a session sized for this machine"
    )
    common_parser.add_argument(
        "--load-time",
        type=datetime.fromisoformat,
        default=datetime.now().replace(microsecond=0),
        help="identifies the run, and is now by default; repeat it to finish a run that was stopped",
    )
    parser = argparse.ArgumentParser(prog="sheetmart")
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)

    job_parser = subparsers.add_parser(
        "job", parents=[common_parser], help="run one job"
    )
    job_parser.add_argument("name", choices=jobs.__all__, metavar="NAME")
    job_parser.add_argument("--out", help="folder for the tables that the job keeps")
    job_parser.add_argument(
        "--save",
        help="new folder for the result as Parquet; without it the first rows are shown",
    )
    job_parser.set_defaults(command=_run_job)

    mart_names = [mart.name for mart in MARTS]
    monthly_parser = subparsers.add_parser(
        "monthly", parents=[common_parser], help="load the marts from the sites"
    )
    monthly_parser.add_argument(
        "--out",
        required=True,
        help="folder for packages, downloads, rejects and the run log",
    )
    monthly_parser.add_argument(
        "--marts", nargs="+", choices=mart_names, default=mart_names
    )
    monthly_parser.add_argument(
        "--live", action="store_true", help="ask the sites, not the recorded answers"
    )
    monthly_parser.add_argument(
        "--timeouts",
        type=float,
        nargs=len(TIMEOUTS),
        default=list(TIMEOUTS.values()),
        metavar=tuple(map(str.upper, TIMEOUTS)),
        help="seconds per live request in each stage",
    )
    monthly_parser.add_argument(
        "--attempts",
        type=int,
        default=RetryPolicy.attempts,
        help="live requests per url at most",
    )
    monthly_parser.add_argument(
        "--warehouse",
        help="JSON file with the settings of a SQL warehouse to publish to",
    )
    monthly_parser.set_defaults(command=_run_month)
    return parser
