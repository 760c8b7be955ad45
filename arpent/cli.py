"""Command-line interface for scheduled daily jobs and ad hoc queries."""

import argparse
import logging
import os
from collections.abc import Sequence

from pyspark.sql import SparkSession

from arpent.operators.constraints import ConstraintError
from arpent.operators.quality import QualityGateError
from arpent.plans import deliveries
from arpent.plans.market_run import Periods, Step, run_market
from arpent.plans.publish import publish_warehouse
from arpent.plans.runs import Run
from arpent.queries import catalog
from arpent.rules import LYON, MARSEILLE, PARIS, Rules
from arpent.session import build_session
from arpent.sources.database import Database
from arpent.sources.lake import Lake
from arpent.sources.warehouse import MarketMismatchError, Warehouse

log = logging.getLogger("arpent")

CITIES = {"paris": PARIS, "lyon": LYON, "marseille": MARSEILLE}
# Read database credentials from the environment, since command-line arguments are visible to other users.
LOGIN_VARIABLES = {"user": "ARPENT_DB_USER", "password": "ARPENT_DB_PASSWORD"}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 1 if the source is missing or fails validation."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.command(options)
    except (
        FileNotFoundError,
        QualityGateError,
        MarketMismatchError,
        ConstraintError,
    ) as error:
        log.error("%s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="arpent", description="Property-market analytics on Spark."
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of a cluster",
    )
    subparsers = parser.add_subparsers(required=True)

    run = subparsers.add_parser(
        "run", help="take one edition of a year through the whole market run"
    )
    run.set_defaults(command=_run_command)
    run.add_argument(
        "--source", required=True, help="CSV file, or folder of the edition's CSV files"
    )
    run.add_argument(
        "--year", required=True, type=int, help="the year that the edition covers"
    )
    run.add_argument(
        "--periods", type=Periods, choices=list(Periods), default=Periods.YEAR
    )
    run.add_argument(
        "--stop-after",
        type=Step,
        choices=list(Step),
        help="the last step to do for now",
    )

    land = subparsers.add_parser("land", help="land a folder of deliveries in the lake")
    land.set_defaults(command=_land_command)
    backfill = subparsers.add_parser(
        "backfill", help="rebuild yearly prices from a folder of deliveries"
    )
    backfill.set_defaults(command=_backfill_command)

    for command in (run, land, backfill):
        command.add_argument(
            "--multiline",
            action="store_true",
            help="quoted fields may hold line breaks",
        )
    for command in (land, backfill):
        command.add_argument(
            "--source",
            required=True,
            help="folder laid out as snapshot_year=…/fetched_at=…",
        )
    for command in (run, land):
        command.add_argument("--lake", required=True, help="root folder of the lake")
    for command in (run, backfill):
        command.add_argument(
            "--warehouse", required=True, help="root folder of the warehouse"
        )
        command.add_argument("--city", choices=CITIES, default="paris")
        command.add_argument(
            "--run-id",
            dest="run",
            type=Run,
            default=Run(),
            help="repeat an id to resume that run",
        )

    publish = subparsers.add_parser(
        "publish", help="upsert district prices and trends into a relational database"
    )
    publish.set_defaults(command=_publish_command)
    publish.add_argument(
        "--warehouse", required=True, help="root folder of the warehouse"
    )
    publish.add_argument("--url", required=True, help="JDBC URL of the database")

    query = subparsers.add_parser(
        "query", help="run one query over a folder of input tables"
    )
    query.set_defaults(command=_query_command)
    query.add_argument(
        "name", choices=catalog(), metavar="NAME", help="a name from the list command"
    )
    query.add_argument("--data", required=True, help="folder of the input tables")
    query.add_argument(
        "--output",
        help="new folder for the whole result as Parquet; by default, show its start",
    )

    subparsers.add_parser("list", help="describe every query").set_defaults(
        command=_list_command
    )
    return parser


def _get_spark_session(options: argparse.Namespace) -> SparkSession:
    return build_session(options.local)


def _run_command(options: argparse.Namespace) -> None:
    run_market(
        _get_spark_session(options),
        options.source,
        options.lake,
        options.warehouse,
        options.year,
        periods=options.periods,
        rules=Rules(city=CITIES[options.city]),
        run=options.run,
        stop_after=options.stop_after,
        multiline=options.multiline,
    )


def _land_command(options: argparse.Namespace) -> None:
    spark = _get_spark_session(options)
    deliveries.land_deliveries(
        spark, options.source, Lake(spark, options.lake), multiline=options.multiline
    )


def _backfill_command(options: argparse.Namespace) -> None:
    warehouse = Warehouse(_get_spark_session(options), options.warehouse)
    deliveries.backfill(
        warehouse,
        options.source,
        options.run,
        Rules(city=CITIES[options.city]),
        options.multiline,
    )


def _publish_command(options: argparse.Namespace) -> None:
    spark = _get_spark_session(options)
    credentials = {
        name: os.environ[env_var]
        for name, env_var in LOGIN_VARIABLES.items()
        if env_var in os.environ
    }
    publish_warehouse(
        Warehouse(spark, options.warehouse), Database(spark, options.url, credentials)
    )


def _query_command(options: argparse.Namespace) -> None:
    result = catalog()[options.name](_get_spark_session(options), options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def _list_command(_options: argparse.Namespace) -> None:
    for name, query in catalog().items():
        print(f"{name}: {query.__doc__.splitlines()[0]}")
