"""Command-line interface with one subcommand per job that a scheduler or an operator runs."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from pedalake.catalog import named_queries
from pedalake.ingest.archives import PUBLICATION_SCHEDULE, Publication, publish_ledger
from pedalake.ingest.bronze import Bronze, load_all_files, load_new_files
from pedalake.ingest.headers import WrongHeaders, publish_audit
from pedalake.ingest.inventory import month_inventory, publish_unread_files
from pedalake.ingest.month_files import LANDING_FOLDER, land_archives
from pedalake.ingest.repair import load_with_quarantine
from pedalake.models.publish import register_tables_and_views
from pedalake.models.silver import SilverRules
from pedalake.plans import backfill
from pedalake.plans.build import (
    MODEL_TABLES,
    TARGETS,
    BuildFailed,
    UnknownTest,
    build_models,
    check_models,
    get_stored_violations,
)
from pedalake.plans.daily import DailyRefresh
from pedalake.plans.mart_refresh import IncrementalMarts
from pedalake.schemas import ERAS
from pedalake.session import build_session
from pedalake.sinks.warehouse import Warehouse
from pedalake.sources.datasets import raw_trips
from pedalake.sources.landing import LandingFolder
from pedalake.sources.zips import read_archive_folder, read_archive_stream
from pedalake.streaming.events import BikeSessions, SlidingNetFlow
from pedalake.streaming.ingestion import ArchiveIngestor, BronzeLoader
from pedalake.streaming.rides import SilverUpserter, StationHourCounter

_LOADERS = {
    "new": load_new_files,
    "all": load_all_files,
    "sound-lines": load_with_quarantine,
    "republished": backfill.replace_republished,
}
_ERAS = {era.name: era for era in ERAS}

# Streaming jobs that tolerate duplicate rows, which is required to stream from bronze.
_TRIP_JOBS = {
    job.name: job
    for job in (SilverUpserter, StationHourCounter, SlidingNetFlow, BikeSessions)
}

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit status is 1 if a data test or strict header check fails, and 2 for invalid arguments."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("pedalake").setLevel(logging.INFO)
    try:
        options.run(options)
    except (BuildFailed, WrongHeaders) as error:
        log.error("%s", error)
        return 1
    except (FileExistsError, FileNotFoundError, UnknownTest) as error:
        log.error("%s", error)
        return 2
    return 0


def _daily(options: argparse.Namespace) -> None:
    """Run the whole job from archives to tested marts. Give the same run time again to resume it."""
    warehouse = _open_warehouse(options)
    archives_df = read_archive_folder(warehouse.spark, options.archives)
    log.info("Daily run of %s", options.run_time.isoformat())
    job = DailyRefresh(
        archives_df,
        warehouse,
        options.run_time,
        _get_publication_schedule(options),
        options.strict_headers,
    )
    job.run().raise_on_failure()


def _land(options: argparse.Namespace) -> None:
    """Unpack a folder of zip archives into one CSV file per month."""
    warehouse = _open_warehouse(options)
    land_archives(
        read_archive_folder(warehouse.spark, options.archives),
        warehouse,
        _get_publication_schedule(options),
    )


def _ledger(options: argparse.Namespace) -> None:
    """Show which of the expected archives have arrived and can be loaded."""
    warehouse = _open_warehouse(options)
    schedule = _get_publication_schedule(options)
    _write_or_show(
        publish_ledger(
            read_archive_folder(warehouse.spark, options.archives), warehouse, schedule
        ),
        options,
    )


def _inventory(options: argparse.Namespace) -> None:
    """Show the landing folder by month, with the months that are missing."""
    _write_or_show(
        month_inventory(
            _get_landing_folder(options), _get_publication_schedule(options)
        ).orderBy("month_key"),
        options,
    )


def _load(options: argparse.Namespace) -> None:
    """Audit the landing files' names and headers, and load the files into bronze."""
    warehouse = _open_warehouse(options)
    landing = _get_landing_folder(options)
    publish_unread_files(landing, warehouse)
    publish_audit(landing, warehouse, options.strict_headers)
    _LOADERS[options.take](landing, Bronze(warehouse), options.run_time)


def _build(options: argparse.Namespace) -> None:
    """Rebuild silver and the marts from bronze, and run their data tests."""
    warehouse = _open_warehouse(options)
    raw = (
        raw_trips(warehouse.spark, options.source)
        if options.source
        else Bronze(warehouse).raw_trips()
    )
    rules = SilverRules(keep_incomplete=options.keep_incomplete)
    target = TARGETS[options.target]
    build_models(
        raw, warehouse, options.run_time, target, options.gated, rules, options.views
    ).raise_on_failure()


def _refresh(options: argparse.Namespace) -> None:
    """Merge the bronze loads that are new, update only the mart rows that they change, and run the data tests."""
    warehouse = _open_warehouse(options)
    IncrementalMarts(warehouse).apply_loads(Bronze(warehouse).raw_trips())
    check_models(warehouse, options.run_time).raise_on_failure()


def _test(options: argparse.Namespace) -> None:
    """Run the data tests on the models as last built."""
    warehouse = TARGETS[options.target].within(_open_warehouse(options))
    check_models(warehouse, options.run_time).raise_on_failure()


def _compact(options: argparse.Namespace) -> None:
    """Drop the bronze rows that repeated loads have added."""
    backfill.compact(Bronze(_open_warehouse(options)))


def _follow_archives(options: argparse.Namespace) -> None:
    """Unpack zip archives as they arrive, and keep the month files complete."""
    job = ArchiveIngestor(_open_warehouse(options), _get_publication_schedule(options))
    job.follow(
        read_archive_stream(job.warehouse.spark, options.archives), options.every
    )


def _follow_landing(options: argparse.Namespace) -> None:
    """Load one era's landing files into bronze as they arrive, each exactly once."""
    era = _ERAS[options.era]
    BronzeLoader(_open_warehouse(options), era).follow(
        _get_landing_folder(options).record_stream(era), options.every
    )


def _follow_bronze(options: argparse.Namespace) -> None:
    """Keep silver or a live mart up to date as bronze grows."""
    _TRIP_JOBS[options.job](_open_warehouse(options)).follow_bronze(options.every)


def _violations(options: argparse.Namespace) -> None:
    """Show the rows of a published model that fail one of its data tests."""
    warehouse = TARGETS[options.target].within(_open_warehouse(options))
    _write_or_show(
        get_stored_violations(
            warehouse, options.model, options.test, options.column, options.run_time
        ),
        options,
    )


def _sql(options: argparse.Namespace) -> None:
    """Run a statement on the warehouse's tables, such as gold.gold_popular_routes, with or without a metastore."""
    warehouse = _open_warehouse(options)
    register_tables_and_views(warehouse)
    _write_or_show(warehouse.spark.sql(options.statement), options)


def _query(options: argparse.Namespace) -> None:
    """Run a named query on a folder of input tables or, if it reads only trips, on a warehouse."""
    _write_or_show(
        named_queries()[options.name](build_session(), options.data), options
    )


def _list(options: argparse.Namespace) -> None:
    """List the named queries and what each is for."""
    for name, query in named_queries().items():
        print(f"{name}: {query.__doc__.splitlines()[0]}")


def _open_warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(), options.warehouse, options.catalog_prefix)


def _get_landing_folder(options: argparse.Namespace) -> LandingFolder:
    warehouse = _open_warehouse(options)
    root = options.landing or warehouse.folder(LANDING_FOLDER)
    return LandingFolder.at(
        warehouse.spark, root, _get_publication_schedule(options).eras
    )


def _get_publication_schedule(options: argparse.Namespace) -> Publication:
    return Publication(last_month=options.last_month)


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.show, truncate=False)


def _time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    arguments = {
        "--warehouse": {
            "required": True,
            "help": "folder on shared storage that holds all tables",
        },
        "--catalog-prefix": {
            "default": "",
            "help": "put before the database names bronze, silver, gold and so on",
        },
        "--archives": {"required": True, "help": "folder of fetched zip files"},
        "--data": {"required": True, "help": "folder of input tables, or a warehouse"},
        "--landing": {"help": "folder of CSV files, if not the warehouse's own"},
        "--source": {
            "help": "folder with the two raw tables, if not the warehouse's bronze"
        },
        "--run-time": {
            "type": _time,
            "default": datetime.now(UTC),
            "help": "ISO 8601, UTC unless stated; default now",
        },
        "--last-month": {
            "default": PUBLICATION_SCHEDULE.last_month,
            "help": "the latest month published, as yyyyMM",
        },
        "--take": {
            "choices": _LOADERS,
            "default": "new",
            "help": "which landing files or lines to load",
        },
        "--every": {
            "help": "keep running at an interval such as '5 minutes'; by default, stop when caught up"
        },
        "--target": {
            "choices": TARGETS,
            "default": "prod",
            "help": "dev and ci are isolated; ci covers one month",
        },
        "--strict-headers": {
            "action": "store_true",
            "help": "load nothing if a header is wrong",
        },
        "--gated": {
            "action": "store_true",
            "help": "leave the marts alone if silver fails a test",
        },
        "--keep-incomplete": {
            "action": "store_true",
            "help": "keep and flag trips without a station id",
        },
        "--views": {
            "action": "store_true",
            "help": "publish the marts as views over silver instead of storing them",
        },
        "--output": {"help": "write all rows to this new Parquet folder"},
        "--show": {
            "type": int,
            "default": 20,
            "help": "number of rows to print otherwise",
        },
        "name": {
            "choices": named_queries(),
            "metavar": "NAME",
            "help": "see the list command",
        },
        "model": {"choices": MODEL_TABLES},
        "era": {"choices": _ERAS},
        "job": {"choices": _TRIP_JOBS},
        "test": {"help": "such as not_null"},
        "column": {"help": "the column tested"},
        "statement": {"help": "Spark SQL"},
    }
    output_args = ["--output", "--show"]
    commands: dict[Callable, list[str]] = {
        _daily: [
            "--archives",
            "--warehouse",
            "--run-time",
            "--last-month",
            "--strict-headers",
        ],
        _land: ["--archives", "--warehouse", "--last-month"],
        _ledger: ["--archives", "--warehouse", "--last-month", *output_args],
        _inventory: ["--warehouse", "--landing", "--last-month", *output_args],
        _load: [
            "--warehouse",
            "--landing",
            "--take",
            "--run-time",
            "--last-month",
            "--strict-headers",
        ],
        _build: [
            "--warehouse",
            "--source",
            "--target",
            "--run-time",
            "--gated",
            "--keep-incomplete",
            "--views",
        ],
        _refresh: ["--warehouse", "--run-time"],
        _test: ["--warehouse", "--target", "--run-time"],
        _compact: ["--warehouse"],
        _follow_archives: ["--archives", "--warehouse", "--last-month", "--every"],
        _follow_landing: ["era", "--warehouse", "--landing", "--last-month", "--every"],
        _follow_bronze: ["job", "--warehouse", "--every"],
        _violations: [
            "model",
            "test",
            "column",
            "--warehouse",
            "--target",
            "--run-time",
            *output_args,
        ],
        _sql: ["statement", "--warehouse", *output_args],
        _query: ["name", "--data", *output_args],
        _list: [],
    }
    parser = argparse.ArgumentParser(
        prog="pedalake", description="Bike-share trip warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True)
    for handler, arg_names in commands.items():
        command_name = handler.__name__.lstrip("_").replace("_", "-")
        subparser = subparsers.add_parser(
            command_name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for name in arg_names + ["--catalog-prefix"] * ("--warehouse" in arg_names):
            subparser.add_argument(name, **arguments[name])
    return parser
