"""Load monthly street-incident files, publish the reports, and look after the tables."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from blotter import commands
from blotter.streaming.live import LIVE_TABLES
from blotter.tables.catalog import TableExists


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("blotter").setLevel(logging.INFO)
    if options.command is commands.list_queries:
        return commands.list_queries()
    settings = {"spark.ui.enabled": "false", **dict(options.conf)}
    spark = SparkSession.builder.appName("blotter").config(map=settings).getOrCreate()
    try:
        return options.command(spark, options)
    except (AnalysisException, TableExists, OSError, ValueError) as error:
        print(f"blotter: {error}", file=sys.stderr)
        return commands.FAILED


def _setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="blotter", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    session = _build_parent_parser(
        "--conf", type=_setting, action="append", default=[], metavar="NAME=VALUE"
    )
    session.add_argument(
        "--show", type=int, default=40, metavar="ROWS", help="rows to print"
    )
    warehouse = _build_parent_parser(
        "--root", required=True, help="folder that holds the tables"
    )
    warehouse.add_argument(
        "--database", default="police_data", help="database for their names"
    )
    gold = _build_parent_parser(
        "--borough", dest="boroughs", action="append", help="a borough to report on"
    )
    landing = _build_parent_parser("landing", help="folder in which CSV files land")
    batches = _build_parent_parser(
        "--files-per-batch", type=int, help="most files to commit at a time"
    )
    deliveries = _build_parent_parser(
        "deliveries", nargs="+", help="CSV files or folders, oldest first"
    )
    multiline = _build_parent_parser(
        "--multiline", action="store_true", help="fields hold line breaks"
    )
    arrivals = _build_parent_parser(
        "--arrivals", help="Parquet table of each file_name's landed_at"
    )
    lenient = _build_parent_parser(
        "--quarantine", action="store_true", help="set contradicting rows aside"
    )
    table = _build_parent_parser("table", help="the table's folder")
    archive = _build_parent_parser("archive", help="the archive's folder")

    def add(
        command: Callable, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        parents = [session, *shared]
        subparser = subparsers.add_parser(
            command.__name__, parents=parents, help=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    add(commands.merge, warehouse, gold, deliveries, multiline, lenient)
    add(commands.update, warehouse, gold, deliveries, multiline, lenient)
    add(commands.preview, warehouse, deliveries, multiline)
    add(commands.reissue, warehouse, gold, deliveries, multiline)
    add(commands.backfill, warehouse, gold, archive)

    add(commands.check, landing, arrivals)
    add(commands.sync, warehouse, gold, landing, multiline)
    add(commands.ingest, warehouse, gold, landing, batches)
    follow = add(commands.follow, warehouse, gold, landing, batches)
    follow.add_argument(
        "--every", default="1 minute", help="how often to look for new files"
    )
    add(commands.backlog, warehouse, landing)
    add(commands.rebuild, warehouse, gold)

    add(commands.sql, warehouse).add_argument("statement")
    add(commands.history, table)
    add(
        commands.diff,
        table,
        _build_parent_parser("old", type=int),
        _build_parent_parser("new", type=int),
    )
    add(commands.restore, table).add_argument("version", type=int)

    add(commands.archive, landing, archive, arrivals)
    live = add(
        commands.live,
        warehouse,
        _build_parent_parser("name", choices=LIVE_TABLES),
        archive,
    )
    live.add_argument("--every", help="keep running, and look for new rows this often")
    query = add(commands.query, _build_parent_parser("name"), archive)
    query.add_argument("--output", help="new folder to store the result in, as Parquet")
    listing = subparsers.add_parser("queries", help=commands.list_queries.__doc__)
    listing.set_defaults(command=commands.list_queries)
    return parser


def _build_parent_parser(name: str, **definition: object) -> argparse.ArgumentParser:
    """A group of arguments that commands can take, starting with the one given."""
    group = argparse.ArgumentParser(add_help=False)
    group.add_argument(name, **definition)
    return group
