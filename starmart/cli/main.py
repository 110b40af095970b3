"""Parsing the command line and running one command."""

from __future__ import annotations

import logging
import sys
from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from starmart.cli.commands import Commands
from starmart.cli.names import (
    AUDITS,
    DATED_REPORTS,
    FACT_LOADS,
    PERIOD_REPORTS,
    REPORTS,
    STORED_TABLES,
    STREAMS,
)
from starmart.operators.constraints import ConstraintViolation
from starmart.session import build_session
from starmart.sources.extracts import SourceError
from starmart.staging.calendar import DEFAULT_FIRST_DAY, DEFAULT_LAST_DAY
from starmart.warehouse.schema import FACTS, SALES
from starmart.warehouse.storage import ConcurrentWriteError

_OPTIONS = {
    "--sources": {"required": True, "help": "folder of landed source tables"},
    "--warehouse": {"required": True, "help": "folder of the warehouse"},
    "--namespace": {"help": "catalog database in which to keep the tables registered"},
    "--run-date": {
        "type": date.fromisoformat,
        "default": date.today(),
        "help": "YYYY-MM-DD; today by default",
    },
    "--fan-out": {
        "action": "store_true",
        "help": "repeat a line for every offer or stock location of its product",
    },
    "--first-day": {"type": date.fromisoformat, "default": DEFAULT_FIRST_DAY},
    "--last-day": {"type": date.fromisoformat, "default": DEFAULT_LAST_DAY},
    "--database": {
        "required": True,
        "type": Path,
        "help": "JSON file with 'url' and JDBC options such as 'user'",
    },
    "--connections": {
        "type": int,
        "default": 8,
        "help": "parallel database connections",
    },
    "--landing": {"required": True, "help": "folder in which files arrive"},
    "--poll-interval": {
        "help": "keep running, and look for files this often, such as '1 minute'"
    },
    "--model": {"required": True, "help": "folder of the saved model"},
    "--output": {
        "help": "new folder for the whole result as Parquet; without it the first rows are shown"
    },
}
_WAREHOUSE_OPTIONS = ("--warehouse", "--namespace")
_LOAD_OPTIONS = ("--sources", *_WAREHOUSE_OPTIONS, "--run-date")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("starmart").setLevel(logging.INFO)
    try:
        args.command(Commands(build_session(args.local_cores), args))
    except (
        SourceError,
        ConstraintViolation,
        ConcurrentWriteError,
        FileNotFoundError,
    ) as refused:
        print(f"starmart: {refused}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="starmart", description="Build, maintain and query the warehouse."
    )
    parser.add_argument(
        "--local-cores",
        type=int,
        help="run on this many local threads instead of a cluster",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable[[Commands], None], *options: str, names: Sequence[str] = ()
    ) -> ArgumentParser:
        added = commands.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        added.set_defaults(command=command)
        if names:
            added.add_argument(
                "name", choices=names, metavar="name", help=", ".join(names)
            )
        for option in options:
            added.add_argument(option, **_OPTIONS[option])
        return added

    add(Commands.full_load, *_LOAD_OPTIONS, "--fan-out")
    daily = add(Commands.daily, *_LOAD_OPTIONS, "--fan-out")
    daily.add_argument(
        "--facts",
        nargs="+",
        choices=[fact.name for fact in FACTS],
        default=[SALES.name],
    )
    add(Commands.create_tables, *_WAREHOUSE_OPTIONS)
    land = add(Commands.land, "--database", "--sources", "--run-date", "--connections")
    land.add_argument(
        "--warehouse",
        help="for a daily run: fetch only the sales lines above this warehouse's watermark",
    )
    add(Commands.load_calendar, *_WAREHOUSE_OPTIONS, "--first-day", "--last-day")
    add(Commands.load_dimensions, *_LOAD_OPTIONS)
    add(Commands.backfill_extract, *_LOAD_OPTIONS)
    erase = add(Commands.erase_persons, *_WAREHOUSE_OPTIONS)
    erase.add_argument(
        "requests", help="Parquet file or folder with one column of person ids"
    )
    add(Commands.load_facts, *_LOAD_OPTIONS, "--fan-out", names=list(FACT_LOADS))
    add(Commands.load_inventory, *_LOAD_OPTIONS)
    track = add(Commands.track_orders, *_LOAD_OPTIONS)
    track.add_argument(
        "--recheck",
        action="store_true",
        help="also look for corrections to shipped orders",
    )
    add(Commands.upsert_sales, *_LOAD_OPTIONS)
    add(Commands.repair_sales, "--sources", *_WAREHOUSE_OPTIONS)
    add(Commands.compact, *_WAREHOUSE_OPTIONS)
    add(Commands.summarise_sales, *_WAREHOUSE_OPTIONS)
    add(Commands.export_sales, *_WAREHOUSE_OPTIONS)
    export = add(
        Commands.export_table,
        "--warehouse",
        "--database",
        "--connections",
        names=list(STORED_TABLES),
    )
    export.add_argument("target", help="the table's name in the database")
    export.add_argument(
        "--text-length",
        type=int,
        help="create VARCHAR columns of this length, not unbounded text",
    )
    add(Commands.retired_paths, "--warehouse")
    reports = [*REPORTS, *DATED_REPORTS, *PERIOD_REPORTS]
    report = add(
        Commands.report, "--run-date", "--first-day", "--output", names=reports
    )
    origin = report.add_mutually_exclusive_group(required=True)
    for option in ("--warehouse", "--sources"):
        origin.add_argument(option, help=_OPTIONS[option]["help"])
    add(Commands.cost_sales, "--sources", "--run-date", "--output")
    add(Commands.audit, "--sources", "--run-date", "--output", names=list(AUDITS))
    stream = add(
        Commands.stream,
        "--landing",
        *_WAREHOUSE_OPTIONS,
        "--run-date",
        "--poll-interval",
        names=list(STREAMS),
    )
    stream.add_argument(
        "--sources",
        help="folder of the tables that aren't streamed; the landing folder by default",
    )
    add(Commands.train_late_shipments, "--sources", "--run-date", "--model")
    add(Commands.score_late_shipments, "--sources", "--run-date", "--model", "--output")
    add(Commands.segment_customers, "--warehouse", "--run-date", "--model", "--output")
    return parser
