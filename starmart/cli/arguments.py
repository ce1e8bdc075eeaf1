"""The commands and their options."""

from __future__ import annotations

import argparse
import re
from collections.abc import Callable
from datetime import date

from starmart.cli import commands
from starmart.defaults import CALENDAR_DAYS, CALENDAR_START
from starmart.functions.money import Discount
from starmart.registry import named_queries
from starmart.reports.batch import REPORTS
from starmart.reports.standard import TeamPeriod
from starmart.sources.files import FORMATS
from starmart.streaming.jobs import STREAMS
from starmart.warehouse.star_view import PARTITION_PERIOD_DIVISORS, StarSettings

ArgumentAdder = Callable[[argparse.ArgumentParser], None]


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "starmart", description="Build and query a retail warehouse."
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)

    def command(run: Callable, *options: ArgumentAdder) -> None:
        summary = run.__doc__.splitlines()[0]
        subparser = subparsers.add_parser(
            run.__name__, help=summary, description=summary
        )
        subparser.set_defaults(run=run)
        for add_to in options:
            add_to(subparser)

    command(commands.load, _source, _target, _as_of, _namespace, _load)
    command(commands.update, _source, _target, _as_of, _namespace)
    command(commands.refresh, _source, _target, _as_of)
    command(commands.backfill, _source, _target, _days)
    command(commands.infer, _target)
    command(commands.calendar, _source, _target, _as_of)
    command(commands.consolidate, _source, _target)
    command(commands.report, _warehouse, _target, _as_of, _report, _live)
    command(commands.export, _source, _target, _quarter)
    command(commands.audit, _source)
    command(commands.drift, _warehouse, _source, _output)
    command(commands.ingest, _source, _target)
    command(commands.stage, _source, _target)
    command(commands.rebuild, _source, _target, _required_namespace)
    command(commands.delete, _source, _target, _conditions)
    command(commands.renumber, _source, _target, _conditions)
    command(commands.offboard, _source, _target)
    command(commands.stream, _source, _target, _stream)
    command(commands.compact, _target, _namespace)
    command(commands.drop, _target, _namespace, _tables)
    command(commands.sql, _statement, _output)
    command(commands.query, _query, _output)
    return parser


def _source(parser: argparse.ArgumentParser, required: bool = True) -> None:
    parser.add_argument(
        "--source", required=required, help="a folder, jdbc:URL or namespace:NAME"
    )
    parser.add_argument("--source-format", choices=FORMATS, default="parquet")
    parser.add_argument(
        "--jdbc-config",
        metavar="FILE",
        help='JSON with "options" such as user and password, "tables" and "connections"',
    )


def _target(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--target", required=True, help="the folder of the store to write"
    )


def _warehouse(parser: argparse.ArgumentParser, required: bool = True) -> None:
    parser.add_argument(
        "--warehouse", required=required, help="the folder of a loaded warehouse"
    )


def _namespace(parser: argparse.ArgumentParser, required: bool = False) -> None:
    parser.add_argument(
        "--namespace", required=required, help="name the tables in this namespace"
    )


def _required_namespace(parser: argparse.ArgumentParser) -> None:
    _namespace(parser, required=True)


def _day(parser: argparse.ArgumentParser, flag: str, **options) -> None:
    parser.add_argument(flag, type=date.fromisoformat, metavar="YYYY-MM-DD", **options)


def _as_of(parser: argparse.ArgumentParser) -> None:
    _day(
        parser,
        "--as-of",
        default=date.today(),
        help="the day to age orders on; default today",
    )


def _days(parser: argparse.ArgumentParser) -> None:
    _day(parser, "--first-day", required=True)
    _day(parser, "--last-day", required=True)


def _load(parser: argparse.ArgumentParser) -> None:
    _day(
        parser,
        "--stock-date",
        help="the day of the stock snapshot; default the as-of date",
    )
    parser.add_argument(
        "--discount",
        choices=[reading.value for reading in Discount],
        default=Discount.PER_UNIT.value,
        help="how to read the discount column; later updates follow suit",
    )
    _day(parser, "--calendar-start", default=CALENDAR_START)
    parser.add_argument("--calendar-days", type=int, default=CALENDAR_DAYS)
    parser.add_argument(
        "--extend-calendar",
        action="store_true",
        help="let the calendar cover the load's own dates",
    )
    parser.add_argument(
        "--unknown-customer",
        action="store_true",
        help="add a member for orders without a customer",
    )
    parser.add_argument(
        "--folder-period",
        choices=PARTITION_PERIOD_DIVISORS,
        default=StarSettings.folder_period,
        help="the span of dates in one folder of the transaction facts",
    )
    parser.add_argument(
        "--afresh", action="store_true", help="give up a load that was stopped"
    )
    scope = parser.add_mutually_exclusive_group()
    scope.add_argument(
        "--only", choices=["dimensions", "facts"], help="load a part, unaudited"
    )
    scope.add_argument(
        "--strict", action="store_true", help="publish only if the audit is clean"
    )


def _report(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--name",
        action="append",
        choices=REPORTS,
        metavar="REPORT",
        help=f"may be repeated; default the eight standard reports. One of {', '.join(REPORTS)}",
    )
    parser.add_argument("--manager", default=TeamPeriod.manager, help="a first name")
    _quarter(parser, default=(TeamPeriod.year, TeamPeriod.quarter))


def _live(parser: argparse.ArgumentParser) -> None:
    _source(parser, required=False)
    _day(
        parser,
        "--since",
        help="read orders placed or shipped since this day from the source",
    )
    parser.add_argument(
        "--change-log",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="also read the orders that the source's order_changes name since that day",
    )


def _tables(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("tables", nargs="+", metavar="TABLE")


def _quarter(
    parser: argparse.ArgumentParser, default: tuple[int, int] | None = None
) -> None:
    def quarter(text: str) -> tuple[int, int]:
        if not (match := re.fullmatch(r"(\d{4})Q([1-4])", text)):
            raise ValueError(text)
        return int(match[1]), int(match[2])

    parser.add_argument(
        "--quarter", type=quarter, default=default, help="such as 2017Q1"
    )


def _conditions(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--where",
        nargs=2,
        action="append",
        required=True,
        metavar=("TABLE", "CONDITION"),
        help="rows of a table, selected by an SQL condition; may be repeated",
    )


def _stream(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("name", choices=STREAMS)
    parser.add_argument(
        "--interval", help='such as "1 minute"; without it, catch up and stop'
    )


def _statement(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("statement")
    parser.add_argument(
        "--database",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "FILE"),
        help='read NAME.schema.table live; FILE is like --jdbc-config, with a "url"',
    )
    _warehouse(parser, required=False)
    _source(parser, required=False)


def _query(parser: argparse.ArgumentParser) -> None:
    queries = named_queries()
    parser.formatter_class = argparse.RawDescriptionHelpFormatter
    parser.epilog = "queries:\n" + "\n".join(
        f"  {name:36}{query.__doc__.splitlines()[0]}" for name, query in queries.items()
    )
    parser.add_argument("name", choices=queries, metavar="QUERY")
    parser.add_argument("--source", required=True, help="a folder of Parquet tables")


def _output(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--output", help="write the whole result to this new folder")
    parser.add_argument("--output-format", choices=FORMATS, default="parquet")
