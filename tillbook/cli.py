"""The command line. Each command is one job, for a scheduler or a person to run."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException

from tillbook import commands
from tillbook.branches import BRANCHES
from tillbook.functions.dates import as_date
from tillbook.operators.currency import MissingRate
from tillbook.operators.dedupe import Repeats
from tillbook.operators.mend import COLUMN_REPAIRS
from tillbook.plans.compact import TARGET_BYTES
from tillbook.plans.ingest import MalformedDelivery, NotDelivered
from tillbook.plans.transform import NotStaged
from tillbook.queries.catalog import QUERIES
from tillbook.session import get_or_create_session
from tillbook.sources.feed_files import WrongLayout
from tillbook.sources.tables import MixedWriters

log = logging.getLogger(__name__)

Parser = argparse.ArgumentParser

# Failures whose message says it all, such as a path that does not exist.
_EXPECTED_FAILURES = (
    commands.CommandFailed,
    MalformedDelivery,
    MissingRate,
    MixedWriters,
    NotDelivered,
    NotStaged,
    WrongLayout,
    AnalysisException,
)


def _lake(parser: Parser) -> None:
    parser.add_argument("--lake", required=True, help="root folder of the layers")


def _rates(parser: Parser) -> None:
    parser.add_argument("--rates", required=True, help="exchange-rate CSV file")


def _contract(parser: Parser) -> None:
    parser.add_argument(
        "--reject-non-finite",
        action="store_true",
        help="treat NaN and infinity as no number",
    )
    parser.add_argument(
        "--mend",
        nargs="+",
        choices=COLUMN_REPAIRS,
        default=[],
        help="repair miswritten values first",
    )
    parser.set_defaults(repeats=Repeats.DROP)


def _repeats(parser: Parser) -> None:
    parser.add_argument(
        "--repeats",
        type=Repeats,
        choices=list(Repeats),
        help="of an id within one date",
    )


def _deliveries(parser: Parser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--inbox", help="folder with ventas_FEED/proc_date=DATE folders"
    )
    source.add_argument("--drop-folder", help="folder with one undated file per feed")
    source.add_argument(
        "--archive", help="folder with one table of delivered lines per feed"
    )


def _date(parser: Parser, required: bool = True) -> None:
    parser.add_argument(
        "--proc-date", "--proc_date", type=as_date, required=required, help="yyyy-MM-dd"
    )


def _optional_date(parser: Parser) -> None:
    _date(parser, required=False)


def _span(parser: Parser) -> None:
    parser.add_argument("--first", type=as_date, default=date.min)
    parser.add_argument("--last", type=as_date, default=date.max)


def _output(parser: Parser) -> None:
    parser.add_argument("--output", help="write the result to this new Parquet folder")
    parser.add_argument(
        "--show", type=int, default=40, help="rows to print without --output"
    )


def _share(text: str) -> float:
    if not 0 <= float(text) <= 1:
        raise argparse.ArgumentTypeError("must lie between 0 and 1")
    return float(text)


def build_parser() -> Parser:
    """The parser of all commands. The help of each is the docstring of its function."""
    parser = Parser(
        prog="tillbook", description="Consolidate regional sales feeds on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable, *option_groups: Callable[[Parser], None]) -> Parser:
        sub = subparsers.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(run=run)
        for add_options in option_groups:
            add_options(sub)
        return sub

    sub = command(
        commands.refresh, _deliveries, _lake, _rates, _date, _contract, _repeats
    )
    sub.add_argument("--run-id", help="give the id of a stopped run to resume it")
    sub.add_argument("--retries", type=int, default=3, help="further attempts per step")
    sub.add_argument(
        "--retry-pause", type=float, default=300, help="seconds between attempts"
    )

    sub = command(commands.ingest, _deliveries, _lake, _date)
    sub.add_argument(
        "--mode",
        choices=["strict", "quarantine", "salvage", "changes"],
        default="strict",
        help="salvage quarantines only the malformed lines that it cannot repair",
    )

    sub = command(
        commands.transform, _lake, _rates, _optional_date, _contract, _repeats
    )
    sub.add_argument(
        "--keep-duplicates",
        action="store_true",
        help="publish repeats too; reads rates by header name, and the date defaults to today",
    )

    sub = command(commands.backfill, _lake, _span, _contract, _repeats)
    rates = sub.add_mutually_exclusive_group(required=True)
    rates.add_argument("--rates", help="exchange-rate CSV file, for all dates")
    rates.add_argument(
        "--rate-versions", help="Parquet table of dated copies of that file"
    )

    sub = command(commands.rerun, _lake, _rates, _date, _contract, _repeats)
    sub.add_argument(
        "--corrected", required=True, help="Parquet table with staging's columns"
    )

    sub = command(commands.withdraw, _lake, _rates, _date, _contract, _repeats)
    sub.add_argument("--currency", required=True, help="of the feed, such as PEN")

    sub = command(commands.compact, _lake, _span, _output)
    sub.add_argument(
        "--target-mb", type=int, default=TARGET_BYTES // 2**20, help="size of a file"
    )

    command(commands.repair, _lake, _rates, _span, _contract, _repeats, _output)
    command(commands.trace, _deliveries, _lake, _rates, _optional_date, _contract)
    command(commands.replay, _lake, _rates, _optional_date, _contract).set_defaults(
        mend=["cities"]
    )
    command(commands.consolidate, _lake, _optional_date)
    command(commands.gate, _deliveries, _optional_date, _output)
    command(
        commands.reconcile, _lake, _rates, _optional_date, _contract, _repeats, _output
    )
    command(commands.export, _lake, _optional_date).add_argument("--to", required=True)

    sub = command(commands.restore)
    sub.add_argument(
        "--archive", required=True, help="folder with one table of lines per feed"
    )
    sub.add_argument("--to", required=True, help="inbox folder to write")

    sub = command(commands.generate, _date)
    sub.add_argument("--to", required=True, help="inbox folder to write")
    sub.add_argument("--seed", type=int, default=0)
    for branch in BRANCHES:
        flag = branch.feed.replace("_", "-")
        sub.add_argument(f"--{flag}-sales", type=int, default=1000)
        sub.add_argument(
            f"--{flag}-faults", type=_share, default=0.1, help="share, from 0 to 1"
        )

    sub = command(commands.explore)
    sub.add_argument("path")
    sub.add_argument("--format", choices=["csv", "json", "parquet"])
    sub.add_argument("--date-column", action="append", default=[])

    sub = command(commands.stream, _lake, _contract)
    sub.add_argument("name", choices=commands.STREAMS)
    sub.add_argument("--archive", help="needed by the ingest stream")
    sub.add_argument("--rates", help="needed by the transform and revenue streams")
    sub.add_argument(
        "--every", help="keep polling, e.g. '10 minutes'; else end when caught up"
    )

    names = command(commands.query).add_subparsers(
        dest="name", required=True, metavar="NAME"
    )
    for name, query in sorted(QUERIES.items()):
        sub = names.add_parser(name, help=query.__doc__, description=query.__doc__)
        sub.add_argument(
            "--data", required=True, help="folder of Parquet tables, or a lake"
        )
        _output(sub)
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillbook").setLevel(logging.INFO)
    try:
        options.run(commands.Call(get_or_create_session(), options))
    except _EXPECTED_FAILURES as failure:
        log.error("%s", failure)
        return 1
    return 0
