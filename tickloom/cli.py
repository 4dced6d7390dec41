"""Command-line interface: ``python -m tickloom COMMAND``."""

import argparse
import logging
import os
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from tickloom.catalog import JOBS, STREAMS
from tickloom.market import ASSET, RATE
from tickloom.plans.upkeep.converted import import_external_pairs
from tickloom.session import build_session
from tickloom.settings import CollectorSettings, MissingSettingsError, Settings
from tickloom.sources.compaction import compact
from tickloom.sources.lake import Lake
from tickloom.sources.tables import responses_path
from tickloom.streaming.collecting import publish_new_responses
from tickloom.streaming.processor import (
    daily_cycle,
    process,
    process_with_backfill,
    show_previews,
    refresh_summaries,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tickloom").setLevel(
        os.environ.get("TICKLOOM_LOG_LEVEL", Settings.log_level).upper()
    )
    try:
        options.command(options)
    except MissingSettingsError as error:
        print(error, file=sys.stderr)
        return 2
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tickloom", description="Price tick analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None], summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary)
        subparser.set_defaults(command=handler)
        return subparser

    publish_parser = add_command(
        "publish", _publish, "publish newly landed vendor answers to the two topics"
    )
    publish_parser.add_argument(
        "data_dir",
        nargs="?",
        help="data folder to take the answers from, instead of the settings",
    )
    publish_parser.add_argument(
        "--quote",
        action="append",
        help="publish assets in this quote only; may be repeated",
    )
    publish_parser.add_argument(
        "--pair",
        action="append",
        nargs=2,
        metavar=("BASE", "QUOTE"),
        help="likewise for rates",
    )

    add_command(
        "process", _process, "convert new records, and update candles and totals"
    )
    add_command(
        "backfill", _backfill, "process, then add the pairs that the stream has lost"
    )
    add_command(
        "cycle",
        _cycle,
        "convert, add lost pairs and compact: a day's upkeep of the converted table",
    )

    adopt_parser = add_command(
        "adopt", _adopt, "take over pairs that another job joined earlier"
    )
    adopt_parser.add_argument(
        "path", help="Parquet table with the prefixed fields of both feeds"
    )

    compact_parser = add_command(
        "compact", _compact, "merge the converted table's small files"
    )
    compact_parser.add_argument(
        "--day",
        action="append",
        type=date.fromisoformat,
        help="this day only; may be repeated",
    )

    stream_parser = add_command(
        "stream", _stream, "run one of the other streams over the topics' new records"
    )
    stream_parser.add_argument("name", choices=STREAMS)

    add_command("list", _list_jobs, "list the jobs")
    run_parser = add_command("run", _run_job, "run one job over a data folder")
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument("data_dir", help="folder with the input tables")
    run_parser.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing it",
    )
    return parser


def _load_session_and_settings(
    kind: type[Settings] = Settings, **overrides: str
) -> tuple[SparkSession, Settings]:
    settings = kind.from_environment({**os.environ, **overrides})
    return build_session(settings.spark_settings()), settings


def _publish(options: argparse.Namespace) -> None:
    feeds = (
        {"TICKLOOM_LISTING_SOURCE": ASSET, "TICKLOOM_MARKET_SOURCE": RATE}
        if options.data_dir
        else {}
    )
    sources = {
        name: responses_path(options.data_dir, feed) for name, feed in feeds.items()
    }
    publish_new_responses(
        *_load_session_and_settings(CollectorSettings, **sources),
        options.quote,
        options.pair,
    )


def _process(_: argparse.Namespace) -> None:
    show_previews(process(*_load_session_and_settings()))


def _backfill(_: argparse.Namespace) -> None:
    process_with_backfill(*_load_session_and_settings()).groupBy("cause").count().show()


def _cycle(_: argparse.Namespace) -> None:
    daily_cycle(*_load_session_and_settings())


def _adopt(options: argparse.Namespace) -> None:
    spark, settings = _load_session_and_settings()
    lake = Lake(spark, settings.destination)
    import_external_pairs(lake, options.path, settings.field_prefixes)
    refresh_summaries(lake)


def _compact(options: argparse.Namespace) -> None:
    spark, settings = _load_session_and_settings()
    report = compact(Lake(spark, settings.destination).converted, days=options.day)
    report.groupBy().sum("rows", "files_before", "files_after").show()


def _stream(options: argparse.Namespace) -> None:
    spark, settings = _load_session_and_settings()
    run_stream, feeds = STREAMS[options.name]
    run_stream(
        *(settings.topic(spark, feed) for feed in feeds),
        folder=settings.side_folder(options.name),
    )


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name:28}{job.__doc__.splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    result_df = JOBS[options.job](build_session(), options.data_dir)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=False)
