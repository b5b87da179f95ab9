"""The command line: one subcommand per job, for a scheduler or a shell."""

from __future__ import annotations

import argparse
import dataclasses
import logging
import os
import pkgutil
import signal
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from functools import partial
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from tapewire.config import Settings
from tapewire.functions.times import timestamp_literal
from tapewire.models.text import TextClassifier
from tapewire.operators import news_feed, trade_feed
from tapewire.plans import (
    curation,
    ingestion,
    maintenance,
    monitoring,
    recovery,
    sentiment,
)
from tapewire.plans.database_sync import sync_database
from tapewire.plans.ranges import read_ranges
from tapewire.queries.catalog import parse_options, parse_value, discover_queries
from tapewire.runtime import checkpoint_to_shared_dir
from tapewire.schemas import NEWS_LABELS, TRADE_REQUESTS
from tapewire.session import build_session
from tapewire.sources import feeds
from tapewire.sources.database import Database
from tapewire.sources.dataset import Dataset
from tapewire.sources.object_archive import read_archived_articles, read_archived_trades
from tapewire.sources.warehouse import Warehouse
from tapewire.streaming import lifecycle, live
from tapewire.streaming.ingestion import ingest_news, ingest_trades


@dataclasses.dataclass(frozen=True)
class Invocation:
    """What every command works with."""

    spark: SparkSession
    options: argparse.Namespace
    settings: Settings

    @property
    def warehouse(self) -> Warehouse:
        if not self.options.history:
            return Warehouse(self.spark, self.options.warehouse)
        history = Dataset(self.spark, self.options.history)
        return Warehouse(
            self.spark, self.options.warehouse, trades=history.trades, news=history.news
        )

    @property
    def watchlist(self) -> DataFrame:
        return feeds.create_watchlist(self.spark, self.settings.symbols)

    @property
    def archives(self) -> tuple[DataFrame, DataFrame]:
        """The archived trades and news that the options name, or else this warehouse's own."""
        if root := self.options.from_objects:
            return read_archived_trades(self.spark, root), read_archived_articles(
                self.spark, root
            )
        if self.options.from_export:
            export = Dataset(self.spark, self.options.from_export)
            return export.archived_trades, export.archived_news
        source = Warehouse(
            self.spark, self.options.from_warehouse or self.options.warehouse
        )
        return source.trade_archive.read(), source.news_archive.read()

    def deliver(self, result: DataFrame) -> DataFrame | None:
        """Write a result where the options say, or else hand it on to be shown."""
        return (
            result.write.parquet(self.options.output) if self.options.output else result
        )

    def stream(self, writer: DataStreamWriter) -> None:
        """Catch up once, or keep running until the process is interrupted or terminated."""
        if self.options.once:
            lifecycle.drain(writer)
            return
        stop = Event()
        for signal_number in (signal.SIGINT, signal.SIGTERM):
            signal.signal(signal_number, lambda *_: stop.set())
        lifecycle.run_until_stopped(writer, self.settings.flush_seconds, stop)


def _ingest_trades(run: Invocation) -> None:
    """Stream landed trade frames into the raw table and the archive."""
    frames = feeds.read_frame_stream(
        run.spark, run.options.frames, run.options.format, run.options.max_bytes
    )
    run.stream(ingest_trades(frames, run.warehouse, run.watchlist, run.settings))


def _follow(run: Invocation) -> None:
    """Keep a live table current from the raw tables."""
    run.stream(
        live.follow(
            run.warehouse,
            run.options.table,
            run.settings,
            heartbeat=run.options.heartbeat,
        )
    )


def _ingest_news(run: Invocation) -> None:
    """Store the news responses that have landed since the last run, or those of one poll."""
    landing = run.spark, run.options.responses, run.options.format
    if run.options.poll:
        responses = feeds.read_landed_responses(*landing).where(
            col("polled_at") == timestamp_literal(run.options.poll)
        )
        ingestion.ingest_news_responses(run.warehouse, responses)
    else:
        lifecycle.drain(
            ingest_news(feeds.read_response_stream(*landing), run.warehouse)
        )


def _poll_news(run: Invocation) -> None:
    """Ask the news vendor about every tracked symbol, and store the answers."""
    fetch = pkgutil.resolve_name(run.options.fetch)
    days = run.settings.poll_lookback_days
    responses = feeds.poll_news(
        run.watchlist, fetch, run.options.as_of, lookback_days=days
    )
    ingestion.ingest_news_responses(run.warehouse, checkpoint_to_shared_dir(responses))


def _curate(run: Invocation) -> DataFrame | None:
    """Refresh the curated tables and report on data quality."""
    arguments = (run.warehouse, run.options.as_of, run.settings)
    backfill = run.options.backfill
    match run.options.only:
        case "trade_summaries":
            return curation.refresh_bars(*arguments, backfill=backfill)
        case "news_trade_windows":
            return curation.append_news_windows(*arguments)
        case "company_events":
            return curation.refresh_company_events(*arguments, backfill=backfill)
    return curation.curate(*arguments, backfill=backfill)


def _health(run: Invocation) -> DataFrame:
    """Warn if no trades have been stored lately."""
    return monitoring.check_trade_feed(run.warehouse, [run.options.as_of], run.settings)


def _repair_windows(run: Invocation) -> DataFrame:
    """Rebuild news windows that were stored before all of their trades were."""
    return curation.repair_news_windows(
        run.warehouse,
        run.options.as_of,
        run.settings,
        published_from=run.options.published_from,
    )


def _absorb_late(run: Invocation) -> None:
    """Rebuild the bars and company days of any age that have got new rows."""
    curation.reprocess_late_arrivals(
        run.warehouse, run.options.since, run.options.as_of, run.settings
    )


def _restore(run: Invocation) -> None:
    """Add what the archives hold and the raw tables lack."""
    trades, news = run.archives
    recovery.restore_trades(run.warehouse, trades)
    recovery.restore_news(run.warehouse, news, run.watchlist)


def _replay(run: Invocation) -> DataFrame:
    """Build a new warehouse from archives alone."""
    return recovery.replay_archives(
        run.warehouse,
        *run.archives,
        run.watchlist,
        run.settings,
        dates=run.options.dates,
    )


def _compact(run: Invocation) -> None:
    """Copy the trade archive into large files by trade date."""
    recovery.compact_trade_archive(run.warehouse, run.archives[0], run.options.dates)


def _compact_raw(run: Invocation) -> None:
    """Merge the small files of the raw trade table's ended dates, in place."""
    maintenance.compact_raw_trades(
        run.warehouse, run.options.as_of, run.options.file_bytes
    )


def _recover_quarantine(run: Invocation) -> DataFrame:
    """Put quarantined trades through ingestion again, under today's watchlist."""
    respell = trade_feed.tidied if run.options.tidy_symbols else trade_feed.as_spelled
    outcomes = maintenance.recover_quarantine(
        run.warehouse, run.watchlist, respell, run.settings
    )
    return outcomes.groupBy("outcome").count()


def _backfill_archives(run: Invocation) -> None:
    """Add what the raw tables hold and the archives lack."""
    maintenance.backfill_archives(run.warehouse)


def _audit_archive(run: Invocation) -> DataFrame:
    """Count the archived articles by whether they would restore the stored ones."""
    verdicts = news_feed.audit_archive_entries(
        run.archives[1], run.warehouse.raw_news.read()
    )
    return verdicts.groupBy("verdict").count()


def _read_ranges(run: Invocation) -> DataFrame | None:
    """Fetch the stored trades of many symbols and time ranges."""
    requests = run.spark.read.load(
        run.options.requests, run.options.format, TRADE_REQUESTS
    )
    return run.deliver(read_ranges(run.warehouse, requests))


def _build(run: Invocation) -> DataFrame:
    """Take both landed feeds through ingestion and curation."""
    frames = feeds.read_landed_frames(run.spark, run.options.frames, run.options.format)
    responses = feeds.read_landed_responses(
        run.spark, run.options.responses, run.options.format
    )
    return recovery.build_from_feeds(
        run.warehouse, frames, responses, run.watchlist, run.settings
    )


def _sync(run: Invocation) -> DataFrame:
    """Curate a relational database's raw tables, signing in as DB_USER with DB_PASSWORD."""
    variables = {"user": "DB_USER", "password": "DB_PASSWORD"}
    account = {
        name: os.environ[variable]
        for name, variable in variables.items()
        if variable in os.environ
    }
    database = Database(
        run.spark, run.options.url, account, json_type=run.options.json_type
    )
    return sync_database(
        database,
        run.options.warehouse,
        run.options.as_of,
        run.settings,
        backfill=run.options.backfill,
    )


def _sentiment(run: Invocation) -> None:
    """Score new articles with a saved sentiment model, training it first if labels are given."""
    if run.options.labels:
        labels = run.spark.read.schema(NEWS_LABELS).parquet(run.options.labels)
        sentiment.train_sentiment(
            run.warehouse, labels, run.options.as_of, run.options.model
        )
    sentiment.score_new_articles(run.warehouse, TextClassifier.load(run.options.model))


def _sql(run: Invocation) -> DataFrame:
    """Run a SQL statement over the raw and curated tables."""
    return run.warehouse.sql(run.options.statement)


def _query(run: Invocation) -> DataFrame | None:
    """Run a ready-made query over a folder of exported tables."""
    query = discover_queries()[run.options.name]
    options = parse_options(query, run.options.set)
    if overrides := _get_setting_overrides(run.options):
        if "settings" not in (query.__kwdefaults__ or {}):
            raise ValueError(f"{query.__name__} takes no settings")
        options["settings"] = dataclasses.replace(
            query.__kwdefaults__["settings"], **overrides
        )
    return run.deliver(query(run.spark, run.options.data, **options))


_moment = partial(parse_value, datetime)
_hours = partial(parse_value, timedelta)


def _get_setting_overrides(options: argparse.Namespace) -> dict[str, object]:
    given = {
        field.name: getattr(options, field.name, None)
        for field in dataclasses.fields(Settings)
    }
    return {name: value for name, value in given.items() if value is not None}


def _build_settings_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    settings = parser.add_argument_group("settings, which override the environment")
    settings.add_argument("--symbols", type=lambda text: tuple(text.split(",")))
    for name in (
        "flush-seconds",
        "bar-minutes",
        "pre-minutes",
        "post-minutes",
        "stale-minutes",
    ):
        settings.add_argument(f"--{name}", type=int, metavar="N")
    for name in ("bar-lookback", "daily-lookback"):
        settings.add_argument(f"--{name}", type=_hours, metavar="HOURS")
    for name in ("align-cutoff", "require-complete"):
        settings.add_argument(f"--{name}", action=argparse.BooleanOptionalAction)
    return parser


def _build_job_parser() -> argparse.ArgumentParser:
    job = argparse.ArgumentParser(add_help=False, parents=[_build_settings_parser()])
    job.add_argument("warehouse", help="root folder of the tables")
    job.add_argument(
        "--history", help="export whose raw tables count as stored already"
    )
    job.add_argument(
        "--as-of",
        type=_moment,
        default=datetime.now(UTC),
        help="run time, by default now",
    )
    return job


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("tapewire", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    shared = _build_job_parser()
    options = {
        "--frames": {"required": True, "help": "folder in which trade frames land"},
        "--responses": {
            "required": True,
            "help": "folder in which news responses land",
        },
        "--format": {
            "default": "parquet",
            "choices": ["parquet", "json"],
            "help": "of the landed files",
        },
        "--max-bytes": {"type": int, "help": "most input per batch"},
        "--once": {"action": "store_true", "help": "stop after catching up"},
        "--table": {"required": True, "choices": list(live.TABLE_SPECS)},
        "--heartbeat": {
            "action": "store_true",
            "help": "check feed_health by the wall clock as well",
        },
        "--poll": {"type": _moment, "help": "store only the poll of this time"},
        "--since": {
            "type": _moment,
            "required": True,
            "help": "consider rows stored after this time",
        },
        "--published-from": {"type": _moment, "help": "leave older articles alone"},
        "--fetch": {
            "required": True,
            "help": "module:function taking a symbol and two dates",
        },
        "--backfill": {
            "action": "store_true",
            "help": "cover all history instead of the lookbacks",
        },
        "--only": {
            "choices": ["trade_summaries", "news_trade_windows", "company_events"]
        },
        "--from-export": {"help": "take the archives from this export"},
        "--from-objects": {
            "help": "take the archives from one file per flush and per article"
        },
        "--from-warehouse": {"help": "take the archives from this warehouse"},
        "--dates": {"type": date.fromisoformat, "nargs": "+", "help": "by default all"},
        "--url": {"required": True, "help": "JDBC address of the database"},
        "--json-type": {"help": "type of the database's JSON columns, such as JSONB"},
        "--model": {"required": True, "help": "folder of the model"},
        "--labels": {"help": "Parquet table of readers' labels"},
        "--file-bytes": {
            "type": int,
            "default": maintenance.FILE_BYTES,
            "help": "size of a merged file",
        },
        "--tidy-symbols": {
            "action": "store_true",
            "help": "trim symbols and raise them to upper case",
        },
        "--requests": {
            "required": True,
            "help": "table of symbol, from_time and through_time",
        },
        "--output": {
            "help": "new folder for the result; without it the first rows are shown"
        },
        "statement": {"help": "Spark SQL"},
    }

    def job(handler: Callable, *flags: str) -> None:
        name = handler.__name__.strip("_").replace("_", "-")
        purpose = handler.__doc__
        command = commands.add_parser(
            name, parents=[shared], help=purpose, description=purpose
        )
        command.set_defaults(handler=handler)
        for flag in flags:
            command.add_argument(flag, **options[flag])

    archives = ("--from-export", "--from-objects", "--from-warehouse")
    job(_ingest_trades, "--frames", "--format", "--max-bytes", "--once")
    job(_follow, "--table", "--once", "--heartbeat")
    job(_ingest_news, "--responses", "--format", "--poll")
    job(_poll_news, "--fetch")
    job(_curate, "--backfill", "--only")
    job(_health)
    job(_repair_windows, "--published-from")
    job(_absorb_late, "--since")
    job(_restore, *archives)
    job(_replay, *archives, "--dates")
    job(_compact, *archives, "--dates")
    job(_compact_raw, "--file-bytes")
    job(_recover_quarantine, "--tidy-symbols")
    job(_backfill_archives)
    job(_audit_archive, *archives)
    job(_read_ranges, "--requests", "--format", "--output")
    job(_build, "--frames", "--responses", "--format")
    job(_sync, "--url", "--json-type", "--backfill")
    job(_sentiment, "--model", "--labels")
    job(_sql, "statement")

    query = commands.add_parser(
        "query",
        parents=[_build_settings_parser()],
        help=_query.__doc__,
        description=_query.__doc__,
    )
    query.set_defaults(handler=_query)
    query.add_argument(
        "name", choices=sorted(discover_queries()), metavar="name", help="%(choices)s"
    )
    query.add_argument("data", help="folder of exported tables")
    query.add_argument("--output", **options["--output"])
    query.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a time, width or threshold",
    )
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run one command, in the given session or in a new one."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tapewire").setLevel(logging.INFO)
    settings = dataclasses.replace(
        Settings.from_environment(os.environ), **_get_setting_overrides(options)
    )
    result = options.handler(Invocation(spark or build_session(), options, settings))
    if result is not None:
        result.show(truncate=False)
