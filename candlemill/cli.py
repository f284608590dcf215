"""Command-line interface with one subcommand per job. Run ``python -m candlemill --help`` for the list."""

import inspect
import logging
import math
import sys
from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.functions.clock import MINUTE
from candlemill.jobs import maintenance, serving
from candlemill.jobs.alerting import StoredDetector, alert_on_latest_bars
from candlemill.plans.catalog import discover_queries
from candlemill.session import build_session
from candlemill.sources.feed import stream_frames, create_symbols_df
from candlemill.sources.lakehouse import Lakehouse
from candlemill.sources.tables import BarTable
from candlemill.sources.topics import Topic, open_topic
from candlemill.streaming import bars, followers, medallion
from candlemill.streaming.control import Streams
from candlemill.streaming.sinks import IMMEDIATE_TRIGGER

Command = Callable[[SparkSession, Namespace], DataFrame | Streams | None]

WINDOW_STREAMS: dict[str, bars.WindowStream] = {
    "running_bars": bars.start_running_bars,
    "upserted_bars": bars.start_bar_upserts,
    "deduplicated_bars": bars.start_deduplicated_bars,
    "ticker": bars.start_sliding_ticker,
    "silence_alerts": bars.start_silence_alerts,
}


def seconds(text: str) -> timedelta:
    """Parse a duration given in seconds."""
    return timedelta(seconds=float(text))


def instant(text: str) -> datetime:
    """Parse an ISO 8601 date or timestamp, defaulting to UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


CLI_OPTIONS = {
    "--lake": {"required": True, "help": "root folder of the tables and checkpoints"},
    "--table": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("NAME", "PATH"),
        "help": "keep a table, such as silver or gold, outside the root folder",
    },
    "--topic": {
        "required": True,
        "help": "the Bronze topic: kafka://host:port/name, or a folder",
    },
    "--records-per-file": {
        "type": int,
        "default": medallion.BACKFILL_RECORDS,
        "help": "the most records to publish in one file of a folder topic",
    },
    "--frames": {"required": True, "help": "folder that the feed's frames arrive in"},
    "--frame-format": {
        "choices": ["parquet", "text"],
        "default": "parquet",
        "help": "text is one per line",
    },
    "--subscribe": {
        "nargs": "+",
        "required": True,
        "metavar": "SYMBOL",
        "help": "the symbols to keep",
    },
    "--symbols": {
        "nargs": "+",
        "metavar": "SYMBOL",
        "help": "answer for these instead of all",
    },
    "--start": {
        "choices": ["latest", "earliest"],
        "default": "latest",
        "help": "where a first run begins",
    },
    "--max-records": {
        "type": int,
        "default": medallion.BACKFILL_RECORDS,
        "help": "records per batch",
    },
    "--trigger": {
        "type": seconds,
        "default": bars.GOLD_TRIGGER,
        "help": "seconds between batches",
    },
    "--silver-trigger": {
        "type": seconds,
        "default": medallion.SILVER_TRIGGER,
        "help": "the same for Silver",
    },
    "--max-lead": {
        "type": seconds,
        "help": "ignore trades dated more seconds than this into the future",
    },
    "--once": {
        "action": "store_true",
        "help": "process what has arrived without pausing, then stop",
    },
    "--grace": {
        "type": float,
        "default": math.inf,
        "help": "seconds that a stop waits for a running batch",
    },
    "--no-alerts": {
        "action": "store_true",
        "help": "only answer, without recording alerts",
    },
    "--before": {
        "type": instant,
        "required": True,
        "help": "move the trades ingested before this moment",
    },
    "--width": {"type": seconds, "default": MINUTE, "help": "seconds per bar"},
    "--version": {"type": int, "required": True, "help": "a version of the table"},
    "--as-of": {
        "type": int,
        "metavar": "VERSION",
        "help": "read this version instead of the newest",
    },
    "--all": {"action": "store_true", "help": "list every version"},
    "--split-at": {
        "type": instant,
        "help": "for a query that divides the archive in time: at this moment",
    },
    "--format": {"default": "parquet", "help": "any format that the session can read"},
    "--output": {
        "help": "write all rows to this new Parquet folder instead of printing some"
    },
    "--show": {"type": int, "default": 100, "help": "rows to print"},
    "kind": {
        "choices": list(WINDOW_STREAMS),
        "help": "what to compute, and the name of its table",
    },
    "layer": {"choices": ["silver", "gold"], "help": "the table to append to"},
    "table_name": {
        "metavar": "TABLE",
        "help": "a table's name, such as silver, gold or alerts",
    },
    "source": {"help": "path of the rows to load"},
    "name": {
        "choices": sorted(discover_queries()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "data_dir": {"help": "folder of the archive"},
}

LAKE_OPTIONS = ("--lake", "--table")
TOPIC_OPTIONS = ("--topic", "--records-per-file")
FEED_OPTIONS = ("--frames", "--frame-format", "--subscribe")
TRIGGER_OPTIONS = ("--trigger", "--once", "--grace")
OUTPUT_OPTIONS = ("--output", "--show")

_commands: list[tuple[Command, Sequence[str], dict[str, object]]] = []


def register_command(*options: str, **defaults: object) -> Callable[[Command], Command]:
    """Register a function as a subcommand of the same name, with the given ``CLI_OPTIONS`` and default overrides."""

    def register(command: Command) -> Command:
        _commands.append((command, options, defaults))
        return command

    return register


@register_command(
    *FEED_OPTIONS,
    *TOPIC_OPTIONS,
    *LAKE_OPTIONS,
    *TRIGGER_OPTIONS,
    trigger=IMMEDIATE_TRIGGER,
)
def ingest(spark: SparkSession, args: Namespace) -> Streams:
    """Publish the subscribed symbols' trades from feed frames to the Bronze topic."""
    lake, (frames, symbols) = _open_lakehouse(spark, args), _open_feed(spark, args)
    topic = _open_topic_from_args(spark, args)
    checkpoint = lake.checkpoint("ingest")
    query = medallion.start_ingest(
        frames, topic, symbols, lake.rejected_frames, checkpoint, args.trigger
    )
    return Streams(query)


@register_command(
    *TOPIC_OPTIONS,
    *LAKE_OPTIONS,
    "--start",
    *TRIGGER_OPTIONS,
    "--silver-trigger",
    "--max-lead",
)
def stream(spark: SparkSession, args: Namespace) -> Streams:
    """Run the main pipeline: Bronze to Silver, and Silver to finalised minute bars in Gold."""
    return medallion.start_medallion(
        _open_topic_from_args(spark, args),
        _open_lakehouse(spark, args),
        args.start,
        args.silver_trigger,
        args.trigger,
        args.max_lead,
    )


@register_command(
    *TOPIC_OPTIONS,
    *LAKE_OPTIONS,
    "--max-records",
    *TRIGGER_OPTIONS,
    trigger=medallion.BACKFILL_TRIGGER,
)
def backfill(spark: SparkSession, args: Namespace) -> Streams:
    """Backfill Silver from the earliest offset in rate-limited batches; `stream` resumes from the same checkpoint."""
    topic = _open_topic_from_args(spark, args)
    lake = _open_lakehouse(spark, args)
    checkpoint = lake.checkpoint("silver")
    return Streams(
        medallion.start_backfill(
            topic, lake.silver, checkpoint, args.max_records, args.trigger
        )
    )


@register_command("kind", *LAKE_OPTIONS, *TRIGGER_OPTIONS)
def windows(spark: SparkSession, args: Namespace) -> Streams:
    """Stream a windowed aggregation of Silver into its own table, separate from the finalised bars."""
    lake = _open_lakehouse(spark, args)
    start_query = WINDOW_STREAMS[args.kind]
    checkpoint = lake.checkpoint(args.kind)
    return Streams(
        start_query(
            lake.silver.stream(checkpoint),
            lake.table(args.kind),
            checkpoint,
            args.trigger,
        )
    )


@register_command(*FEED_OPTIONS, *TOPIC_OPTIONS, *LAKE_OPTIONS, *OUTPUT_OPTIONS)
def chain(spark: SparkSession, args: Namespace) -> DataFrame:
    """Process the available frames end to end, record alerts, and return each symbol's status."""
    return medallion.run_frames_to_status(
        *_open_feed(spark, args),
        _open_topic_from_args(spark, args),
        _open_lakehouse(spark, args),
    )


@register_command(*LAKE_OPTIONS, "--symbols", "--no-alerts", *OUTPUT_OPTIONS)
def status(spark: SparkSession, args: Namespace) -> DataFrame:
    """Return each symbol's latest bar and anomaly flag, and record alerts for anomalies."""
    lake = _open_lakehouse(spark, args)
    return serving.serve_status(
        lake.gold, args.symbols, None if args.no_alerts else lake.alerts
    )


@register_command(*LAKE_OPTIONS, "--all", *OUTPUT_OPTIONS)
def versions(spark: SparkSession, args: Namespace) -> DataFrame:
    """Return the latest Gold version, or every version with --all."""
    gold = _open_lakehouse(spark, args).gold
    return gold.commits() if args.all else serving.serve_latest_version(gold)


@register_command(*LAKE_OPTIONS, "--version", "--symbols", *OUTPUT_OPTIONS)
def history(spark: SparkSession, args: Namespace) -> DataFrame:
    """Return each symbol's last 20 closing prices as of a Gold version."""
    return serving.serve_price_history(
        _open_lakehouse(spark, args).gold, args.version, args.symbols
    )


@register_command(*LAKE_OPTIONS, "--version", "--symbols", *OUTPUT_OPTIONS)
def headlines(spark: SparkSession, args: Namespace) -> DataFrame:
    """Return each symbol's latest bar and headline price as of a Gold version."""
    return serving.serve_headlines(
        _open_lakehouse(spark, args).gold, args.version, args.symbols
    )


@register_command(*LAKE_OPTIONS, *TRIGGER_OPTIONS)
def charts(spark: SparkSession, args: Namespace) -> Streams:
    """Stream from Gold and keep each symbol's rolling chart up to date."""
    lake = _open_lakehouse(spark, args)
    checkpoint = lake.checkpoint("charts")
    new_bars = lake.gold.stream(checkpoint)
    return Streams(
        followers.start_live_charts(new_bars, lake.charts, checkpoint, args.trigger)
    )


@register_command(*LAKE_OPTIONS)
def alert(spark: SparkSession, args: Namespace) -> None:
    """Record an alert for each symbol whose latest bar is anomalous, unless that bar already has one."""
    lake = _open_lakehouse(spark, args)
    alert_on_latest_bars(lake.gold.read(), lake.alerts)


@register_command(*LAKE_OPTIONS)
def train(spark: SparkSession, args: Namespace) -> None:
    """Fit the anomaly detector on Gold and store it for `score`."""
    lake = _open_lakehouse(spark, args)
    StoredDetector(lake.detector).train(lake.gold.read())


@register_command(*LAKE_OPTIONS, *TRIGGER_OPTIONS)
def score(spark: SparkSession, args: Namespace) -> Streams:
    """Stream from Gold, score each bar with the stored detector, and record alerts."""
    lake = _open_lakehouse(spark, args)
    checkpoint = lake.checkpoint("scores")
    detector = StoredDetector(lake.detector)
    new_bars = lake.gold.stream(checkpoint)
    query = followers.start_scoring(
        new_bars, detector, lake.scores, lake.alerts, checkpoint, args.trigger
    )
    return Streams(query)


@register_command(*LAKE_OPTIONS, *TRIGGER_OPTIONS)
def refit(spark: SparkSession, args: Namespace) -> Streams:
    """Stream from Gold, refit the detector after each micro-batch, and alert on the latest bars."""
    lake = _open_lakehouse(spark, args)
    checkpoint = lake.checkpoint("refit_alerts")

    def read_history() -> tuple[DataFrame, DataFrame]:
        return lake.gold.read(), lake.gold.commits()

    new_bars = lake.gold.stream(checkpoint)
    query = followers.start_refit_alerts(
        new_bars, read_history, lake.refit_alerts, checkpoint, args.trigger
    )
    return Streams(query)


@register_command(*TOPIC_OPTIONS, *LAKE_OPTIONS, "--width")
def rebuild(spark: SparkSession, args: Namespace) -> None:
    """Rebuild Silver and Gold from the entire topic in one batch run, overwriting both."""
    lake = _open_lakehouse(spark, args)
    maintenance.rebuild(
        _open_topic_from_args(spark, args).read(), lake.silver, lake.gold, args.width
    )


@register_command(*TOPIC_OPTIONS, *LAKE_OPTIONS)
def replay(spark: SparkSession, args: Namespace) -> None:
    """Replay the topic and insert the trades missing from Silver."""
    lake = _open_lakehouse(spark, args)
    maintenance.replay_into_silver(
        _open_topic_from_args(spark, args).read(),
        lake.silver,
        lake.unidentified_records,
    )


@register_command(*LAKE_OPTIONS)
def repair(spark: SparkSession, args: Namespace) -> None:
    """Recompute bars from all of Silver and upsert them into Gold to include late-arriving trades."""
    lake = _open_lakehouse(spark, args)
    maintenance.repair_gold(lake.gold, lake.silver.read())


@register_command(*LAKE_OPTIONS)
def deduplicate(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate Silver trades into the silver_deduplicated table."""
    lake = _open_lakehouse(spark, args)
    maintenance.write_deduplicated(lake.silver.read(), lake.silver_deduplicated)


@register_command(*LAKE_OPTIONS, *OUTPUT_OPTIONS)
def validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Split Silver into silver_clean and silver_quarantine, and return row counts per verdict."""
    lake = _open_lakehouse(spark, args)
    return maintenance.split_by_quality(
        lake.silver.read(), lake.silver_clean, lake.silver_quarantine
    )


@register_command("table_name", *LAKE_OPTIONS, "--version")
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a table's commits up to a version into one, and list the superseded folders."""
    table = _open_lakehouse(spark, args).table(args.table_name)
    compact_table = (
        maintenance.compact_history
        if isinstance(table, BarTable)
        else maintenance.compact_files
    )
    compact_table(table, args.version)
    for folder in table.superseded_folders():
        print(folder)


@register_command(*LAKE_OPTIONS)
def pack(spark: SparkSession, args: Namespace) -> None:
    """Copy Gold's small commits into large files, as `stream` does while it runs. All versions are retained."""
    _open_lakehouse(spark, args).gold.pack()


@register_command(*LAKE_OPTIONS, "--before")
def archive(spark: SparkSession, args: Namespace) -> None:
    """Move old trades from Silver to silver_archive, and list the superseded Silver folders."""
    lake = _open_lakehouse(spark, args)
    maintenance.archive_old_trades(lake.silver, lake.silver_archive, args.before)
    for folder in lake.silver.superseded_folders(by="replace"):
        print(folder)


@register_command("table_name", *LAKE_OPTIONS, "--as-of", *OUTPUT_OPTIONS)
def show(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read a table, or export it as plain Parquet."""
    return _open_lakehouse(spark, args).table(args.table_name).read(args.as_of)


@register_command("layer", "source", "--format", *LAKE_OPTIONS)
def load(spark: SparkSession, args: Namespace) -> None:
    """Append an existing table of trades or bars, for example when migrating to Candlemill."""
    table = _open_lakehouse(spark, args).table(args.layer)
    table.create().append(
        spark.read.format(args.format).load(args.source), merge_schema=True
    )


@register_command("name", "data_dir", "--split-at", *OUTPUT_OPTIONS)
def report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query against an archive."""
    query = discover_queries()[args.name]
    if args.split_at is None:
        return query(spark, args.data_dir)
    if datetime not in inspect.get_annotations(query).values():
        raise SystemExit(f"{args.name} does not divide the archive in time")
    return query(spark, args.data_dir, args.split_at)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one subcommand. Streaming queries run until one terminates or the process receives a stop signal."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    if getattr(args, "once", False):
        args.trigger = args.silver_trigger = IMMEDIATE_TRIGGER
    result = args.run(spark or build_session(), args)
    if isinstance(result, Streams):
        with result:
            if args.once:
                result.catch_up()
            else:
                result.run_until_signalled()
                result.stop(args.grace)
    elif result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        _print_rows(result, args.show)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="candlemill")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, options, defaults in _commands:
        subparser = subparsers.add_parser(
            command.__name__,
            help=command.__doc__,
            description=command.__doc__,
            formatter_class=ArgumentDefaultsHelpFormatter,
        )
        for option in options:
            subparser.add_argument(option, **CLI_OPTIONS[option])
        subparser.set_defaults(run=command, **defaults)
    return parser


def _print_rows(df: DataFrame, limit: int) -> None:
    lines = df.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"})).take(
        limit + 1
    )
    for (line,) in lines[:limit]:
        print(line)
    if len(lines) > limit:
        print(
            f"Showing {limit} rows; use --output to get all of them.", file=sys.stderr
        )


def _open_lakehouse(spark: SparkSession, args: Namespace) -> Lakehouse:
    return Lakehouse(spark, args.lake, dict(args.table))


def _open_topic_from_args(spark: SparkSession, args: Namespace) -> Topic:
    return open_topic(spark, args.topic, args.records_per_file)


def _open_feed(spark: SparkSession, args: Namespace) -> tuple[DataFrame, DataFrame]:
    subscriptions = create_symbols_df(
        spark, [symbol.lower() for symbol in args.subscribe]
    )
    return stream_frames(spark, args.frames, args.frame_format), subscriptions
