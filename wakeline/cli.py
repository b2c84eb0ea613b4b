"""Change data capture on Spark: load change events, model them, and check the result."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from wakeline import schemas
from wakeline.operators import dead_letters
from wakeline.operators.fault_clusters import fault_clusters, fault_patterns
from wakeline.operators.validation import Thresholds
from wakeline.operators.versions import DEDUP_WINDOW, INGEST_KEY, ROW_KEY
from wakeline.plans import backfill, checks, compaction, repairs, replay, reports
from wakeline.plans.incremental import OrdersMart
from wakeline.plans.late_messages import LateMessages
from wakeline.plans.warehouse import Warehouse
from wakeline.session import build_session, materialize
from wakeline.sources import bus
from wakeline.sources.exports import read_exports, read_export_stream
from wakeline.sources.folders import Folder
from wakeline.sources.tables import Table
from wakeline.sources.topics import FailureOutput, KafkaTopic, StoredTopic
from wakeline.streaming import deduplication, ingest, models, monitors
from wakeline.streaming.holding import get_state_table
from wakeline.streaming.runner import StreamingJob

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, Namespace], None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. Failed checks are alerts and log entries, not a failure of the job."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("wakeline").setLevel(args.log_level)
    args.command(SparkSession.getActiveSession() or build_session(), args)
    return 0


def run_backfill(spark: SparkSession, args: Namespace) -> None:
    """Append each key's last write from export files to the raw table."""
    backfill.backfill(
        spark, args.input, args.raw, args.errors, keys=args.keys, window=args.window
    )


def run_reload(spark: SparkSession, args: Namespace) -> None:
    """Replace chosen days of the raw table from export files."""
    backfill.reload_days(
        spark, args.input, args.raw, args.errors, args.days, keys=args.keys
    )


def run_fill(spark: SparkSession, args: Namespace) -> None:
    """Append the exported events that the raw table lacks."""
    backfill.merge_missing(spark, args.input, args.raw, args.errors)


def run_replay(spark: SparkSession, args: Namespace) -> None:
    """Append the valid dead letters that the raw table lacks."""
    outcomes = replay.replay_dead_letters(
        _read_dead_letters(spark, args), args.raw, args.errors
    )
    log.info("replay outcomes: %s", dict(outcomes.groupBy("outcome").count().collect()))


def run_triage(spark: SparkSession, args: Namespace) -> None:
    """Write a summary of dead letters per day and kind of error, with an example of each, to a new Parquet folder."""
    letters = _read_dead_letters(spark, args)
    dead_letters.with_sample_dead_letters(
        dead_letters.triage(letters), letters
    ).write.parquet(args.output)


def run_clusters(spark: SparkSession, args: Namespace) -> None:
    """Write the groups of dead letters that show the same fault to a new Parquet folder."""
    fault_clusters(
        materialize(fault_patterns(_read_dead_letters(spark, args)), "fault-patterns")
    ).write.parquet(args.output)


def run_recover(spark: SparkSession, args: Namespace) -> None:
    """Append the late messages that are newer than what their windows wrote to the raw table."""
    LateMessages(spark, args.late).recover(_open_raw_table(spark, args), args.keys)


def run_refused(spark: SparkSession, args: Namespace) -> None:
    """Write the rows that the raw table refused, with their missing columns, to a new Parquet folder."""
    _open_raw_table(spark, args).read_refused().write.parquet(args.output)


def run_repair(spark: SparkSession, args: Namespace) -> None:
    """Append the changes that make the captured orders match a Parquet snapshot of the source's table."""
    snapshot = spark.read.schema(schemas.to_ddl(schemas.SOURCE_ORDER)).parquet(
        args.input
    )
    repairs.apply_snapshot(snapshot, args.taken_at, _open_raw_table(spark, args))


def run_drop_redeliveries(spark: SparkSession, args: Namespace) -> None:
    """Rewrite the days of the raw table that hold an event more than once."""
    log.info(
        "rewrote the days %s",
        repairs.drop_redeliveries(_open_raw_table(spark, args), args.days),
    )


def run_compact(spark: SparkSession, args: Namespace) -> None:
    """Merge the small files in the partitions of raw; in a warehouse, those of bronze and the order revisions."""
    compaction.compact(_open_raw_table(spark, args), args.days)
    if args.warehouse:
        compaction.compact(Warehouse(spark, args.warehouse).bronze, args.days)
        OrdersMart(spark, args.warehouse).fold()


def run_unused(spark: SparkSession, args: Namespace) -> None:
    """List the data folders that were replaced or never published, for a retention job to remove."""
    mart = OrdersMart(spark, args.warehouse)
    tables = [
        _open_raw_table(spark, args),
        *Warehouse(spark, args.warehouse).tables,
        mart.revisions,
        mart.gold,
    ]
    for checkpoint in args.checkpoints:
        queries = (
            name.removesuffix("-held")
            for name in Folder(spark, checkpoint).names("*-held")
        )
        tables += [
            get_state_table(spark, StreamingJob(checkpoint), name) for name in queries
        ]
    for table in tables:
        for folder in table.unused_folders():
            print(folder)


def run_models(spark: SparkSession, args: Namespace) -> None:
    """Load bronze, rebuild silver and gold, and run their assertions."""
    Warehouse(spark, args.warehouse).run(
        _open_raw_table(spark, args).read(),
        full_refresh=args.full_refresh,
        lookback=args.lookback,
        strict_amounts=args.strict,
    )


def run_history(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the orders' version history and the current state of all source tables, from bronze."""
    warehouse = Warehouse(spark, args.warehouse)
    events = warehouse.bronze.read()
    warehouse.build_order_history(events)
    warehouse.build_all_tables(events)


def run_replicas(spark: SparkSession, args: Namespace) -> None:
    """Rebuild a table with typed columns for each source table, from the current rows that history wrote."""
    warehouse = Warehouse(spark, args.warehouse)
    warehouse.replicas.build(warehouse.all_tables.read())


def run_demand(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the orders' line items and the mart of demand and stock per product, from bronze."""
    warehouse = Warehouse(spark, args.warehouse)
    warehouse.build_product_demand(warehouse.bronze.read())


def run_catch_up(spark: SparkSession, args: Namespace) -> None:
    """Reload the days on which bronze no longer equals the raw table."""
    drift = Warehouse(spark, args.warehouse).catch_up_bronze(
        _open_raw_table(spark, args).read(), args.since
    )
    log.info("reloaded %d days", drift.filter("drifted").count())


def run_validate(spark: SparkSession, args: Namespace) -> None:
    """Check a day's row count and duplicates, and the last hour's freshness."""
    thresholds = Thresholds(
        args.max_deviation, args.max_lag_minutes, args.max_table_deviation
    )
    request = checks.create_request(spark, args.target_date)
    raw = _open_raw_table(spark, args).read()
    alerts = _build_failure_output(args.alerts, args)
    log.info(
        "validation result: %s",
        checks.validate_requests(request, raw, alerts, thresholds).first().asDict(),
    )
    if args.by_table:
        checks.validate_tables(request, raw, alerts, thresholds)


def run_reconcile(spark: SparkSession, args: Namespace) -> None:
    """Compare the raw table with export files by counts and checksums."""
    totals = checks.reconcile(
        read_exports(spark, args.input),
        _open_raw_table(spark, args).read(),
        args.alerts,
    )
    log.info(
        "%d combinations of day and source table do not match",
        totals.filter("NOT matched").count(),
    )


def run_report(spark: SparkSession, args: Namespace) -> None:
    """Write a report on the raw table to a new Parquet folder."""
    reports.REPORTS[args.name](
        _open_raw_table(spark, args).read(args.days)
    ).write.parquet(args.output)


def run_sql(spark: SparkSession, args: Namespace) -> None:
    """Write the result of a query over the four layers to a new Parquet folder."""
    reports.create_views(_open_raw_table(spark, args), Warehouse(spark, args.warehouse))
    spark.sql(args.query).write.parquet(args.output)


def run_ingest(spark: SparkSession, args: Namespace) -> None:
    """Stream bus messages into the raw table and the dead letters."""
    ingest.ingest_messages(
        _build_streaming_job(args),
        _read_bus_stream_with_clock(spark, args),
        args.raw,
        _build_failure_output(args.errors, args),
        late_path=args.late,
        window=args.window,
        allowed_lateness=args.allowed_lateness,
        keys=args.keys,
    ).wait()


def run_drop_resends(spark: SparkSession, args: Namespace) -> None:
    """Stream the bus into a table of its events, without those that resend a recent event id."""
    deduplication.drop_resends(
        _build_streaming_job(args),
        _read_bus_stream_with_clock(spark, args),
        args.output,
        within=args.window,
    ).wait()


def run_event_windows(spark: SparkSession, args: Namespace) -> None:
    """Stream each key's last write per window of event time into a table, and set late events aside."""
    job = _build_streaming_job(args)
    messages = _read_bus_stream_with_clock(spark, args)
    lateness = args.allowed_lateness
    deduplication.resolve_by_event_time(
        job,
        messages,
        args.output,
        args.late,
        window=args.window,
        allowed_lateness=lateness,
    ).wait()


def run_tick(spark: SparkSession, args: Namespace) -> None:
    """Declare how far the delivery of message files is complete, so that windows can close."""
    bus.Inbox(spark, args.messages).advance(args.through)


def run_watch(spark: SparkSession, args: Namespace) -> None:
    """Stream arriving export files into the raw table."""
    ingest.ingest_exports(
        _build_streaming_job(args),
        read_export_stream(spark, args.input, args.max_files),
        args.raw,
        args.errors,
    ).wait()


def run_follow(spark: SparkSession, args: Namespace) -> None:
    """Keep bronze and the live orders mart current from the raw table, its reloads and repairs included."""
    bronze = Warehouse(spark, args.warehouse).bronze
    mart = OrdersMart(spark, args.warehouse)
    models.sync_from_raw(
        _build_streaming_job(args),
        _open_raw_table(spark, args),
        bronze,
        mart,
        versions_per_batch=args.max_writes,
    ).wait()


def run_upsert(spark: SparkSession, args: Namespace) -> None:
    """Apply the bus's order changes straight to the stored order state, without waiting for any window."""
    models.upsert_orders(
        _build_streaming_job(args),
        _read_bus_stream(spark, args),
        OrdersMart(spark, args.warehouse),
        args.errors,
    ).wait()


def run_monitor(spark: SparkSession, args: Namespace) -> None:
    """Record the bus's freshness, traffic and ingest counters per window."""
    job = _build_streaming_job(args)
    messages = _read_bus_stream_with_clock(spark, args)
    monitors.monitor_freshness(job, messages, f"{args.output}/freshness")
    monitors.monitor_traffic(
        job, messages, f"{args.output}/traffic", window=args.window
    )
    monitors.monitor_ingest(
        job, messages, f"{args.output}/counters", window=args.window
    ).wait()


def build_parser() -> ArgumentParser:
    """One subcommand for each ``run_`` function."""
    parser = ArgumentParser(prog="wakeline", description=__doc__)
    parser.add_argument(
        "--log-level", default="INFO", choices=("DEBUG", "INFO", "WARNING", "ERROR")
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Command, *option_groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        name = run.__name__.removeprefix("run_").replace("_", "-")
        options = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        options.set_defaults(command=run)
        for add_to in option_groups:
            add_to(options)
        return options

    days = {"type": date.fromisoformat, "nargs": "+", "metavar": "YYYY-MM-DD"}
    command(run_backfill, _input, _raw_table, _errors, _keys).add_argument(
        "--window",
        type=seconds,
        metavar="SECONDS",
        help="keep the last write of each such period of event time",
    )
    command(run_reload, _input, _raw_table, _errors, _keys).add_argument(
        "--days", required=True, **days
    )
    command(run_fill, _input, _raw_table, _errors)
    command(run_replay, _letter_input, _raw_table, _errors)
    command(run_triage, _letter_input, _output)
    command(run_clusters, _letter_input, _output)
    command(run_recover, _raw_table, _keys).add_argument(
        "--late", required=True, help="as given to ingest"
    )
    command(run_refused, _raw_table, _output)

    command(run_repair, _input, _raw_table).add_argument(
        "--taken-at",
        required=True,
        type=datetime.fromisoformat,
        help="ISO time of the snapshot; UTC by default",
    )
    command(run_drop_redeliveries, _raw_table).add_argument(
        "--days", help="default: all", **days
    )
    options = command(run_compact, _raw_table)
    options.add_argument(
        "--warehouse", help="folder of the bronze, silver and gold tables"
    )
    options.add_argument("--days", help="default: all", **days)
    command(run_unused, _raw_table, _warehouse).add_argument(
        "--checkpoints",
        nargs="+",
        default=[],
        metavar="FOLDER",
        help="also look at the rows that these streams held",
    )

    options = command(run_models, _raw_table, _warehouse)
    options.add_argument(
        "--full-refresh",
        action="store_true",
        help="reload bronze instead of appending to it",
    )
    options.add_argument(
        "--lookback",
        type=seconds,
        metavar="SECONDS",
        help="catch late events; keeps ids unique",
    )
    options.add_argument(
        "--strict",
        action="store_true",
        help="fail if a current order's amount is not a number",
    )
    command(run_history, _warehouse)
    command(run_replicas, _warehouse)
    command(run_demand, _warehouse)
    command(run_catch_up, _raw_table, _warehouse).add_argument(
        "--since",
        type=date.fromisoformat,
        default=date.min,
        metavar="YYYY-MM-DD",
        help="first day to compare",
    )

    options = command(run_validate, _raw_table, _alerts, _topic)
    options.add_argument(
        "--target-date",
        type=date.fromisoformat,
        metavar="YYYY-MM-DD",
        help="default: yesterday",
    )
    options.add_argument(
        "--max-deviation", type=float, default=Thresholds.max_deviation
    )
    options.add_argument(
        "--max-lag-minutes", type=int, default=Thresholds.max_lag_minutes
    )
    options.add_argument(
        "--by-table",
        action="store_true",
        help="also check each source table's row count",
    )
    options.add_argument(
        "--max-table-deviation", type=float, default=Thresholds.max_table_deviation
    )
    command(run_reconcile, _input, _raw_table, _alerts)

    options = command(run_report, _raw_table, _output)
    options.add_argument("name", choices=reports.REPORTS)
    options.add_argument(
        "--days", help="read only these event days; default: all", **days
    )
    command(run_sql, _raw_table, _warehouse, _output).add_argument("query")

    options = command(
        run_ingest,
        _bus,
        _windows,
        _lateness,
        _raw_table,
        _errors,
        _topic,
        _keys,
        _stream,
    )
    options.add_argument(
        "--late",
        help="folder for late messages, to recover; default: they become dead letters",
    )
    command(run_monitor, _bus, _windows, _stream, _output)
    command(run_drop_resends, _bus, _windows, _stream, _output)
    options = command(run_event_windows, _bus, _windows, _lateness, _stream, _output)
    options.add_argument("--late", required=True, help="folder for late events")
    command(run_upsert, _bus, _warehouse, _errors, _stream)
    command(run_watch, _input, _raw_table, _errors, _stream, _batch_size)
    command(run_follow, _raw_table, _warehouse, _stream).add_argument(
        "--max-writes",
        type=int,
        default=models.VERSIONS_PER_BATCH,
        help="writes to raw per micro-batch",
    )

    options = command(run_tick)
    options.add_argument("--messages", required=True, help="folder of message files")
    options.add_argument(
        "--through",
        required=True,
        type=datetime.fromisoformat,
        help="ISO time; UTC by default",
    )
    return parser


def seconds(text: str) -> timedelta:
    """A positive number of seconds."""
    if float(text) <= 0:
        raise ValueError(text)
    return timedelta(seconds=float(text))


def _input(options: ArgumentParser) -> None:
    options.add_argument(
        "--input", required=True, metavar="PATTERN", help="files to read"
    )


def _output(options: ArgumentParser) -> None:
    options.add_argument("--output", required=True, help="folder for the result")


def _raw_table(options: ArgumentParser) -> None:
    options.add_argument("--raw", required=True, help="folder of the raw table")


def _errors(options: ArgumentParser) -> None:
    options.add_argument(
        "--errors", required=True, help="folder for invalid input; one for each job"
    )


def _alerts(options: ArgumentParser) -> None:
    options.add_argument("--alerts", required=True, help="folder for alert records")


def _warehouse(options: ArgumentParser) -> None:
    options.add_argument(
        "--warehouse",
        required=True,
        help="folder of the bronze, silver and gold tables",
    )


def _keys(options: ArgumentParser) -> None:
    options.add_argument(
        "--per-table",
        dest="keys",
        action="store_const",
        const=ROW_KEY,
        default=INGEST_KEY,
        help="resolve conflicts per source table and business key, not per business key alone",
    )


def _stream(options: ArgumentParser) -> None:
    options.add_argument(
        "--checkpoint", required=True, help="folder for the job's position and state"
    )
    options.add_argument(
        "--every",
        type=seconds,
        metavar="SECONDS",
        help="keep running; default: stop when caught up",
    )


def _batch_size(options: ArgumentParser) -> None:
    options.add_argument(
        "--max-files", type=int, help="files per micro-batch; default: bounded by size"
    )


def _bus(options: ArgumentParser) -> None:
    source = options.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--messages", metavar="PATTERN", help="Parquet files of bus messages"
    )
    source.add_argument(
        "--kafka",
        nargs=2,
        metavar=("SERVERS", "TOPIC"),
        help="needs Spark's Kafka connector",
    )


def _windows(options: ArgumentParser) -> None:
    clock = options.add_mutually_exclusive_group(required=True)
    clock.add_argument(
        "--ticks",
        action="store_true",
        help="close windows only as the tick command says",
    )
    clock.add_argument(
        "--disorder",
        type=seconds,
        metavar="SECONDS",
        help="close windows this long after their end",
    )
    options.add_argument(
        "--window",
        type=seconds,
        default=DEDUP_WINDOW,
        metavar="SECONDS",
        help="default: 600",
    )


def _lateness(options: ArgumentParser) -> None:
    options.add_argument(
        "--allowed-lateness",
        type=seconds,
        default=timedelta(0),
        metavar="SECONDS",
        help="default: none",
    )


def _letter_input(options: ArgumentParser) -> None:
    _input(options)
    options.add_argument(
        "--format",
        default="parquet",
        choices=("parquet", "json"),
        help="a queue's letters, or a job's own records",
    )


def _topic(options: ArgumentParser) -> None:
    options.add_argument(
        "--topic", help="write failures as key and value records of this topic"
    )
    options.add_argument(
        "--broker",
        metavar="SERVERS",
        help="send that topic's records to Kafka, not to the folder",
    )


def _build_failure_output(folder: str, args: Namespace) -> FailureOutput:
    if args.broker and not args.topic:
        raise SystemExit("--broker needs a --topic")
    if not args.topic:
        return folder
    return (
        KafkaTopic(args.topic, args.broker)
        if args.broker
        else StoredTopic(args.topic, folder)
    )


def _read_dead_letters(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.format == "json":
        return replay.read_dead_letters(spark, args.input)
    return spark.read.schema(schemas.to_ddl(schemas.DEAD_LETTER)).parquet(args.input)


def _open_raw_table(spark: SparkSession, args: Namespace) -> Table:
    return Table(spark, args.raw, schemas.RAW)


def _build_streaming_job(args: Namespace) -> StreamingJob:
    return StreamingJob(args.checkpoint, args.every)


def _read_bus_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return (
        bus.read_kafka_stream(spark, *args.kafka)
        if args.kafka
        else bus.read_message_stream(spark, args.messages)
    )


def _read_bus_stream_with_clock(spark: SparkSession, args: Namespace) -> DataFrame:
    """The bus with the clock that closes its windows."""
    messages = _read_bus_stream(spark, args)
    return (
        bus.with_heartbeat_watermark(messages)
        if args.ticks
        else bus.with_publish_watermark(messages, args.disorder)
    )
