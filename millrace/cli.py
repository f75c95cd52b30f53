"""Command-line interface. Run ``python -m millrace``, or ``spark-submit millrace/__main__.py`` on a cluster."""

import argparse
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from millrace import plans
from millrace.errors import MillraceError
from millrace.functions.envelope import position_label
from millrace.operators.order_lines import read_until_fatal
from millrace.producers import produce_orders
from millrace.schemas import STRING, TABLES, struct_of
from millrace.session import session_builder
from millrace.sources.growing_files import stream_lines
from millrace.sources.order_files import read_lines
from millrace.sources.registry import register_schema, get_value_subject
from millrace.sources.settings_tables import create_literal_table
from millrace.sources.storage import Folder
from millrace.sources.topic_log import CleanupResult, TopicLog
from millrace.streaming.backlog import BacklogConsumer
from millrace.streaming.consumers import OrderConsumer
from millrace.streaming.job import StreamJob
from millrace.streaming.order_files import LinePublisher, OrderFileTailer
from millrace.user_app import MODES, run_user_app

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or session_builder().getOrCreate()
    try:
        result_df = args.command(spark, args)
    except MillraceError as error:
        print(f"millrace: {error}", file=sys.stderr)
        return 1
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)
    return 0


def _run_plan(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a built-in plan on a directory of tables."""
    return plans.catalog()[args.plan](spark, args.data_dir)


def _create_topic(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Add a topic to a log, creating the log if needed."""
    return TopicLog.create(
        Folder(spark, args.log), {args.topic: args.partitions}
    ).topics()


def _register_schema(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Register an Avro schema file for a topic's values, creating the registry if needed."""
    schema_json = Path(args.schema_file).read_text(encoding="utf-8")
    version = register_schema(
        Folder(spark, args.registry), get_value_subject(args.topic), schema_json
    )
    return create_literal_table(spark, [version], TABLES["schema_versions"]).drop(
        "schema_json"
    )


def _produce_orders(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish a web_orders table as JSON messages."""
    orders_df = spark.read.schema(TABLES["web_orders"]).parquet(args.input)
    deliveries_df = produce_orders(
        orders_df, TopicLog(Folder(spark, args.log)), args.topic
    )
    return deliveries_df.select("send_seq", position_label().alias("delivered_to"))


def _consume_orders(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Consume new JSON orders into a consumer group's output table."""
    log = TopicLog(Folder(spark, args.log))
    return _run_job(
        OrderConsumer(log.subscribe(*args.topics), log.groups, args.group, args.topics),
        args.every,
    )


def _consume_backlog(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Process a consumer group's backlog from a topic_log table, with a limit on messages per batch."""
    table_dir = Folder(spark, args.table)
    groups_dir = Folder(spark, args.groups)
    consumer = BacklogConsumer(
        table_dir, groups_dir, args.group, args.topics, args.limit
    )
    consumer.catch_up(reset_to=args.rewind_to)
    return consumer.read()


def _clean_log(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Apply the cleanup policies in a topic_configs table to a log and list the obsolete paths."""
    configs_df = spark.read.schema(TABLES["topic_configs"]).parquet(args.configs)
    return _obsolete_paths_df(
        spark,
        TopicLog(Folder(spark, args.log)).clean_up(
            configs_df, args.now or datetime.now(UTC)
        ),
    )


def _compact_files(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compact the small files created by frequent appends to a log and list the obsolete paths."""
    return _obsolete_paths_df(
        spark, TopicLog(Folder(spark, args.log)).merge_small_files()
    )


def _obsolete_paths_df(spark: SparkSession, cleanup_result: CleanupResult) -> DataFrame:
    return create_literal_table(
        spark,
        [(path,) for path in cleanup_result.leftovers],
        struct_of(leftover=STRING),
    )


def _relay_order_files(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Tail the files in a directory and publish each complete line to a topic exactly once."""
    lines = stream_lines(Folder(spark, args.folder))
    log = TopicLog(Folder(spark, args.log))
    return _run_job(
        LinePublisher(lines, log, args.topic, Folder(spark, args.home)), args.every
    )


def _tail_order_files(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Read lines appended to a directory of JSON Lines order files since the last run with this home directory."""
    tailer = OrderFileTailer(Folder(spark, args.folder), Folder(spark, args.home))
    tailer.catch_up()
    return tailer.read()


def _read_order_files(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Read a directory of JSON Lines order files, stopping at the first invalid line in each file."""
    return read_until_fatal(read_lines(Folder(spark, args.folder)))


def _run_user_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the Avro user producer or consumer once."""
    input_df = (
        spark.read.schema(TABLES["user_inputs"]).parquet(args.input)
        if args.input
        else None
    )
    return run_user_app(spark, args.settings, args.mode, input_df, args.skip_bad)


def _run_job(job: StreamJob, trigger_interval: str | None) -> DataFrame:
    if trigger_interval:
        job.start(processingTime=trigger_interval).awaitTermination()
    else:
        job.catch_up()
    return job.read()


def _parse_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no time zone."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="millrace")
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, command: Command, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        for positional in positionals:
            subparser.add_argument(positional)
        subparser.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing its start",
        )
        subparser.set_defaults(command=command)
        return subparser

    run_parser = add_command("run", _run_plan)
    run_parser.add_argument(
        "plan",
        choices=sorted(plans.catalog()),
        metavar="plan",
        help="one of %(choices)s",
    )
    run_parser.add_argument("data_dir")
    add_command("create-topic", _create_topic, "log", "topic").add_argument(
        "partitions", type=int
    )
    add_command("register-schema", _register_schema, "registry", "topic", "schema_file")
    add_command("produce-orders", _produce_orders, "log", "topic", "input")
    consume_parser = add_command("consume-orders", _consume_orders, "log", "group")
    consume_parser.add_argument("topics", nargs="+")
    for job_parser in (
        consume_parser,
        add_command(
            "relay-order-files", _relay_order_files, "folder", "log", "topic", "home"
        ),
    ):
        job_parser.add_argument(
            "--every",
            help="keep running, with a batch at this interval, such as '2 seconds'",
        )
    catch_up_parser = add_command(
        "catch-up", _consume_backlog, "table", "groups", "group"
    )
    catch_up_parser.add_argument("limit", type=int)
    catch_up_parser.add_argument("--topics", nargs="+", help="read only these topics")
    catch_up_parser.add_argument(
        "--rewind-to",
        type=_parse_timestamp,
        help="first reset the group to this time, once",
    )
    add_command("clean-up", _clean_log, "log", "configs").add_argument(
        "--now", type=_parse_timestamp, help="the present moment"
    )
    add_command("merge-files", _compact_files, "log")
    add_command("read-order-files", _read_order_files, "folder")
    add_command("follow-order-files", _tail_order_files, "folder", "home")
    users_parser = add_command("users", _run_user_job, "settings")
    users_parser.add_argument("--mode", choices=MODES, default=MODES[0])
    users_parser.add_argument(
        "--input", help="the user_inputs table that the producer publishes"
    )
    users_parser.add_argument(
        "--skip-bad",
        action="store_true",
        help="let the consumer report bad values and go on",
    )
    return parser
