"""Command-line interface. Run `python -m ordertide <command>`, or pass the same arguments to spark-submit."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ordertide import queries
from ordertide.domain import CUSTOMERS, ORDER_TOPIC, ORDERS, TOPIC_BY_COLLECTION
from ordertide.operators.sequence import by_arrival, by_change_id
from ordertide.plans import repairs, seeding
from ordertide.plans.imports import DOCUMENT_SCHEMAS, FEED, StoreImport
from ordertide.plans.load import OrderLoad, load_next_records, report_rejects
from ordertide.plans.monitoring import compute_group_lag
from ordertide.plans.rekeying import rekey_topic
from ordertide.schemas import (
    CUSTOMER_DOCUMENT_SCHEMA,
    ORDER_DOCUMENT_SCHEMA,
    TOPIC_RECORD_SCHEMA,
)
from ordertide.session import build_session, scratch_scope
from ordertide.sources.collections import open_collection, read_collection, read_dump
from ordertide.sources.commits import ConsumerGroup
from ordertide.sources.database import DatabaseWarehouse
from ordertide.sources.feed import stream_feed
from ordertide.sources.files import stream_files
from ordertide.sources.tables import Table
from ordertide.sources.topics import FileTopics, KafkaTopics, Topics
from ordertide.sources.warehouse import Warehouse, open_quarantine
from ordertide.streaming.capture import ChangeCapture, capture_and_load
from ordertide.streaming.load import make_load_and_commit_handler
from ordertide.streaming.progress import LogReader

Arguments = argparse.Namespace

_KAFKA_SCHEME = "kafka://"

_OPTIONS = {
    "warehouse": {
        "required": True,
        "help": "folder of the warehouse table, or a jdbc: URL",
    },
    "jdbc-properties": {
        "type": Path,
        "help": "JSON file with connection settings such as user and password",
    },
    "start-from": {"help": "Parquet rows that a new warehouse starts with"},
    "collections": {
        "required": True,
        "help": "folder that holds the customers and orders collections",
    },
    "customers": {
        "required": True,
        "help": "the customers collection, or a dump of it",
    },
    "orders": {"required": True, "help": "the orders collection, or a dump of it"},
    "dump-format": {
        "default": "parquet",
        "help": "a Spark format, or 'documents' for raw JSON lines",
    },
    "feed": {"required": True, "help": "folder of change events"},
    "feed-format": {
        "default": "parquet",
        "help": "a Spark format, or 'events' for raw JSON lines",
    },
    "collection": {
        "nargs": "+",
        "choices": list(TOPIC_BY_COLLECTION),
        "default": [ORDERS],
        "help": "what to capture",
    },
    "topics": {"help": f"folder of the topics, or {_KAFKA_SCHEME}host:port"},
    "records": {"help": "Parquet rows of the orders topic, read in place of --topics"},
    "state": {"required": True, "help": "folder for read positions and the quarantine"},
    "group": {
        "default": "stream-loader",
        "help": "consumer group under which the load commits its positions",
    },
    "customer-id": {"help": "fetch this customer's orders"},
    "between": {
        "nargs": 2,
        "type": datetime.fromisoformat,
        "help": "fetch the orders loaded in this range",
    },
    "target": {"required": True, "help": "folder to write to"},
    "partitions": {"type": int, "default": 32},
    "source": {
        "required": True,
        "choices": [FEED, *DOCUMENT_SCHEMAS],
        "help": "what the lines hold",
    },
    "lines": {
        "required": True,
        "help": "files of JSON lines as the store exports them",
    },
    "every": {
        "help": "keep running, with a batch at this interval, such as '30 seconds'"
    },
    "max-records": {
        "type": int,
        "help": "load only this many further records, then stop",
    },
    "feed-order": {
        "action": "store_true",
        "help": "apply captured records by change id instead of by arrival",
    },
    "clock": {
        "type": datetime.fromisoformat,
        "help": "fixed UTC time to stamp on rows instead of the present",
    },
    "count": {"type": int, "default": 50, "help": "number of customers"},
    "orders-per-customer": {"type": int, "default": 3},
    "seed": {"type": int, "default": 0},
    "name": {"required": True, "choices": sorted(queries.by_name()), "metavar": "NAME"},
    "data": {"required": True, "help": "folder with the shop's tables"},
    "out": {
        "help": "folder for the job's tables and state; a later run goes on from them"
    },
    "save": {
        "help": "new folder for the result as Parquet; by default its first rows are shown"
    },
}

_LOAD_OPTIONS = ("warehouse", "jdbc-properties", "customers", "state", "clock")


def _topics(spark: SparkSession, args: Arguments) -> Topics:
    if not args.topics:
        raise SystemExit("Say where the topics are with --topics")
    if args.topics.startswith(_KAFKA_SCHEME):
        return KafkaTopics(spark, args.topics.removeprefix(_KAFKA_SCHEME))
    return FileTopics(spark, args.topics)


def _read_order_records(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.records:
        return spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(args.records)
    return _topics(spark, args).read(ORDER_TOPIC)


def _get_database_warehouse(
    spark: SparkSession, args: Arguments
) -> DatabaseWarehouse | None:
    if not args.warehouse.startswith("jdbc:"):
        return None
    properties = (
        json.loads(args.jdbc_properties.read_text()) if args.jdbc_properties else {}
    )
    return DatabaseWarehouse(spark, args.warehouse, properties)


def _get_parquet_warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    if args.warehouse.startswith("jdbc:"):
        raise SystemExit(f"'{args.command}' works on a Parquet warehouse only")
    return Warehouse(spark, args.warehouse)


def _build_order_load(spark: SparkSession, args: Arguments) -> OrderLoad:
    return OrderLoad(
        warehouse=(
            _get_database_warehouse(spark, args) or Warehouse(spark, args.warehouse)
        ).create(),
        quarantine=open_quarantine(spark, f"{args.state}/quarantine"),
        customers=lambda: read_collection(
            spark, args.customers, CUSTOMER_DOCUMENT_SCHEMA
        ),
        clock=args.clock,
        sequencing=by_change_id if getattr(args, "feed_order", False) else by_arrival,
    )


def _get_consumer_group(spark: SparkSession, args: Arguments) -> ConsumerGroup:
    return ConsumerGroup(spark, f"{args.state}/offset_commits", args.group, ORDER_TOPIC)


def _save_or_show(df: DataFrame, args: Arguments) -> None:
    if args.save:
        df.write.parquet(args.save)
    else:
        df.show(truncate=40)


def _await_streams(spark: SparkSession, args: Arguments) -> None:
    if args.every:
        spark.streams.awaitAnyTermination()


def setup(spark: SparkSession, args: Arguments) -> None:
    """Create the warehouse table if it does not exist."""
    if database := _get_database_warehouse(spark, args):
        database.create(
            spark.read.parquet(args.start_from) if args.start_from else None
        )
    else:
        Warehouse(spark, args.warehouse).create(args.start_from)


def seed(spark: SparkSession, args: Arguments) -> None:
    """Overwrite both collections with synthetic customers and orders."""
    customers = open_collection(
        spark, f"{args.collections}/{CUSTOMERS}", CUSTOMER_DOCUMENT_SCHEMA
    )
    orders = open_collection(
        spark, f"{args.collections}/{ORDERS}", ORDER_DOCUMENT_SCHEMA
    )
    seeding.seed_customers(customers, args.count, args.seed, args.clock)
    seeding.seed_orders(
        orders, customers.read(), args.orders_per_customer, args.seed, args.clock
    )


def reload(spark: SparkSession, args: Arguments) -> None:
    """Overwrite both collections with the given dumps."""
    for name, dump, schema in (
        (CUSTOMERS, args.customers, CUSTOMER_DOCUMENT_SCHEMA),
        (ORDERS, args.orders, ORDER_DOCUMENT_SCHEMA),
    ):
        collection = open_collection(spark, f"{args.collections}/{name}", schema)
        collection.replace(read_dump(spark, dump, schema, args.dump_format))


def capture(spark: SparkSession, args: Arguments) -> None:
    """Publish the change feed to the collections' topics."""
    feed = stream_feed(spark, args.feed, args.feed_format)
    routes = {name: TOPIC_BY_COLLECTION[name] for name in args.collection}
    ChangeCapture(
        feed, _topics(spark, args), routes, f"{args.state}/capture", args.clock
    ).run(args.every)
    _await_streams(spark, args)


def load(spark: SparkSession, args: Arguments) -> None:
    """Load the orders topic into the warehouse, resuming from the last run's offsets."""
    loader = _build_order_load(spark, args)
    state_dir = f"{args.state}/load"
    if args.max_records is not None:
        load_next_records(
            _read_order_records(spark, args), loader, args.max_records, state_dir
        )
    else:
        records = (
            stream_files(spark, args.records, TOPIC_RECORD_SCHEMA)
            if args.records
            else None
        )
        reader = LogReader(
            _topics(spark, args).stream(ORDER_TOPIC) if records is None else records,
            state_dir,
        )
        reader.follow(
            make_load_and_commit_handler(loader, _get_consumer_group(spark, args)),
            args.every,
        )
        _await_streams(spark, args)
    report_rejects(loader.quarantine.read())


def run(spark: SparkSession, args: Arguments) -> None:
    """Run setup, capture and load in one application."""
    feed = stream_feed(spark, args.feed, args.feed_format)
    capture_and_load(
        feed,
        _topics(spark, args),
        _build_order_load(spark, args),
        args.state,
        args.every,
    )
    _await_streams(spark, args)


def rebuild(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the warehouse by replaying all retained records in the topic."""
    _build_order_load(spark, args).rebuild(_read_order_records(spark, args))


def replay(spark: SparkSession, args: Arguments) -> None:
    """Retry the quarantined records."""
    _get_parquet_warehouse(spark, args)
    loader = _build_order_load(spark, args)
    repairs.replay_quarantine(loader)
    report_rejects(loader.quarantine.read())


def backfill(spark: SparkSession, args: Arguments) -> None:
    """Backfill orders that are in the collection but missing from the warehouse."""
    repairs.backfill_from_snapshot(
        read_collection(spark, args.orders, ORDER_DOCUMENT_SCHEMA),
        read_collection(spark, args.customers, CUSTOMER_DOCUMENT_SCHEMA),
        _get_parquet_warehouse(spark, args).create(),
        Table(spark, f"{args.state}/refused_documents"),
        args.clock,
    )


def refresh(spark: SparkSession, args: Arguments) -> None:
    """Update stale customer names and tiers in the warehouse."""
    customers = read_collection(spark, args.customers, CUSTOMER_DOCUMENT_SCHEMA)
    repairs.refresh_customers(
        _get_parquet_warehouse(spark, args), customers, args.clock
    )


def compact(spark: SparkSession, args: Arguments) -> None:
    """Compact the warehouse's increments into one snapshot, clustered for lookups, and list old unused folders."""
    warehouse = _get_parquet_warehouse(spark, args)
    warehouse.compact(cluster=True)
    print(*warehouse.table.unused_folders(), sep="\n")


def find(spark: SparkSession, args: Arguments) -> None:
    """Look up warehouse rows by customer or by load time. Safe to run during a load."""
    if (args.customer_id is None) == (args.between is None):
        raise SystemExit("Give either --customer-id or --between")
    warehouse = _get_parquet_warehouse(spark, args)
    orders = (
        warehouse.processed_between(*args.between)
        if args.between
        else warehouse.of_customer(args.customer_id)
    )
    _save_or_show(orders, args)


def lag(spark: SparkSession, args: Arguments) -> None:
    """Report the streaming load's consumer lag for each partition of the orders topic."""
    _save_or_show(
        compute_group_lag(
            _read_order_records(spark, args), _get_consumer_group(spark, args)
        ),
        args,
    )


def rekey(spark: SparkSession, args: Arguments) -> None:
    """Copy the orders topic to a folder, rekeyed by document."""
    rekey_topic(_read_order_records(spark, args), args.target, args.partitions)


def ingest(spark: SparkSession, args: Arguments) -> None:
    """Import change events or a collection export in the document store's Extended JSON format."""
    importer = StoreImport(spark, args.target)
    importer.add(args.source, args.lines)
    report_rejects(importer.rejects.read())


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query over a folder of tables."""
    query_fn = queries.by_name()[args.name]
    params = inspect.signature(query_fn).parameters
    result = query_fn(
        spark,
        args.data,
        **{name: getattr(args, name) for name in ("out", "clock") if name in params},
    )
    _save_or_show(result, args)


_COMMANDS: dict[Callable[[SparkSession, Arguments], None], Sequence[str]] = {
    setup: ("warehouse", "jdbc-properties", "start-from"),
    seed: ("collections", "count", "orders-per-customer", "seed", "clock"),
    reload: ("collections", "customers", "orders", "dump-format"),
    capture: ("feed", "feed-format", "collection", "topics", "state", "every", "clock"),
    load: (
        *_LOAD_OPTIONS,
        "topics",
        "records",
        "every",
        "max-records",
        "feed-order",
        "group",
    ),
    run: (*_LOAD_OPTIONS, "feed", "feed-format", "topics", "every"),
    rebuild: (*_LOAD_OPTIONS, "topics", "records", "feed-order"),
    replay: _LOAD_OPTIONS,
    backfill: ("warehouse", "orders", "customers", "state", "clock"),
    refresh: ("warehouse", "customers", "clock"),
    compact: ("warehouse",),
    find: ("warehouse", "customer-id", "between", "save"),
    lag: ("topics", "records", "state", "group", "save"),
    rekey: ("topics", "records", "target", "partitions"),
    ingest: ("source", "lines", "target"),
    query: ("name", "data", "out", "clock", "save"),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="ordertide", description="Change data capture for a shop's orders."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for action, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            action.__name__, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ordertide").setLevel(logging.INFO)
    with scratch_scope():
        args.action(build_session(f"ordertide {args.command}"), args)
