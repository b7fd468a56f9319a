"""Command-line interface. Pass `@settings.txt` to read arguments from a file, one per line."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from eventweir.plans.catalog import discover_jobs
from eventweir.plans.ingestion.consume import backfill
from eventweir.session import build_session
from eventweir.settings import (
    DEFAULT_GROUP,
    BackfillSettings,
    FlushPolicy,
    SettingsError,
    Subscription,
)
from eventweir.sources.brokers import FolderBroker, KafkaBroker
from eventweir.sources.database import Database
from eventweir.sources.replay import REPLAY_POLICY
from eventweir.sources.store import TableStore
from eventweir.sources.tables import ERRORS, InputTables, archive_table, state_table
from eventweir.streaming.consumer import consume
from eventweir.streaming.database_sink import DatabaseSink
from eventweir.streaming.journal import JOURNAL, Journal
from eventweir.streaming.producer import publish
from eventweir.streaming.store_sink import FLUSHES, StoreSink
from eventweir.threads import run_concurrently
from eventweir.topics import LOGIN, LOGOUT, SESSION_TOPICS, Topic

logger = logging.getLogger(__name__)

_TABLES = {
    table.name: table
    for table in (
        *map(state_table, SESSION_TOPICS),
        *map(archive_table, SESSION_TOPICS),
        ERRORS,
        FLUSHES,
        JOURNAL,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("eventweir").setLevel(logging.INFO)
    try:
        options.command(options)
    except SettingsError as exc:
        parser.error(str(exc))


def _list_jobs(options: argparse.Namespace) -> None:
    print(
        "".join(
            f"{name}: {inspect.getdoc(job).splitlines()[0]}\n"
            for name, job in discover_jobs().items()
        ),
        end="",
    )


def _run_job(options: argparse.Namespace) -> None:
    job, job_kwargs = discover_jobs()[options.job], {}
    job_params = inspect.signature(job).parameters
    if options.output:
        if "output" not in job_params:
            raise SettingsError(
                f"{options.job} writes no tables of its own; use --save to keep its result"
            )
        job_kwargs["output"] = options.output
    if options.batch_size is not None:
        if "policy" not in job_params:
            raise SettingsError(f"{options.job} has no batch size")
        job_kwargs["policy"] = replace(
            job_params["policy"].default or REPLAY_POLICY, batch_size=options.batch_size
        )
    _write_or_show(job(build_session(), options.data, **job_kwargs), options.save)


def _run_consumer(options: argparse.Namespace) -> None:
    policy = FlushPolicy(options.batch_size, timedelta(seconds=options.timeout))
    subscriptions = [Subscription(_get_topics(options), options.group)]
    if options.independent:
        subscriptions = [
            Subscription((topic,), options.group) for topic in _get_topics(options)
        ]
    if options.journal and not options.store:
        raise SettingsError("--journal needs --store")
    spark = build_session()
    if options.store:
        store = TableStore(spark, options.store)
        sinks = [StoreSink(store, subscription) for subscription in subscriptions]
        if options.journal:
            journal = Journal(store)
            for sink in sinks:
                sink.watch(journal.note)
    else:
        database = Database(
            spark, options.jdbc, dict(options.jdbc_property), options.connections
        )
        sinks = [DatabaseSink(database, subscription) for subscription in subscriptions]

    def run_stream(sink: StoreSink | DatabaseSink) -> None:
        topics = sink.subscription.topics
        checkpoint = f"{options.checkpoint}/{'+'.join(topic.table for topic in topics)}"
        try:
            consume(
                spark, options.broker, sink, checkpoint, policy, options.until_caught_up
            ).awaitTermination()
        except StreamingQueryException as exc:
            # Log now: the exception only propagates after the other streams terminate, which may never happen.
            logger.error(
                "%s stopped: %s", " and ".join(topic.name for topic in topics), exc
            )
            raise

    run_concurrently(spark, run_stream, sinks)


def _backfill(options: argparse.Namespace) -> None:
    subscription = Subscription(_get_topics(options), options.group)
    inputs = InputTables(build_session(), options.data)
    seed_paths = {} if options.from_empty else inputs.stored_paths(*subscription.topics)
    log_path = inputs.path("topic_log")
    commits_path = inputs.path("offset_commits")
    backfill(
        inputs.spark,
        BackfillSettings(
            log_path, commits_path, options.store, seed_paths, subscription
        ),
    ).show()


def _publish(options: argparse.Namespace) -> None:
    inputs = InputTables(build_session(), options.data)
    publish(
        {topic: inputs.outbox(topic) for topic in _get_topics(options)}, options.broker
    )


def _read_table(options: argparse.Namespace) -> None:
    _write_or_show(
        TableStore(build_session(), options.store).read(_TABLES[options.table]),
        options.save,
    )


def _compact(options: argparse.Namespace) -> None:
    store = TableStore(build_session(), options.store)
    for table in _TABLES.values():
        store.compact(table, whole=True)
        for folder in store.unused_segments(table):
            print(folder)


def _write_or_show(df: DataFrame, path: str | None) -> None:
    if path:
        df.write.parquet(path)
    else:
        df.show(truncate=60)


def _get_topics(options: argparse.Namespace) -> tuple[Topic, ...]:
    match_options = {
        option: getattr(options, option, False)
        for option in ("loose_keys", "round_times")
    }
    return replace(LOGIN, name=options.login_topic, **match_options), replace(
        LOGOUT, name=options.logout_topic, **match_options
    )


def _parse_property(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not (name and separator):
        raise argparse.ArgumentTypeError("expected NAME=VALUE")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    data_parent = argparse.ArgumentParser(add_help=False)
    data_parent.add_argument("--data", required=True, help="folder of the input tables")

    save_parent = argparse.ArgumentParser(add_help=False)
    save_parent.add_argument(
        "--save",
        help="write the result to this Parquet path instead of showing its first rows",
    )

    store_parent = argparse.ArgumentParser(add_help=False)
    store_parent.add_argument(
        "--store", required=True, help="root folder of a table store"
    )

    topics_parent = argparse.ArgumentParser(add_help=False)
    topics_parent.add_argument("--login-topic", default=LOGIN.name)
    topics_parent.add_argument("--logout-topic", default=LOGOUT.name)

    merge_parent = argparse.ArgumentParser(add_help=False, parents=[topics_parent])
    merge_parent.add_argument("--group", default=DEFAULT_GROUP, help="consumer group")
    merge_parent.add_argument(
        "--loose-keys",
        action="store_true",
        help="ignore case and trailing spaces in session ids",
    )
    merge_parent.add_argument(
        "--round-times", action="store_true", help="round event times to 1/300 second"
    )

    broker_parent = argparse.ArgumentParser(add_help=False)
    broker_group = broker_parent.add_mutually_exclusive_group(required=True)
    broker_group.add_argument(
        "--kafka", dest="broker", type=KafkaBroker, metavar="SERVERS"
    )
    broker_group.add_argument(
        "--topic-folder", dest="broker", type=FolderBroker, metavar="FOLDER"
    )

    parser = argparse.ArgumentParser(
        prog="eventweir", description=__doc__, fromfile_prefix_chars="@"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="name every job").set_defaults(
        command=_list_jobs
    )

    run_parser = subparsers.add_parser(
        "run", parents=[data_parent, save_parent], help="run one job"
    )
    run_parser.set_defaults(command=_run_job)
    run_parser.add_argument("job", choices=discover_jobs(), metavar="job")
    run_parser.add_argument(
        "--output", help="folder for the tables that the job writes"
    )
    run_parser.add_argument(
        "--batch-size",
        type=int,
        help="messages per flush, for a job that cuts the log into batches",
    )

    consume_parser = subparsers.add_parser(
        "consume",
        parents=[broker_parent, merge_parent],
        help="stream the topics into tables",
    )
    consume_parser.set_defaults(command=_run_consumer)
    sink_group = consume_parser.add_mutually_exclusive_group(required=True)
    sink_group.add_argument("--store", help="root folder of a table store")
    sink_group.add_argument("--jdbc", help="address of a relational database")
    consume_parser.add_argument(
        "--jdbc-property",
        type=_parse_property,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a connection property, such as user; keep a password in an @file",
    )
    consume_parser.add_argument(
        "--connections", type=int, default=Database.CONNECTIONS, help="per bulk load"
    )
    consume_parser.add_argument(
        "--journal",
        action="store_true",
        help="note every flush and its outcome in the store",
    )
    consume_parser.add_argument(
        "--checkpoint", required=True, help="shared folder for the stream's progress"
    )
    consume_parser.add_argument(
        "--batch-size",
        type=int,
        default=FlushPolicy.batch_size,
        help="messages per flush",
    )
    consume_parser.add_argument(
        "--timeout",
        type=float,
        default=FlushPolicy.timeout.total_seconds(),
        help="in seconds",
    )
    consume_parser.add_argument(
        "--independent",
        action="store_true",
        help="give each topic its own batches and progress",
    )
    consume_parser.add_argument(
        "--until-caught-up",
        action="store_true",
        help="stop once the waiting messages are in",
    )

    backfill_parser = subparsers.add_parser(
        "backfill",
        parents=[data_parent, store_parent, merge_parent],
        help="apply a backlog as one batch",
    )
    backfill_parser.set_defaults(command=_backfill)
    backfill_parser.add_argument(
        "--from-empty",
        action="store_true",
        help="do not start a new store from the stored tables",
    )

    publish_parser = subparsers.add_parser(
        "publish",
        parents=[data_parent, broker_parent, topics_parent],
        help="publish the outboxes",
    )
    publish_parser.set_defaults(command=_publish)

    read_parser = subparsers.add_parser(
        "read", parents=[store_parent, save_parent], help="read one table of a store"
    )
    read_parser.set_defaults(command=_read_table)
    read_parser.add_argument("table", choices=_TABLES)

    compact_help = "rewrite each table of an idle store as one folder, and list the folders that can then go"
    subparsers.add_parser(
        "compact", parents=[store_parent], help=compact_help
    ).set_defaults(command=_compact)
    return parser
