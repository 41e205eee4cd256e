"""Command-line interface to run and inspect jobs, write reports, and query the dashboard."""

import argparse
import inspect
import json
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.folders import folder_name
from tallyhouse.plans.catalog import DEFAULT_JOBS, JOBS, REPORTS, resolve_jobs
from tallyhouse.plans.dashboard.daily import SALES_SOURCES, Dashboard
from tallyhouse.session import build_session
from tallyhouse.sinks.external import ConsoleSink, JdbcSink, KafkaSink
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.kafka import KafkaTopics
from tallyhouse.sources.store import JdbcTables
from tallyhouse.streaming.job import REJECTED
from tallyhouse.streaming.launcher import catch_up, launch, count_output_rows, stop
from tallyhouse.warehouse import Settings, Warehouse


def _add_run_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "jobs",
        nargs="*",
        default=DEFAULT_JOBS,
        help="job names; the jobs they need are added",
    )
    parser.add_argument(
        "--inputs", required=True, help="folder with the topics and stored tables"
    )
    parser.add_argument(
        "--root",
        required=True,
        help="warehouse folder for tables, state and checkpoints",
    )
    parser.add_argument(
        "--database",
        default=Inputs.database,
        help="the source database whose changes count",
    )
    parser.add_argument(
        "--batch-bytes",
        type=int,
        help="the size of a batch; by default 16 MiB for each core",
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="JOB.PARAMETER=VALUE",
        help="a parameter of one job",
    )

    settings = parser.add_argument_group("settings")
    settings.add_argument(
        "--live",
        action="store_true",
        help="keep running instead of ending once caught up",
    )
    settings.add_argument(
        "--trigger-seconds", type=int, default=Settings.trigger_seconds
    )
    settings.add_argument("--window-seconds", type=int, default=Settings.window_seconds)
    settings.add_argument(
        "--disorder-seconds", type=int, default=Settings.disorder_seconds
    )
    settings.add_argument(
        "--idle-seconds",
        type=int,
        help="close windows although an input is silent this long",
    )
    settings.add_argument("--join-salts", type=int, default=Settings.join_salts)
    settings.add_argument("--fail-on-missing-dimension", action="store_true")
    settings.add_argument(
        "--synced-dimensions",
        action="store_true",
        help="look up the tables that dim_sync keeps",
    )
    settings.add_argument(
        "--shared-page-views",
        action="store_true",
        help="parse the log once for all page summaries",
    )
    settings.add_argument(
        "--split-page-views",
        action="store_true",
        help="feed the page summaries from log_split",
    )

    systems = parser.add_argument_group("other systems")
    systems.add_argument(
        "--from-kafka", metavar="SERVERS", help="read the topics from Kafka"
    )
    systems.add_argument(
        "--starting-offsets",
        default=KafkaTopics.starting_offsets,
        help="where a new job starts",
    )
    systems.add_argument(
        "--sender-timestamps",
        action="store_true",
        help="the topics do not have append times",
    )
    systems.add_argument(
        "--max-partitions",
        type=int,
        default=KafkaTopics.max_partitions,
        help="a power of two",
    )
    systems.add_argument(
        "--rule-topic", help="read the routing rules from this change-capture topic"
    )
    systems.add_argument(
        "--dictionary-jdbc",
        metavar="URL",
        help="read the code dictionary from a database",
    )
    systems.add_argument(
        "--to-kafka", metavar="SERVERS", help="also publish the fact tables to Kafka"
    )
    systems.add_argument(
        "--to-jdbc", metavar="URL", help="also append the summary tables to a database"
    )
    systems.add_argument(
        "--to-console",
        action="store_true",
        help="also print the first rows of each batch",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe all jobs and reports")
    _add_run_arguments(
        subparsers.add_parser("run", help="start the jobs that are not running")
    )

    status = subparsers.add_parser(
        "status", help="show how far each job of a warehouse has come, as JSON lines"
    )
    status.add_argument("--root", required=True, help="warehouse folder")

    superseded = subparsers.add_parser(
        "superseded", help="print the folders that compaction has replaced"
    )
    superseded.add_argument("--root", required=True, help="warehouse folder")

    export = subparsers.add_parser(
        "export", help="write the current rows of a job's tables as plain Parquet"
    )
    export.add_argument("job", choices=sorted(JOBS), metavar="job")
    export.add_argument("--root", required=True, help="warehouse folder")
    export.add_argument("--output", required=True, help="gets one new folder per table")

    report = subparsers.add_parser(
        "report", help="compute a report over all input and write it as Parquet"
    )
    report.add_argument("name", choices=sorted(REPORTS), metavar="name")
    report.add_argument(
        "--inputs", required=True, help="folder with the topics and stored tables"
    )
    report.add_argument(
        "--output", required=True, help="a folder that does not exist yet"
    )

    dashboard = subparsers.add_parser(
        "dashboard", help="answer a question from the summary tables, as JSON lines"
    )
    dashboard.add_argument("question", choices=Dashboard.QUESTIONS)
    dashboard.add_argument("--root", required=True, help="warehouse folder")
    dashboard.add_argument(
        "--sales-from",
        choices=SALES_SOURCES,
        help="one source of sales; all by default",
    )
    day_group = dashboard.add_mutually_exclusive_group()
    day_group.add_argument("--day", type=int, help="yyyyMMdd; today by default")
    day_group.add_argument("--all-days", action="store_true")
    return parser


def _build_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    ordering = {
        "append_times": not options.sender_timestamps,
        "max_partitions": options.max_partitions,
    }
    inputs = Inputs(
        spark,
        options.inputs,
        options.database,
        kafka=(
            KafkaTopics(options.from_kafka, options.starting_offsets, **ordering)
            if options.from_kafka
            else None
        ),
        jdbc=JdbcTables(options.dictionary_jdbc) if options.dictionary_jdbc else None,
        rule_topic=options.rule_topic,
        batch_bytes=options.batch_bytes,
    )
    settings = Settings(
        **{setting.name: getattr(options, setting.name) for setting in fields(Settings)}
    )
    sinks = (
        options.to_kafka and KafkaSink(options.to_kafka),
        options.to_jdbc and JdbcSink(options.to_jdbc),
        options.to_console and ConsoleSink(),
    )
    return Warehouse(inputs, options.root, settings, tuple(filter(None, sinks)))


def _parse_job_parameters(
    assignments: Sequence[str],
) -> dict[str, dict[str, str | int]]:
    parameters = defaultdict(dict)
    for assignment in assignments:
        key, _, value = assignment.partition("=")
        job, _, name = key.partition(".")
        parameters[job][name] = int(value) if value.isdecimal() else value
    return parameters


def _print_rows(df: DataFrame) -> None:
    for (line,) in df.select(
        F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    ).toLocalIterator():
        print(line)


def _cmd_list() -> None:
    for title, entries in (("Jobs", JOBS), ("Reports", REPORTS)):
        print(f"{title}:")
        for name, entry in entries.items():
            print(f"  {name:38} {inspect.getdoc(entry).splitlines()[0]}")


def _cmd_run(spark: SparkSession, options: argparse.Namespace) -> None:
    jobs = resolve_jobs(
        _build_warehouse(spark, options),
        options.jobs,
        _parse_job_parameters(options.set),
    )
    for job in jobs:
        if job.is_running():
            print(f"{job.name} is already running")
    # Process the backlog layer by layer first, even in live mode, so no job runs far ahead of its dependencies.
    catch_up(jobs)
    if not options.live:
        _print_rows(count_output_rows(jobs))
    elif started := launch(jobs):
        try:
            spark.streams.awaitAnyTermination()
        finally:
            stop(started.values())


def _open_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """Open a warehouse for reading, with placeholder inputs."""
    return Warehouse(Inputs(spark, folder=""), root)


def _cmd_status(spark: SparkSession, options: argparse.Namespace) -> None:
    for job in resolve_jobs(_open_warehouse(spark, options.root), list(JOBS)):
        if job.folder.exists():
            batch_id, completed = job.last_batch() or (None, None)
            status = {
                "job": job.name,
                "running": job.is_running(),
                "last_batch": batch_id,
                "completed": completed,
            }
            status["rejected_messages"] = job.report(REJECTED).read().count()
            if dropped := job.dropped_rows():
                status["dropped_rows"] = dropped
            print(json.dumps(status, default=str))


def _cmd_superseded(spark: SparkSession, options: argparse.Namespace) -> None:
    for job in resolve_jobs(_open_warehouse(spark, options.root), list(JOBS)):
        for path in job.superseded():
            print(path)


def _cmd_export(spark: SparkSession, options: argparse.Namespace) -> None:
    for name, df in (
        JOBS[options.job](_open_warehouse(spark, options.root)).outputs().items()
    ):
        df.write.parquet(f"{options.output}/{folder_name(name)}")


def _cmd_report(spark: SparkSession, options: argparse.Namespace) -> None:
    REPORTS[options.name](spark, options.inputs).write.parquet(options.output)


def _cmd_dashboard(spark: SparkSession, options: argparse.Namespace) -> None:
    dashboard = Dashboard(
        spark, options.root, options.day, options.all_days, options.sales_from
    )
    _print_rows(getattr(dashboard, options.question)())


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        _cmd_list()
        return
    handlers = {
        "run": _cmd_run,
        "status": _cmd_status,
        "superseded": _cmd_superseded,
        "export": _cmd_export,
        "report": _cmd_report,
        "dashboard": _cmd_dashboard,
    }
    handlers[options.command](spark or build_session(), options)
