"""Command-line interface for running ingestion and jobs, and querying and maintaining tables."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from types import UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from freshet import plans
from freshet.runtime import build_session
from freshet.schemas import ORDER_TOPIC
from freshet.sinks import maintenance
from freshet.sinks.table import Table
from freshet.sources.kafka import KafkaBroker
from freshet.sources.subscription import DEFAULT_BATCH_CAP, Subscription
from freshet.sources.topic_folder import TopicFolder
from freshet.streaming.ingest import CLEAN_ORDERS, RAW_ORDERS, Destination, Ingest
from freshet.streaming.job import DEFAULT_TRIGGER_SECONDS

_SETTING_PARSERS: dict[type, Callable[[str], object]] = {
    bool: json.loads,
    Mapping: json.loads,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return jobs by name: the public functions in `freshet.plans` taking `spark, data_dir`."""
    jobs_by_name = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            leading_params = list(inspect.signature(function).parameters)[:2]
            is_public = function.__module__ == module_info.name and not name.startswith(
                "_"
            )
            if is_public and leading_params == ["spark", "data_dir"]:
                jobs_by_name[name] = function
    return dict(sorted(jobs_by_name.items()))


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("freshet").setLevel(logging.INFO)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="freshet",
        description=__doc__,
        epilog="@FILE stands for the arguments in FILE, one per line.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    ingest = add_command("ingest", _ingest)
    source = ingest.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--kafka", metavar="SERVERS", help="bootstrap servers of a Kafka cluster"
    )
    source.add_argument(
        "--topic-folder", metavar="PATH", help="Parquet files of messages"
    )
    ingest.add_argument(
        "--kafka-option", type=_pair, action="append", default=[], metavar="K=V"
    )
    ingest.add_argument("--topics", default=ORDER_TOPIC, help="separated by commas")
    ingest.add_argument(
        "--start",
        type=_start,
        default="latest",
        help="latest, earliest, ISO time or JSON offsets",
    )
    ingest.add_argument(
        "--batch-cap", type=int, default=DEFAULT_BATCH_CAP, help="0 for no cap"
    )
    ingest.add_argument("--tolerate-data-loss", action="store_true")
    ingest.add_argument(
        "--table", required=True, help="a folder, or with --provider a table name"
    )
    ingest.add_argument("--provider", help="format of a catalog table, such as iceberg")
    ingest.add_argument(
        "--name", help="a catalog name by which SQL reads a table in a folder"
    )
    ingest.add_argument(
        "--table-property", type=_pair, action="append", default=[], metavar="K=V"
    )
    ingest.add_argument(
        "--mode", choices=["upsert", "overwrite_partitions"], default="upsert"
    )
    ingest.add_argument(
        "--raw", action="store_true", help="neither trim nor validate the orders"
    )
    ingest.add_argument(
        "--quarantine", metavar="PATH", help="table for rejected messages"
    )
    ingest.add_argument("--checkpoint", required=True, metavar="PATH")
    ingest.add_argument(
        "--trigger", type=float, default=DEFAULT_TRIGGER_SECONDS, metavar="SECONDS"
    )
    ingest.add_argument(
        "--drain", action="store_true", help="stop when the backlog is done"
    )
    ingest.add_argument("--timeout", type=float, metavar="SECONDS")

    add_command("jobs", _list_jobs)

    run = add_command("run", _run_job)
    run.add_argument("job", choices=jobs(), metavar="JOB")
    run.add_argument("data_dir", help="folder with the feed's tables")
    run.add_argument("settings", type=_pair, nargs="*", metavar="NAME=VALUE")

    sql = add_command("sql", _run_sql)
    sql.add_argument("statement")
    sql.add_argument("tables", type=_pair, nargs="*", metavar="NAME=PATH")

    for result_parser in (run, sql):
        result_parser.add_argument(
            "--output", metavar="PATH", help="new folder for the whole result"
        )

    table = add_command("table", _maintain)
    table.add_argument("action", choices=["history", "compact"])
    table.add_argument("path")
    return parser


def _pair(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE: {text}")
    return key, value


def _start(text: str):
    if text in ("latest", "earliest"):
        return text
    return json.loads(text) if text.startswith("{") else datetime.fromisoformat(text)


def _ingest(options: argparse.Namespace) -> None:
    """Stream JSON orders from topics into a table of current orders."""
    spark = build_session()
    if options.kafka:
        broker = KafkaBroker(spark, options.kafka, dict(options.kafka_option))
    else:
        broker = TopicFolder(spark, options.topic_folder)
    subscription = Subscription(
        topics=tuple(options.topics.split(",")),
        start=options.start,
        batch_cap=options.batch_cap or None,
        fail_on_data_loss=not options.tolerate_data_loss,
    )
    destination = Destination(
        options.table,
        options.checkpoint,
        options.mode,
        options.quarantine,
        options.provider,
        options.name,
        dict(options.table_property),
    )
    feed = RAW_ORDERS if options.raw else CLEAN_ORDERS
    ingest = Ingest.from_topics(spark, broker, subscription, feed, destination)
    ingest.run(None if options.drain else options.trigger, options.timeout)


def _list_jobs(_: argparse.Namespace) -> None:
    """List the available jobs with their descriptions and settings."""
    entries = []
    for name, job in jobs().items():
        usage = " ".join(
            [name, *(f"[{setting}=]" for setting in _get_setting_parsers(job))]
        )
        entries.append(f"{usage}\n    {inspect.getdoc(job).splitlines()[0]}\n")
    print("".join(entries), end="")


def _get_setting_parsers(job: Callable) -> dict[str, Callable[[str], object]]:
    """Map each job setting to the function that parses its value from a string."""
    parsers = {}
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        param_type = parameter.annotation
        param_type = (
            get_args(param_type)[0] if isinstance(param_type, UnionType) else param_type
        )
        parsers[parameter.name] = _SETTING_PARSERS.get(
            get_origin(param_type) or param_type, str
        )
    return parsers


def _run_job(options: argparse.Namespace) -> None:
    """Run one job over the tables of an order feed."""
    job = jobs()[options.job]
    parsers, settings = _get_setting_parsers(job), {}
    for name, raw_value in options.settings:
        if name not in parsers:
            raise SystemExit(f"{options.job} has no setting {name}")
        settings[name] = parsers[name](raw_value)
    _write_or_show(job(build_session(), options.data_dir, **settings), options.output)


def _run_sql(options: argparse.Namespace) -> None:
    """Run Spark SQL against catalog tables and any tables specified by path."""
    spark = build_session()
    for name, path in options.tables:
        Table(spark, path).read().createOrReplaceTempView(name)
    _write_or_show(spark.sql(options.statement), options.output)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show()


def _maintain(options: argparse.Namespace) -> None:
    """Show a table's history, or compact it."""
    table = Table(build_session(), options.path)
    if options.action == "compact":
        maintenance.compact(table)
        return
    for version in map(table.version, range(table.refresh().number + 1)):
        print(
            version.number,
            version.committed_at.isoformat(),
            version.operation,
            sep="\t",
        )
