"""Command-line interface: ``python -m orderloom <command>``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from orderloom.catalog import TOPICS, get_all_queries, get_topic_queries
from orderloom.feeds import FEEDS, Feed
from orderloom.incremental.arrivals import load_arrivals
from orderloom.incremental.compaction import compact_months
from orderloom.incremental.merge import merge_changes
from orderloom.operators.profiling import table_counts
from orderloom.plans.job import headline_reports, read_deliveries, run_job
from orderloom.plans.landing import delivered_files, extract
from orderloom.plans.quarantine import quarantine_report_with_lineage, violation_report
from orderloom.plans.refresh import refresh
from orderloom.plans.sales import Sales
from orderloom.quality.raw_profiles import PROFILES, profile_raw_layer
from orderloom.runtime.session import build_session
from orderloom.sources.extracts import read_all_changes, read_extract
from orderloom.sources.views import create_views
from orderloom.sources.warehouse import Warehouse
from orderloom.tables import HELD_LINES, SALES_TABLES

MAX_DISPLAY_ROWS = 50


def job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Rebuild a warehouse from a directory of CSV files and run both headline reports."""
    return run_job(spark, options.input, options.warehouse, dict(options.feed))


def land(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Reset a warehouse, ingest a directory of CSV files into its raw layer, and list the files."""
    deliveries = read_deliveries(spark, options.input, dict(options.feed))
    extract(Warehouse(spark, options.warehouse), deliveries)
    return files(spark, options)


def files(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """List every file delivered to a warehouse with its load status, rejected files first."""
    files_df = delivered_files(Warehouse(spark, options.warehouse).snapshot())
    return files_df.orderBy(files_df.status == "landed", "file_id")


def profile(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a profile or check on the raw layer of a warehouse."""
    return profile_raw_layer(Warehouse(spark, options.warehouse), options.check)


def reload(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Refresh the five sales tables from an extract directory and return the audit log."""
    warehouse = Warehouse(spark, options.warehouse, by_month=True)
    raw_tables = read_extract(spark, options.input)
    audit_df = refresh(
        warehouse, raw_tables, strict=options.strict, run_id=options.run_id
    )
    if not audit_df.filter("NOT committed").isEmpty():
        audit_df.orderBy("step").show(truncate=False)
        raise SystemExit("Nothing was published; the command 'violations' says why.")
    return audit_df.orderBy("step")


def append(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Append the headers and lines that have landed since the last load."""
    warehouse = Warehouse(spark, options.warehouse, by_month=True)
    load_arrivals(warehouse, read_extract(spark, options.input))
    return _get_row_counts(warehouse)


def merge(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Apply the product, header and line change feeds from an extract directory."""
    warehouse = Warehouse(spark, options.warehouse, by_month=True)
    merge_changes(warehouse, read_all_changes(spark, options.input))
    return _get_row_counts(warehouse)


def compact(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Compact the small files in each order month partition of the fact table."""
    warehouse = Warehouse(spark, options.warehouse)
    compact_months(warehouse)
    return _get_row_counts(warehouse)


def report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run both headline reports on a warehouse."""
    return headline_reports(
        Sales.published(Warehouse(spark, options.warehouse).snapshot())
    )


def quarantine(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """List a warehouse's rejected and held rows with their source files and records."""
    return quarantine_report_with_lineage(
        Warehouse(spark, options.warehouse).snapshot()
    )


def violations(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """List the rows that blocked the last strict reload from publishing."""
    return violation_report(Warehouse(spark, options.warehouse).snapshot())


def sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a Spark SQL statement on the tables of a warehouse."""
    create_views(Warehouse(spark, options.warehouse).snapshot())
    return spark.sql(options.statement)


def query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a named query on an extract directory (see 'list' for the available queries)."""
    return get_all_queries()[options.name](spark, options.input)


def _feed_pattern(text: str) -> tuple[str, Feed]:
    feeds, (name, _, pattern) = {feed.name: feed for feed in FEEDS}, text.partition("=")
    if name not in feeds or not pattern:
        raise argparse.ArgumentTypeError(
            f"expected FEED=PATTERN with one of {', '.join(feeds)}"
        )
    return pattern, feeds[name]


_ARGUMENTS = {
    "check": {
        "nargs": "?",
        "default": "overview",
        "choices": PROFILES,
        "metavar": "check",
        "help": f"one of {', '.join(PROFILES)}",
    },
    "--feed": {
        "action": "append",
        "default": [],
        "type": _feed_pattern,
        "metavar": "FEED=PATTERN",
        "help": "load the files that match into this feed, as in products='items/*.txt'",
    },
    "name": {
        "choices": get_all_queries(),
        "metavar": "name",
        "help": "the query to run",
    },
    "input": {"help": "the folder to read"},
    "warehouse": {"help": "the root folder of the warehouse"},
    "statement": {"help": "for example: SELECT count(*) FROM publish.publish_orders"},
    "--strict": {
        "action": "store_true",
        "help": "publish nothing if any row is refused",
    },
    "--run-id": {"help": "repeat the id of a stopped run to resume it"},
    "--output": {
        "help": f"a new folder for the whole result; otherwise {MAX_DISPLAY_ROWS} rows show"
    },
}
_COMMANDS = {
    job: ["input", "warehouse", "--feed"],
    land: ["input", "warehouse", "--feed"],
    files: ["warehouse"],
    profile: ["warehouse", "check"],
    reload: ["input", "warehouse", "--strict", "--run-id"],
    append: ["input", "warehouse"],
    merge: ["input", "warehouse"],
    compact: ["warehouse"],
    report: ["warehouse"],
    quarantine: ["warehouse"],
    violations: ["warehouse"],
    sql: ["warehouse", "statement"],
    query: ["name", "input"],
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for topic in TOPICS:
            print(topic)
            for name, query_fn in get_topic_queries(topic).items():
                print(f"  {name:30}{inspect.getdoc(query_fn)}")
        return
    result_df = options.run(build_session(), options)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(MAX_DISPLAY_ROWS, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="orderloom", description="Sales analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="Name and describe every query.")
    for handler, arguments in _COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in (*arguments, "--output"):
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def _get_row_counts(warehouse: Warehouse) -> DataFrame:
    snapshot = warehouse.snapshot()
    return table_counts(
        {table.name: snapshot.read(table) for table in (*SALES_TABLES, HELD_LINES)}
    )
