"""The command line. Each command is one Spark application, for a scheduler or a person to start."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from revlake import DataError
from revlake.catalog import PACKAGES, get_named_queries, get_package_queries
from revlake.domain import CUSTOMERS, DATE_FORMATS, FEEDBACKS, SOURCES, SUBSCRIPTIONS
from revlake.functions.parsing import date_format
from revlake.incremental.customer_history import CustomerHistory
from revlake.incremental.daily_mrr import DailyMrr
from revlake.incremental.subscriptions import CurrentSubscriptions
from revlake.landing.load import REJECTED_FILES_TABLE, load_deliveries, validate_files
from revlake.landing.merge import IncrementalLayers
from revlake.layers.tables import StoredLayers
from revlake.plans import refresh
from revlake.plans.analysis import save_reports
from revlake.plans.control_totals import compute_control_totals, summarize_refresh
from revlake.plans.differences import diff_snapshots
from revlake.quality.checks import OnError
from revlake.run import Run
from revlake.session import build_session
from revlake.sources.csv_export import RECORD_NO
from revlake.sources.extracts import (
    LANDING_SCHEMA,
    raw_schema,
    read_exports,
    read_landing_files,
    read_updates,
    updates_schema,
)
from revlake.sources.warehouse import Warehouse
from revlake.streaming.active_mrr import ActiveMrr, union_change_streams
from revlake.streaming.complaint_alerts import ComplaintAlerts
from revlake.streaming.complaint_episodes import ComplaintEpisodes
from revlake.streaming.feedbacks import CurrentFeedbacks
from revlake.streaming.job import read_inbox
from revlake.streaming.landing import LandingIngest
from revlake.streaming.quality_monitor import QualityMonitor

log = logging.getLogger(__name__)

_SOURCES = {source.name: source for source in SOURCES}
_STREAMS = ("landing", "feedbacks", "alerts", "episodes", "quality", "active-mrr")


def main(arguments: Sequence[str] | None = None) -> int:
    """Run a command. The exit status is 1 if the data stopped it."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    if options.command == "list":
        _list_queries()
        return 0
    if options.command == "query":
        accepted = inspect.signature(get_named_queries()[options.name]).parameters
        for name in _query_options(options).keys() - accepted.keys():
            parser.error(f"{options.name} takes no --{name.replace('_', '-')}")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("revlake").setLevel(logging.INFO)
    try:
        _output_result(options.run(build_session(), options), options)
    except (DataError, AnalysisException) as refusal:
        log.error("Stopped: %s", refusal)
        return 1
    return 0


def _output_result(result: DataFrame, options: argparse.Namespace) -> None:
    """Write or print a result. SQL and rankings bring their own order; anything else is printed sorted."""
    if options.output:
        result.write.parquet(options.output)
        return
    has_order = options.command == "sql" or "position" in result.columns
    sortable = [
        name for name, data_type in result.dtypes if not data_type.startswith("map")
    ]
    (result if has_order else result.orderBy(sortable)).show(options.rows, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="revlake", description="Subscription analytics on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the named queries.")

    def command(run, *positionals: str, dated: bool = False) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        for name in positionals:
            added.add_argument(name)
        if dated:
            added.add_argument(
                "--as-of",
                type=date.fromisoformat,
                help="the reporting date, as YYYY-MM-DD",
            )
        added.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        added.add_argument(
            "--rows",
            type=int,
            default=40,
            help="without --output, print this many rows",
        )
        return added

    daily = command(_refresh, "source_dir", "warehouse", dated=True)
    ingest = command(_ingest, "source_dir", "warehouse", dated=True)
    transform = command(_transform, "warehouse", dated=True)
    land = command(_land, "data_dir", "warehouse")
    ingest.add_argument("source", choices=_SOURCES)
    for job in (daily, ingest, transform):
        job.add_argument("--run-id", help="give an earlier id again to resume that run")
    for job in (daily, ingest, land):
        job.add_argument(
            "--on-error", type=OnError, choices=list(OnError), default=OnError.RAISE
        )
    for job in (daily, transform):
        job.add_argument(
            "--repair-customer-ids",
            action="store_true",
            help="read 'CUST_1' in feedback as 'CUST-1'",
        )
        job.add_argument(
            "--date-formats",
            nargs="+",
            type=date_format,
            default=DATE_FORMATS,
            help="such as 'dd/MM/yyyy HH:mm:ss'",
        )
    for job in (daily, ingest):
        job.add_argument(
            "--null-markers",
            nargs="*",
            help="the values that mean 'missing', besides an empty field",
        )

    command(_reports, "warehouse")
    command(_sql, "warehouse", "text")
    command(_merge, "data_dir", "warehouse")
    command(_absorb, "data_dir", "warehouse", dated=True)
    command(_diff, "earlier", "later")
    command(_unused, "warehouse")

    stream = command(_stream, "inbox", "warehouse", dated=True)
    stream.add_argument("job", choices=_STREAMS)
    stream.add_argument(
        "--source",
        choices=_SOURCES,
        default=SUBSCRIPTIONS.name,
        help="whose files 'landing' loads",
    )
    stream.add_argument(
        "--every",
        help="keep running at this interval, such as '1 minute'; else drain and stop",
    )
    stream.add_argument("--files-per-batch", type=int)

    query = command(_query, dated=True)
    query.add_argument("name", choices=get_named_queries(), metavar="name")
    query.add_argument("data_dir")
    query.add_argument(
        "--destination", help="the warehouse for the tables that the query stores"
    )
    return parser


def _list_queries() -> None:
    for package in PACKAGES:
        print(package)
        for name, query in get_package_queries(package).items():
            print(f"  {name:30}{query.__doc__}")


def _refresh(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load, validate and transform the three CSV exports: the daily run."""
    warehouse = Warehouse(spark, options.warehouse)
    refresh.full_refresh(
        options.source_dir,
        warehouse,
        options.as_of,
        options.run_id,
        options.on_error,
        repair_customer_ids=options.repair_customer_ids,
        null_markers=options.null_markers,
        date_formats=options.date_formats,
    )
    return summarize_refresh(warehouse)


def _ingest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load one CSV export into bronze and validate it."""
    warehouse = Warehouse(spark, options.warehouse)
    run = Run.start(options.as_of, options.run_id)
    source = _SOURCES[options.source]
    return refresh.ingest(
        options.source_dir,
        warehouse,
        source,
        run,
        options.on_error,
        options.null_markers,
    )


def _transform(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Rebuild silver and gold from the stored bronze tables."""
    warehouse = Warehouse(spark, options.warehouse)
    loaded = {source: warehouse.read(source.bronze_table) for source in SOURCES}
    run = refresh.begin_attempt(warehouse, Run.start(options.as_of, options.run_id))
    refresh.transform(
        loaded,
        warehouse,
        run,
        RECORD_NO,
        options.repair_customer_ids,
        options.date_formats,
    )
    return compute_control_totals(warehouse)


def _reports(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Save the fourteen standard reports."""
    return save_reports(Warehouse(spark, options.warehouse))


def _sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run Spark SQL over the warehouse's tables."""
    return Warehouse(spark, options.warehouse).sql(options.text)


def _land(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load the delivered CSV files into a bronze table per source, and list those that were refused."""
    warehouse = Warehouse(spark, options.warehouse)
    files = read_landing_files(spark, options.data_dir)
    run = Run.start()
    if options.on_error is OnError.RAISE:
        validate_files(warehouse, files, run)
    load_deliveries(warehouse, files, run)
    return warehouse.read(REJECTED_FILES_TABLE)


def _absorb(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Merge new delivered files into silver tables that start from the exports, and rebuild gold from those."""
    warehouse = Warehouse(spark, options.warehouse)
    seeded_on = (
        StoredLayers(warehouse).as_of
        if warehouse.exists(CUSTOMERS.silver_table)
        else None
    )
    layers = IncrementalLayers(
        warehouse, Run.daily(Run.start(options.as_of or seeded_on).as_of)
    )
    if not layers.is_seeded():
        layers.seed(read_exports(spark, options.data_dir))
    layers.load(read_landing_files(spark, options.data_dir))
    layers.publish()
    return layers.summary()


def _diff(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """List the customers and subscriptions that differ between two refreshed warehouses."""
    return diff_snapshots(
        *(
            StoredLayers(Warehouse(spark, root))
            for root in (options.earlier, options.later)
        )
    )


def _unused(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """List the folders of replaced table versions and broken writes, which a retention job may remove."""
    warehouse = Warehouse(spark, options.warehouse)
    folders = [
        (name, folder)
        for name in warehouse.tables()
        for folder in warehouse.unused_folders(name)
    ]
    return spark.createDataFrame(folders, "table_name string, folder string")


def _merge(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Apply new deliveries of changes to the current subscriptions, the customer history and the daily revenue."""
    warehouse = Warehouse(spark, options.warehouse)
    layers = StoredLayers(warehouse)
    subscriptions = CurrentSubscriptions(warehouse)
    history = CustomerHistory(warehouse)
    revenue = DailyMrr(warehouse)
    if not subscriptions.is_seeded():
        subscriptions.seed(layers.subscriptions)
    if not history.is_seeded():
        history.seed(layers.customers)
    if not revenue.is_seeded():
        revenue.seed(layers.customers, layers.subscriptions)

    customer_updates = read_updates(spark, options.data_dir, CUSTOMERS)
    subscription_updates = read_updates(spark, options.data_dir, SUBSCRIPTIONS)
    subscriptions.catch_up(subscription_updates)
    history.catch_up(customer_updates)
    revenue.publish(customer_updates, subscription_updates)
    return revenue.read()


def _stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Keep a table current from the Parquet files that arrive in the inbox's folders."""
    warehouse = Warehouse(spark, options.warehouse)
    schemas = {
        "landing_files": LANDING_SCHEMA,
        "raw_feedbacks": raw_schema(FEEDBACKS),
        "customer_updates": updates_schema(CUSTOMERS),
        "subscription_updates": updates_schema(SUBSCRIPTIONS),
    }

    def arrivals(folder: str) -> DataFrame:
        return read_inbox(
            spark, f"{options.inbox}/{folder}", schemas[folder], options.files_per_batch
        )

    if options.job == "landing":
        job = LandingIngest(warehouse, _SOURCES[options.source])
        stream = arrivals("landing_files")
    elif options.job == "feedbacks":
        job = CurrentFeedbacks(warehouse)
        stream = arrivals("raw_feedbacks")
    elif options.job == "alerts":
        job = ComplaintAlerts(warehouse, StoredLayers(warehouse).customers)
        stream = arrivals("raw_feedbacks")
    elif options.job == "episodes":
        job = ComplaintEpisodes(warehouse)
        stream = arrivals("raw_feedbacks")
    elif options.job == "quality":
        job = QualityMonitor(warehouse)
        stream = arrivals("subscription_updates")
    else:
        layers = StoredLayers(warehouse)
        job = ActiveMrr(warehouse, options.as_of)
        job.seed(layers.customers, layers.subscriptions)
        stream = union_change_streams(
            arrivals("customer_updates"), arrivals("subscription_updates")
        )
    job.catch_up(stream)
    if options.every:
        job.start(stream, options.every).awaitTermination()
    return job.read()


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a named query."""
    return get_named_queries()[options.name](
        spark, options.data_dir, **_query_options(options)
    )


def _query_options(options: argparse.Namespace) -> dict[str, object]:
    given = {"as_of": options.as_of, "destination": options.destination}
    return {name: value for name, value in given.items() if value is not None}
