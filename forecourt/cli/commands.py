"""CLI commands, one per job. Each reads and writes the given paths and may return a summary to log."""

from __future__ import annotations

import inspect
from argparse import Namespace
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from forecourt import schemas
from forecourt.cli.options import (
    DATA,
    DATABASE_OPTIONS,
    LAKE,
    QUERY_PARAMETERS,
    RUN_DATE,
    RUN_TIME,
    SELECTION_OPTIONS,
    SOURCE,
    WAREHOUSE,
    Option,
    option,
    required_option,
)
from forecourt.functions.times import format_timestamp
from forecourt.plans.dashboard.feed import write_feed
from forecourt.plans.dashboard.page import HEAT_MAP_AXES, Selection, serve_page
from forecourt.plans.dashboard.snapshot import write_snapshot
from forecourt.plans.loading import memory, sink, staging
from forecourt.plans.market.price_stats import PriceStatistics
from forecourt.plans.production import appends, extracts, images, merges
from forecourt.plans.production.purge import purge_stale_listings
from forecourt.plans.production.queries import WAREHOUSE_TABLES
from forecourt.plans.quality.batches import merge_into_audit
from forecourt.plans.runs.daily import run_daily
from forecourt.plans.runs.nightly import run_nightly
from forecourt.plans.runs.refresh import FullRefresh
from forecourt.plans.runs.via_database import DatabaseStaging
from forecourt.plans.scrape import jobs
from forecourt.plans.scrape.cards import SITE
from forecourt.queries import QUERIES
from forecourt.sources.catalog import CatalogSchema, list_schemas
from forecourt.sources.database import DatabaseTable
from forecourt.sources.datasets import read_documents, read_table, stream_table
from forecourt.sources.lake import Lake
from forecourt.sources.views import live_views
from forecourt.storage.folders import Folder
from forecourt.storage.publishing import list_expired_versions, publish
from forecourt.storage.tables import PartitionedTable
from forecourt.storage.warehouse import Warehouse
from forecourt.streaming.queries import STREAMS


class Command(NamedTuple):
    run: Callable[[SparkSession, Namespace], str | None]
    options: tuple[Option, ...]


COMMANDS: dict[str, Command] = {}

_MAX_DISPLAY_ROWS = 1000
_IMPORTABLE_TABLES = [name for name in WAREHOUSE_TABLES if name != "batch_log"]


def command(*options: Option) -> Callable:
    """Register a function as a CLI command named after it, using its docstring as the help text."""

    def register(func: Callable) -> Callable:
        COMMANDS[func.__name__.replace("_", "-")] = Command(func, options)
        return func

    return register


@command(
    DATA,
    LAKE,
    RUN_TIME,
    option(
        "--layout",
        "drops per model and day, per day, or CSV",
        choices=("model", "day", "csv"),
        default="model",
    ),
    option("--site", "the address that advert links start with", default=SITE),
)
def scrape(spark: SparkSession, args: Namespace) -> str:
    """Parse a dataset's list_pages and detail_pages and write the listings to the lake."""
    pages = [
        read_documents(spark, args.data, name)
        for name in ("list_pages", "detail_pages")
    ]
    lake = Lake(spark, args.lake)
    if args.layout == "csv":
        return jobs.land_as_csv(*pages, lake, args.run_time, args.site)
    if args.layout == "day":
        return " ".join(jobs.land_by_day(*pages, lake, args.site))
    return " ".join(jobs.land_by_model(*pages, lake, args.run_time, args.site))


@command(LAKE, RUN_TIME)
def dump_json(spark: SparkSession, args: Namespace) -> str:
    """Dump the lake's raw rows as JSON Lines."""
    lake = Lake(spark, args.lake)
    return lake.land_json(lake.read_listings(), args.run_time)


@command(LAKE, WAREHOUSE)
def load_raw(spark: SparkSession, args: Namespace) -> str:
    """Load the whole lake into one table of string columns, regardless of the source column types."""
    return f"{staging.load_raw(Lake(spark, args.lake), Warehouse(spark, args.warehouse)).count()} rows"


@command(LAKE, WAREHOUSE, RUN_DATE, RUN_TIME)
def load_sink(spark: SparkSession, args: Namespace) -> str:
    """Append the run date's lake files to the sink."""
    lake_df = _read_run_date_listings(spark, args)
    return f"{sink.load_sink(lake_df, Warehouse(spark, args.warehouse), args.run_date, args.run_time)} rows"


@command(WAREHOUSE, RUN_DATE, RUN_TIME)
def pass_on_new(spark: SparkSession, args: Namespace) -> str:
    """Load the run date's sink rows into typed staging, skipping recently processed listings."""
    warehouse = Warehouse(spark, args.warehouse)
    return f"{sink.stage_new_listings(sink.read_sink_batch(warehouse, args.run_date), warehouse, args.run_time)} rows"


@command(WAREHOUSE, RUN_DATE)
def roll_memory(spark: SparkSession, args: Namespace) -> str:
    """Add the run date's sink listings to the deduplication state and expire entries older than a week."""
    warehouse = Warehouse(spark, args.warehouse)
    return f"{memory.roll_memory(sink.read_sink_batch(warehouse, args.run_date), warehouse)} adverts remembered"


@command(
    LAKE,
    WAREHOUSE,
    RUN_TIME,
    option("--csv", "load the CSV drops instead", action="store_true"),
)
def load_staging(spark: SparkSession, args: Namespace) -> str:
    """Incrementally load new lake files into staging."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.csv:
        return f"{staging.load_csv(Lake(spark, args.lake).read_csv_files(), warehouse, args.run_time)} rows"
    return f"{staging.load_lake(Lake(spark, args.lake), warehouse, args.run_time)} rows"


@command(
    WAREHOUSE,
    SOURCE,
    option("--daily", "one audited batch per processing day", action="store_true"),
)
def load_prod(spark: SparkSession, args: Namespace) -> str:
    """Deduplicate and cast staging rows, then append those missing from production."""
    warehouse = Warehouse(spark, args.warehouse)
    df = _read_source(warehouse.staging, args)
    row_count = (
        appends.load_prod_by_day(df, warehouse)
        if args.daily
        else appends.load_prod(df, warehouse).count()
    )
    return f"{row_count} rows"


@command(WAREHOUSE, SOURCE)
def list_unloaded(spark: SparkSession, args: Namespace) -> None:
    """Show daily counts of rows missing from production, such as those that arrived after their batch completed."""
    warehouse = Warehouse(spark, args.warehouse)
    counts_df = (
        appends.find_unloaded_rows(_read_source(warehouse.staging, args), warehouse)
        .groupBy("dim_processing_date")
        .count()
    )
    counts_df.orderBy("dim_processing_date").show(_MAX_DISPLAY_ROWS)


@command(
    WAREHOUSE,
    SOURCE,
    RUN_TIME,
    required_option("--key", "what has one row", choices=("listing", "day", "extract")),
)
def merge_prod(spark: SparkSession, args: Namespace) -> str:
    """Merge new staging rows into prod_by_listing or prod_by_day, or new typed staging rows into prod_by_extract."""
    warehouse = Warehouse(spark, args.warehouse)
    batch_id = format_timestamp(args.run_time)
    if args.key == "extract" and not args.source:
        return f"{extracts.load_pending_extracts(warehouse)} rows"
    if args.key == "extract":
        return f"{extracts.load_extracts(_read_source(warehouse.typed_staging, args), warehouse, batch_id)} rows"
    merge_fn = (
        merges.upsert_by_listing if args.key == "listing" else merges.merge_by_day
    )
    if args.source:
        merged_df = merge_fn(_read_source(warehouse.staging, args), warehouse, batch_id)
    else:
        merged_df = merges.merge_new_batches(merge_fn, warehouse, batch_id)
    action_counts = sorted(merged_df.groupBy("action").count().collect())
    return (
        ", ".join(f"{count} {action}" for action, count in action_counts)
        or "nothing new"
    )


@command(WAREHOUSE, SOURCE, RUN_TIME)
def load_images(spark: SparkSession, args: Namespace) -> str:
    """Load the images of staged listings into the image table."""
    warehouse = Warehouse(spark, args.warehouse)
    return f"{images.load_images(_read_source(warehouse.staging, args), warehouse, format_timestamp(args.run_time)).count()} added"


@command(
    WAREHOUSE,
    option("--keep-days", "how long an unseen advert is kept", type=int, default=90),
)
def purge(spark: SparkSession, args: Namespace) -> str:
    """Delete stale listings and their images from production."""
    purged = purge_stale_listings(Warehouse(spark, args.warehouse), args.keep_days)
    return (
        f"{purged.prod_rows} production rows and {purged.image_rows} photo rows deleted"
    )


@command(
    WAREHOUSE,
    required_option("--target", "the path that the dashboard reads"),
    option(
        "--single-file",
        "one plain file, for tables that fit one machine",
        action="store_true",
    ),
)
def snapshot(spark: SparkSession, args: Namespace) -> str:
    """Publish staging as the dashboard snapshot."""
    staging_df = Warehouse(spark, args.warehouse).staging.read()
    return (
        f"{write_snapshot(staging_df, args.target, single_file=args.single_file)} rows"
    )


@command(
    required_option("--snapshot", "the path of the published snapshot"),
    *SELECTION_OPTIONS,
    option("--axis", "what the heat map is drawn by", choices=HEAT_MAP_AXES),
)
def page(spark: SparkSession, args: Namespace) -> None:
    """Show every dashboard panel for the given filters."""
    filters = {
        name: value
        for name, value in vars(args).items()
        if name != "snapshot" and value is not None
    }
    for name, panel_df in serve_page(
        spark, args.snapshot, Selection(**filters)
    ).items():
        print(name)
        panel_df.show(_MAX_DISPLAY_ROWS, truncate=False)


@command(WAREHOUSE, required_option("--target", "the path that the front end reads"))
def feed(spark: SparkSession, args: Namespace) -> str:
    """Publish one JSON document per production listing, including its images."""
    warehouse = Warehouse(spark, args.warehouse)
    return f"{write_feed(warehouse.prod.read(), warehouse.images.read(), args.target)} documents"


@command(
    WAREHOUSE,
    option("statement", "a query in Spark SQL that names the warehouse's tables"),
    option(
        "--output",
        "store the whole result here as Parquet; without it the first rows are shown",
    ),
)
def sql(spark: SparkSession, args: Namespace) -> str | None:
    """Run a SQL query against the current state of the warehouse tables."""
    warehouse = Warehouse(spark, args.warehouse)
    if not warehouse.folder.exists():
        raise FileNotFoundError(f"there is no warehouse at {args.warehouse}")
    with live_views(
        warehouse,
        [name for name in warehouse.tables() if name in args.statement.lower()],
    ):
        result = spark.sql(args.statement)
        return (
            f"{publish(result, Folder(spark, args.output))} rows"
            if args.output
            else result.show(_MAX_DISPLAY_ROWS)
        )


@command(
    required_option("--folder", "a warehouse or lake"),
    option(
        "--keep",
        "how many replaced versions of each output are still wanted",
        type=int,
        default=1,
    ),
)
def list_expired(spark: SparkSession, args: Namespace) -> None:
    """List expired output versions that jobs no longer read, one path per line, for external cleanup."""
    for folder in list_expired_versions(Folder(spark, args.folder), args.keep):
        print(folder.path)


@command(WAREHOUSE, RUN_DATE)
def update_price_stats(spark: SparkSession, args: Namespace) -> str:
    """Merge the run date's sink rows into the stored price statistics, bootstrapping from staging if needed."""
    warehouse = Warehouse(spark, args.warehouse)
    statistics = PriceStatistics(warehouse)
    if not statistics.is_built():
        statistics.build(warehouse.staging.read())
    statistics.add(
        sink.read_sink_batch(warehouse, args.run_date), args.run_date.isoformat()
    )
    return f"{statistics.publish().count()} groups"


@command(DATA, WAREHOUSE, RUN_TIME)
def fold_audit(spark: SparkSession, args: Namespace) -> str:
    """Merge a dataset's batch_log into the audit table."""
    batch_log = read_table(spark, args.data, "batch_log")
    return f"{merge_into_audit(batch_log, Warehouse(spark, args.warehouse), format_timestamp(args.run_time))} audit rows"


@command(LAKE, WAREHOUSE, RUN_DATE, RUN_TIME)
def daily(spark: SparkSession, args: Namespace) -> str:
    """Run the daily pipeline from the run date's lake files to the sink, typed staging and prod_by_extract."""
    lake_df = _read_run_date_listings(spark, args)
    return f"{run_daily(lake_df, Warehouse(spark, args.warehouse), args.run_date, args.run_time)} new adverts"


@command(LAKE, WAREHOUSE, RUN_TIME)
def nightly(spark: SparkSession, args: Namespace) -> None:
    """Run the nightly pipeline from the lake to staging, production, the snapshot and the dashboard metrics."""
    run_nightly(
        Lake(spark, args.lake), Warehouse(spark, args.warehouse), args.run_time
    ).show()


@command(DATA, LAKE, WAREHOUSE, RUN_TIME)
def refresh(spark: SparkSession, args: Namespace) -> None:
    """Populate a new lake and warehouse from a dataset's pages, CSV files and seven-day deduplication state."""
    lake = Lake(spark, args.lake)
    warehouse = Warehouse(spark, args.warehouse)
    FullRefresh.of_dataset(args.data, lake, warehouse, args.run_time).run().show()


@command(
    option("name", "the table to keep current", choices=STREAMS),
    DATA,
    WAREHOUSE,
    option(
        "--every",
        "an interval such as '5 minutes'; without it, take what has landed and stop",
    ),
    option("--files-per-batch", "the most files in a micro-batch", type=int),
)
def stream(spark: SparkSession, args: Namespace) -> None:
    """Update a warehouse table by streaming new files from a lake, dataset or warehouse."""
    job = STREAMS[args.name](Warehouse(spark, args.warehouse))
    streams = (
        stream_table(spark, args.data, name, args.files_per_batch) for name in job.reads
    )
    job.start(*streams, every=args.every).awaitTermination()


@command(
    DATA,
    WAREHOUSE,
    option("tables", "the tables to copy", nargs="+", choices=_IMPORTABLE_TABLES),
)
def import_tables(spark: SparkSession, args: Namespace) -> str:
    """Copy a dataset's tables into the warehouse, skipping any that already exist."""
    tables = Warehouse(spark, args.warehouse).tables()
    missing = [name for name in args.tables if not tables[name].exists()]
    return ", ".join(
        f"{tables[name].fill(read_table(spark, args.data, name))} rows in {name}"
        for name in missing
    )


@command(
    required_option("--schema", "the schema's name in the catalog"),
    required_option("--folder", "where the schema keeps its tables"),
    option("--fill-from", "a dataset to create and fill the tables from"),
    option("--drop", "tables to drop first, if they exist", nargs="+", default=()),
)
def catalog(spark: SparkSession, args: Namespace) -> str:
    """Create, populate, drop and list tables in the Spark catalog."""
    schema = CatalogSchema(Folder(spark, args.folder), args.schema)
    for table in args.drop:
        schema.drop_table(table)
    if args.fill_from:
        schema.bootstrap(
            {name: read_table(spark, args.fill_from, name) for name in WAREHOUSE_TABLES}
        )
    return f"schemas {list_schemas(spark)}, tables {schema.list_tables()}"


@command(
    WAREHOUSE,
    RUN_DATE,
    *DATABASE_OPTIONS,
    option("--table", "the table to append to", default="daily_sink"),
)
def export_sink(spark: SparkSession, args: Namespace) -> str:
    """Atomically append the run date's sink rows to a database table."""
    table = DatabaseTable(
        spark, args.url, args.table, schemas.DAILY_SINK, properties=args.properties
    )
    return f"{table.append(sink.read_sink_batch(Warehouse(spark, args.warehouse), args.run_date))} rows"


@command(
    LAKE,
    WAREHOUSE,
    RUN_TIME,
    *DATABASE_OPTIONS,
    option("--table", "the staging table", default="staging_listings"),
    required_option("--target", "the path that the dashboard reads"),
)
def via_database(spark: SparkSession, args: Namespace) -> str:
    """Load new lake files into a database staging table and publish the snapshot from it."""
    table = DatabaseStaging(spark, args.url, args.table, args.properties)
    loaded_count = table.load(
        Lake(spark, args.lake), Warehouse(spark, args.warehouse), args.run_time
    )
    return f"{loaded_count} rows loaded, {table.publish(args.target)} published"


@command(
    option("name", "the query; the README lists them", choices=QUERIES, metavar="name"),
    DATA,
    option(
        "--output",
        "store the whole result here as Parquet; without it the first rows are shown",
    ),
    *QUERY_PARAMETERS,
)
def query(spark: SparkSession, args: Namespace) -> str | None:
    """Run a report, or dry-run a job in a temporary warehouse."""
    query_fn = QUERIES[args.name]
    provided_args = {
        name: value for name, value in vars(args).items() if value is not None
    }
    parameters = {
        name: provided_args[name]
        for name in provided_args.keys() - {"name", "data", "output"}
    }
    if unknown := parameters.keys() - inspect.signature(query_fn).parameters.keys():
        raise SystemExit(f"{args.name} does not take {', '.join(sorted(unknown))}")
    result = query_fn(spark, args.data, **parameters)
    return (
        f"{publish(result, Folder(spark, args.output))} rows"
        if args.output
        else result.show()
    )


def _read_run_date_listings(spark: SparkSession, args: Namespace) -> DataFrame:
    return Lake(spark, args.lake).read_listings(
        col("file_path").contains(f"{args.run_date:%Y%m%d}")
    )


def _read_source(table: PartitionedTable, args: Namespace) -> DataFrame:
    return (
        table.folder.spark.read.schema(table.schema).parquet(args.source)
        if args.source
        else table.read()
    )
