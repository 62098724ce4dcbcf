"""Readers for datasets: directories with one ``<name>.parquet`` file or subdirectory per table.

A lake or warehouse root can also be read as a dataset for the tables it contains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt import schemas
from forecourt.sources.lake import Lake
from forecourt.storage.folders import Folder
from forecourt.storage.warehouse import Warehouse

TABLES = {
    "search_sources": schemas.SEARCH_SOURCES,
    "state_regions": schemas.STATE_REGIONS,
    "list_pages": schemas.LIST_PAGES,
    "detail_pages": schemas.DETAIL_PAGES,
    "csv_drops": schemas.CSV_DROPS,
    "lake_listings": schemas.LAKE_LISTINGS,
    "daily_sink": schemas.DAILY_SINK,
    "staging_listings": schemas.STAGING,
    "prod_listings": schemas.PROD,
    "recent_listings": schemas.RECENT_LISTINGS,
    "listing_images": schemas.LISTING_IMAGES,
    "batch_log": schemas.AUDIT,
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the `TABLES` with its declared schema."""
    path = f"{data_dir}/{table_name}.parquet"
    if Folder(spark, path).exists():
        return spark.read.schema(TABLES[table_name]).parquet(path)
    if table_name == "lake_listings":
        return Lake(spark, data_dir).read_listings().select(*TABLES[table_name].names)
    if table_name == "csv_drops":
        return Lake(spark, data_dir).read_csv_files().select(*TABLES[table_name].names)
    table = Warehouse(spark, data_dir).tables().get(table_name)
    if table is None or not table.exists():
        raise FileNotFoundError(f"{data_dir} has no table {table_name}")
    return table.read()


def read_documents(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table of pages or whole files, repartitioning it if there are too few splits to use all cores.

    This text compresses so well that one row group can take minutes to parse. Large tables already
    have enough input splits and are never shuffled.
    """
    df = read_table(spark, data_dir, table_name)
    parallelism = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() > parallelism or len(df.inputFiles()) >= parallelism:
        return df
    return df.repartition(parallelism, df.columns[0])


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read an append-only table from `TABLES` as a file stream.

    For a lake root, the stream contains file metadata instead of listings, as column types can vary by file.
    """
    is_in_dataset = Folder(spark, f"{data_dir}/{table_name}.parquet").exists()
    if table_name == "lake_listings" and not is_in_dataset:
        return Lake(spark, data_dir).stream_files(files_per_batch)
    reader = spark.readStream.schema(TABLES[table_name]).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source rejects a path to a single file, but accepts a glob that matches one.
    return reader.parquet(
        f"{data_dir}/{{{table_name}.parquet}}"
        if is_in_dataset
        else f"{data_dir}/{table_name}"
    )


def create_temp_warehouse(
    spark: SparkSession, data_dir: str, *table_names: str
) -> Warehouse:
    """Create a temporary warehouse with ``table_names`` seeded from the dataset, without copying or modifying it."""
    warehouse = Warehouse.temporary(spark)
    for table_name in table_names:
        warehouse.tables()[table_name].start_from(
            read_table(spark, data_dir, table_name)
        )
    return warehouse
