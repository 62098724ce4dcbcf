"""The data lake: raw drops under ``raw/listings/`` of a root folder.

A drop, such as ``myvi_20250314.parquet``, is one file or, where Spark wrote it, a folder of part
files. Either way its rows carry the drop's path from the root as ``file_path``. They also name the
file itself by its ``uri``, and as a ``part`` that changes whenever the drop is landed again.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import reduce
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    lower,
    regexp_replace,
    regexp_substr,
    replace,
    right,
    substring_index,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    StructField,
    StructType,
)

from forecourt import schemas
from forecourt.functions.images import from_quoted_list, to_quoted_list
from forecourt.functions.text import is_full_match
from forecourt.functions.times import parse_date_stamp, format_timestamp
from forecourt.operators.columns import create_empty_df
from forecourt.storage.folders import Folder
from forecourt.storage.publishing import (
    OUTGOING,
    list_pending_replacements,
    resolve_published_folder,
    publish,
    publish_partitions,
)
from forecourt.storage.scratch import scratch_folder

PREFIX = "raw/listings/"
LISTINGS_WITH_PARTS = StructType([*schemas.LAKE_LISTINGS, *schemas.layout("part uri")])

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp_ltz, length long, content binary"
)
# Keep CSV files small, because `Lake.read_csv_files` loads each file as a single value.
_RECORDS_PER_CSV_FILE = 5000
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def has_suffix(suffix: str) -> Column:
    """Check whether ``file_path`` ends with ``suffix``, ignoring case."""
    return is_full_match(
        right("file_path", lit(len(suffix))), f"(?i){re.escape(suffix)}"
    )


def is_lake_file() -> Column:
    """Check whether ``file_path`` is a Parquet drop under the lake prefix, including subdirectories."""
    return col("file_path").startswith(PREFIX) & has_suffix(".parquet")


def file_name() -> Column:
    """Return the basename of ``file_path``."""
    return substring_index("file_path", "/", -1)


def file_model() -> Column:
    """Return the lowercased file name before the first underscore, or null if it has no underscore."""
    return when(file_name().contains("_"), lower(substring_index(file_name(), "_", 1)))


def file_date() -> Column:
    """Parse the first eight consecutive digits of the file name as a date; null if missing or invalid."""
    return parse_date_stamp(regexp_substr(file_name(), lit("[0-9]{8}")))


class Lake:
    """Reads and writes the file drops under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root)
        self.drops = self.root / PREFIX.rstrip("/")

    @classmethod
    def temporary(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in the shared scratch directory, retained until the application ends."""
        return cls(spark, scratch_folder(spark, "lake").path)

    def list_files(self) -> DataFrame:
        """Return ``file_path``, ``landed_at``, ``part`` and ``uri`` for each Parquet file without opening it."""
        return self._files(".parquet").select(*self._origin(".parquet"))

    def read_listings(self, file_filter: Column | None = None) -> DataFrame:
        """Read all Parquet drops, or only the files matching ``file_filter``, a predicate on `list_files`.

        Column types can vary between drops. Numbers are cast to strings without scientific notation;
        nulls, NaNs and missing columns become null.
        """
        files_df = (
            self.list_files()
            if file_filter is None
            else self.list_files().filter(file_filter)
        )
        files_by_drop = defaultdict(list)
        files_by_schema = defaultdict(list)
        # This collects one row per file, no more than Spark's own file index already holds on the driver.
        for file_path, uri in files_df.select("file_path", "uri").collect():
            files_by_drop[file_path].append(Folder(self.spark, unquote(uri)))
        with ThreadPoolExecutor() as pool:
            for schema, files in zip(
                pool.map(
                    _read_footer_schema, (files[0] for files in files_by_drop.values())
                ),
                files_by_drop.values(),
            ):
                files_by_schema[schema] += files
        scans = (
            self._scan(files, is_readable=schema is not None)
            for schema, files in files_by_schema.items()
        )
        return reduce(
            DataFrame.union, scans, create_empty_df(self.spark, LISTINGS_WITH_PARTS)
        )

    def stream_files(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream the `list_files` metadata of arriving files, with the ``lake_root`` to read them from."""
        # A file missing at read time has been overwritten, and its replacement arrives later in the stream.
        reader = self.spark.readStream.options(
            ignoreMissingFiles=True, **_file_discovery_options(".parquet")
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        files_df = reader.load(self.drops.path, "binaryFile", _BINARY_FILE_SCHEMA)
        return files_df.select(
            *self._origin(".parquet"), lit(self.root.path).alias("lake_root")
        )

    def read_csv_files(self) -> DataFrame:
        """Read the full text of each CSV file into one row with the columns of ``csv_drops``."""
        file_id = xxhash64("path").alias("file_id")
        content = col("content").cast("string").alias("content")
        return self._files(".csv").select(file_id, *self._origin(".csv"), content)

    def land_listings(self, listings_df: DataFrame, drop_name: Column) -> Sequence[str]:
        """Write raw listings as one Parquet drop per ``drop_name``, overwriting only those, and return their names."""
        self.drops.create()
        output_df = listings_df.select(
            *schemas.RAW_LISTING.names, drop_name.alias("drop_name")
        )
        return publish_partitions(output_df, "drop_name", self.drops)

    def land_csv(self, listings_df: DataFrame, run_time: datetime) -> str:
        """Write listings in the legacy schema as a CSV drop named after ``run_time``, and return its name."""
        name = f"data_{format_timestamp(run_time)}.csv"
        csv_df = listings_df.select(*schemas.CSV_LISTING.names).withColumn(
            "image", to_quoted_list("image")
        )
        publish(
            csv_df,
            self.drops / name,
            "csv",
            maxRecordsPerFile=_RECORDS_PER_CSV_FILE,
            **_CSV_OPTIONS,
        )
        return name

    def read_csv(self, name: str) -> DataFrame:
        """Read the listings from a drop written by `land_csv`."""
        reader = self.spark.read.schema(
            schemas.layout(" ".join(schemas.CSV_LISTING.names))
        )
        csv_df = reader.options(multiLine=True, mode="FAILFAST", **_CSV_OPTIONS).csv(
            resolve_published_folder(self.drops / name).path
        )
        return csv_df.withColumn("image", from_quoted_list("image"))

    def land_json(self, listings_df: DataFrame, run_time: datetime) -> str:
        """Write raw listings to a UTF-8 JSON Lines export named after ``run_time``, and return its name."""
        name = f"data_{format_timestamp(run_time)}.json"
        publish(
            listings_df.select(*schemas.RAW_LISTING.names),
            self.drops / name,
            "json",
            ignoreNullFields=False,
        )
        return name

    def read_json(self, name: str) -> DataFrame:
        """Read the listings from an export written by `land_json`."""
        return self.spark.read.json(
            resolve_published_folder(self.drops / name).path,
            schemas.RAW_LISTING,
            mode="FAILFAST",
        )

    def _files(self, suffix: str) -> DataFrame:
        paths = [
            folder.as_pattern()
            for folder in (self.drops, *list_pending_replacements(self.drops))
        ]
        return (
            self.spark.read.format("binaryFile")
            .options(**_file_discovery_options(suffix))
            .load(paths)
        )

    def _scan(self, files: Sequence[Folder], is_readable: bool) -> DataFrame:
        paths = [file.as_pattern() for file in files]
        source_schema = (
            self.spark.read.parquet(paths[0]).schema
            if is_readable
            else schemas.RAW_LISTING
        )
        return self._as_listings(
            self.spark.read.schema(source_schema).parquet(
                *paths, recursiveFileLookup=True
            )
        )

    def _as_listings(self, source_df: DataFrame) -> DataFrame:
        source_types = {
            field.name.lower(): field.dataType for field in source_df.schema
        }
        cast_columns = (
            expr(_cast_to_declared_type(field, source_types.get(field.name))).alias(
                field.name
            )
            for field in schemas.RAW_LISTING
        )
        return source_df.select(*self._origin(".parquet"), *cast_columns).select(
            *LISTINGS_WITH_PARTS.names
        )

    def _origin(self, suffix: str) -> list[Column]:
        """Return the lineage columns that identify a row's source file."""
        relative_path = substring_index(
            "_metadata.file_path", f"{self.drops.encoded_path()}/", -1
        )
        # Map each part file to its drop's logical path, even if the drop has been moved during an overwrite.
        drop_path = regexp_replace(
            relative_path,
            rf"\A{OUTGOING}/|/(?<=(?i:{re.escape(suffix)})/)part-[^/]*\z",
            "",
        )
        version_expr = "unix_millis(_metadata.file_modification_time) || '-' || _metadata.file_size"
        return [
            concat(
                lit(PREFIX), url_decode(replace(drop_path, lit("+"), lit("%2B")))
            ).alias("file_path"),
            col("_metadata.file_modification_time")
            .cast("timestamp_ntz")
            .alias("landed_at"),
            expr(f"_metadata.file_name || '@' || {version_expr} AS part"),
            col("_metadata.file_path").alias("uri"),
        ]


def _read_footer_schema(file: Folder) -> str | None:
    """Return the Parquet footer schema, or None if unreadable, deferring the error until the file is scanned."""
    jvm = file.spark._jvm
    skip_row_groups = getattr(
        jvm, "org.apache.parquet.format.converter.ParquetMetadataConverter"
    ).SKIP_ROW_GROUPS
    read_footer = getattr(jvm, "org.apache.parquet.hadoop.ParquetFileReader").readFooter
    try:
        footer = read_footer(
            file.file_system.getConf(), file.hadoop_path, skip_row_groups
        )
    except Py4JJavaError:
        return None
    return footer.getFileMetaData().getSchema().toString()


def _cast_to_declared_type(field: StructField, source_type: DataType | None) -> str:
    name = field.name
    if field.dataType == schemas.STRING_ARRAY and not isinstance(
        source_type, ArrayType
    ):
        value_expr = (
            f"IF({name} IS NULL, NULL, array({name}))"
            if source_type == schemas.STRING
            else "NULL"
        )
    elif isinstance(source_type, DoubleType | FloatType):
        fixed_point_expr = f"format_number(double(string({name})), '0.0{'#' * 339}')"
        value_expr = f"IF(abs({name}) < double('Infinity'), {fixed_point_expr}, string(nanvl({name}, NULL)))"
    else:
        value_expr = "NULL" if source_type is None else name
    return f"CAST({value_expr} AS {field.dataType.simpleString()})"


def _file_discovery_options(suffix: str) -> dict[str, str]:
    case_insensitive_glob = "".join(
        f"[{char}{char.upper()}]" if char.isalpha() else char for char in suffix
    )
    return {
        "recursiveFileLookup": "true",
        "pathGlobFilter": f"*{case_insensitive_glob}",
    }
