"""Register warehouse tables in the Spark catalog for SQL users and tools."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce
from itertools import compress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from forecourt import schemas
from forecourt.concurrency import run_concurrently
from forecourt.operators.columns import (
    conform_to_schema,
    create_literal_df,
    create_empty_df,
)
from forecourt.storage.folders import Folder
from forecourt.storage.publishing import publish, retire

_COLUMN_METADATA_SCHEMA = schemas.layout(
    "table_name column_no column_name data_type", column_no=schemas.INT
)


def list_schemas(spark: SparkSession) -> list[str]:
    return [row[0] for row in spark.sql("SHOW SCHEMAS").collect()]


class CatalogSchema:
    """The catalog schema ``name``, whose tables are stored as Parquet directories under ``folder``."""

    def __init__(self, folder: Folder, name: str):
        self.spark = folder.spark
        self.folder = folder
        self.name = name

    def bootstrap(self, sources: Mapping[str, DataFrame]) -> list[str]:
        """Create the schema and tables if missing, load empty tables from ``sources``, and return the names loaded."""
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(self.name)} LOCATION {_quote_literal(self.folder.uri())}"
        )
        loaded_flags = run_concurrently(
            self.spark,
            *(
                partial(self._fill, table, source_df)
                for table, source_df in sources.items()
            ),
        )
        return list(compress(sources, loaded_flags))

    def create_table(self, table: str, schema: StructType) -> None:
        """Create the external table if it does not exist. It includes any files already at its location."""
        (self.folder / table).create()
        columns_ddl = ", ".join(
            f"{_quote_identifier(field.name)} {field.dataType.simpleString()}"
            for field in schema
        )
        location = _quote_literal((self.folder / table).uri())
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._full(table)} ({columns_ddl}) USING parquet LOCATION {location}"
        )

    def drop_table(self, table: str) -> None:
        """Drop the table if it exists. Its files are archived with other replaced output."""
        if table in self.list_tables():
            retire(self.folder / table, self.folder)
            self.spark.sql(f"DROP TABLE IF EXISTS {self._full(table)}")

    def list_tables(self) -> list[str]:
        if not self.spark.catalog.databaseExists(_quote_identifier(self.name)):
            return []
        table_rows = self.spark.sql(
            f"SHOW TABLES IN {_quote_identifier(self.name)}"
        ).collect()
        return sorted(row["tableName"] for row in table_rows if not row["isTemporary"])

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self._full(table))

    def describe(self) -> DataFrame:
        """Return one metadata row per column of each table, with the table's ``row_count``."""
        empty_df = create_empty_df(self.spark, _COLUMN_METADATA_SCHEMA).selectExpr(
            "*", "0L AS row_count"
        )
        return reduce(
            DataFrame.union, map(self._describe, self.list_tables()), empty_df
        )

    def _describe(self, table: str) -> DataFrame:
        df = self.read(table)
        column_metadata = [
            (table, position, *column)
            for position, column in enumerate(df.dtypes, start=1)
        ]
        return create_literal_df(
            self.spark, _COLUMN_METADATA_SCHEMA, column_metadata
        ).withColumn("row_count", df.agg(count("*")).scalar())

    def _fill(self, table: str, source_df: DataFrame) -> bool:
        self.create_table(table, source_df.schema)
        target_df = self.read(table)
        if (self.folder / table).names() and not target_df.isEmpty():
            return False
        # Publish atomically so that an interrupted copy is not mistaken for a loaded table.
        publish(conform_to_schema(source_df, target_df.schema), self.folder / table)
        self.spark.catalog.refreshTable(self._full(table))
        return True

    def _full(self, table: str) -> str:
        return f"{_quote_identifier(self.name)}.{_quote_identifier(table)}"


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
