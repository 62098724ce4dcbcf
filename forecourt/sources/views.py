"""Temporary SQL views that always reflect the current contents of the warehouse tables.

Each view is stored as SQL text, which Spark re-resolves for every statement. Every query therefore
lists the table directory again and picks up data published by any process.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import partial

from forecourt.concurrency import run_concurrently
from forecourt.operators.columns import create_empty_df
from forecourt.storage.publishing import OUTGOING, publish
from forecourt.storage.tables import KeyedTable, PartitionedTable
from forecourt.storage.warehouse import Warehouse

# Holds a zero-row file per table so that Spark can infer the schema of an empty table.
_VIEW_SCHEMAS_DIR = "view_layouts"


def create_views(
    warehouse: Warehouse, names: Iterable[str] | None = None, prefix: str = ""
) -> list[str]:
    """Create temporary views for all tables, or those in ``names``, and return the view names."""
    tables = warehouse.tables()
    tables_by_view = {
        f"{prefix}{name}": tables[name] for name in (tables if names is None else names)
    }
    run_concurrently(
        warehouse.spark,
        *(partial(_create_view, view, table) for view, table in tables_by_view.items()),
    )
    return list(tables_by_view)


@contextmanager
def live_views(
    warehouse: Warehouse, names: Iterable[str] | None = None, prefix: str = ""
) -> Iterator[None]:
    """Call `create_views` on entry and drop the views on exit."""
    views = create_views(warehouse, names, prefix)
    try:
        yield
    finally:
        for view in views:
            warehouse.spark.catalog.dropTempView(view)


def _create_view(view: str, table: PartitionedTable | KeyedTable) -> None:
    spark = table.folder.spark
    root = table.folder.parent
    name = table.folder.name
    schema_dir = root / _VIEW_SCHEMAS_DIR / name / "layout=empty"
    if not schema_dir.exists():
        publish(
            create_empty_df(spark, table.schema).selectExpr("*", "false AS is_deleted"),
            schema_dir,
        )
    path_glob = f"{root.as_pattern()}/{{{name},{name}/{OUTGOING},{_VIEW_SCHEMAS_DIR}/{name}}}/*=*".replace(
        "`", "``"
    )
    columns = ", ".join(table.schema.names)
    select_sql = (
        _latest_per_key_sql(columns, table.keys)
        if isinstance(table, KeyedTable)
        else f"SELECT {columns} FROM stored"
    )
    # An outgoing partition stays visible until its replacement exists, and a revision until the next full snapshot.
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY VIEW `{view}` AS
        WITH files AS (
            SELECT _metadata.file_path AS file, split_part(path, '/', -2) AS label,
                split_part(path, '/', -3) = '{OUTGOING}' AS is_outgoing
            FROM binaryFile.`{path_glob}`
        ), ranked AS (
            SELECT *, every(is_outgoing) OVER (PARTITION BY label) AS has_no_successor,
                max(IF(label LIKE 'revision=%-full', label, '')) OVER () AS full_copy
            FROM files
        ), stored AS (
            SELECT * FROM (SELECT *, _metadata.file_path AS file FROM parquet.`{path_glob}`)
            JOIN (SELECT /*+ BROADCAST */ * FROM ranked WHERE is_outgoing = has_no_successor AND label >= full_copy)
            USING (file)
        )
        {select_sql}""")


def _latest_per_key_sql(columns: str, keys: list[str]) -> str:
    key_columns = ", ".join(keys)
    return f""", changes AS (SELECT * FROM stored WHERE label > full_copy)
        SELECT {columns} FROM (SELECT * FROM stored WHERE label = full_copy) LEFT ANTI JOIN changes USING ({key_columns})
        UNION ALL
        SELECT {columns} FROM (SELECT *, max(label) OVER (PARTITION BY {key_columns}) AS newest FROM changes)
        WHERE label = newest AND NOT is_deleted"""
