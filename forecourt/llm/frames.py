"""DataFrame helpers for collision-free column names, running totals, and materialization to shared scratch storage."""

from __future__ import annotations

import uuid
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col

from forecourt.operators.columns import create_literal_df
from forecourt.schemas import LONG, layout
from forecourt.storage.scratch import scratch_folder


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, evaluating it once."""
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_global_offsets(df: DataFrame, size_col: str) -> DataFrame:
    """Add the global offset ``start``: ``start_in_run`` plus the sum of ``size_col`` over rows with a lower ``run``.

    A run is one partition of a sorted table. Only the per-run totals are collected and broadcast, so
    there are at most `get_shuffle_partitions` of them, regardless of the row count.
    """
    run_totals = dict(sorted(df.groupBy("run").sum(size_col).collect()))
    run_offsets = zip(run_totals, accumulate(run_totals.values(), initial=0))
    offsets_df = create_literal_df(
        df.sparkSession, layout("run start", run=LONG, start=LONG), run_offsets
    )
    return df.join(broadcast(offsets_df), "run").withColumn(
        "start", col("start") + col("start_in_run")
    )


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as compressed Parquet, which survives executor loss and supports column pruning."""
    path = scratch_folder(df.sparkSession, label).path
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def store_bucketed(df: DataFrame, key: str, label: str) -> DataFrame:
    """Materialize ``df`` like `store`, bucketed so that a later join or grouping on ``key`` does not shuffle it."""
    spark = df.sparkSession
    table_name = f"scratch_{uuid.uuid4().hex}"
    writer = df.write.bucketBy(get_shuffle_partitions(df), key)
    writer.saveAsTable(
        table_name,
        "parquet",
        path=scratch_folder(spark, label).uri(),
        compression="zstd",
    )
    try:
        return spark.table(table_name)
    finally:
        # Bucketing metadata requires a catalog table. After the drop, the DataFrame retains it and the files remain.
        spark.sql(f"DROP TABLE {table_name}")
