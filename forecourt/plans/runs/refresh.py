"""Full refresh of the lake and warehouse from landed pages and CSV drops."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, coalesce, col, lit, to_date

from forecourt.concurrency import run_concurrently
from forecourt.functions.numbers import parse_rounded_bigint
from forecourt.functions.times import (
    format_date_stamp,
    timestamp_literal,
    format_timestamp,
)
from forecourt.operators.skew import join_lookup
from forecourt.plans.dashboard import charts
from forecourt.plans.dashboard.snapshot import read_snapshot, update_snapshot
from forecourt.plans.loading import memory, sink, staging
from forecourt.plans.production import extracts
from forecourt.plans.production.appends import promote_new_batches
from forecourt.plans.production.images import load_images
from forecourt.plans.scrape.jobs import land_by_model
from forecourt.sources.datasets import read_documents, read_table
from forecourt.sources.lake import Lake, file_date
from forecourt.storage.publishing import publish
from forecourt.storage.warehouse import Warehouse


@dataclass(frozen=True)
class FullRefresh:
    """Populates a new lake and warehouse. ``recent`` is the seven-day dedup state before the first crawl date."""

    list_pages: DataFrame
    detail_pages: DataFrame
    csv_files: DataFrame
    recent: DataFrame
    lake: Lake
    warehouse: Warehouse
    run_time: datetime

    @classmethod
    def of_dataset(
        cls, data_dir: str, lake: Lake, warehouse: Warehouse, run_time: datetime
    ) -> FullRefresh:
        """Create a refresh that reads its four input tables from a dataset directory."""
        documents = (
            read_documents(lake.spark, data_dir, name)
            for name in ("list_pages", "detail_pages", "csv_drops")
        )
        return cls(
            *documents,
            read_table(lake.spark, data_dir, "recent_listings"),
            lake,
            warehouse,
            run_time,
        )

    @property
    def batch_id(self) -> str:
        return format_timestamp(self.run_time)

    def run(self) -> DataFrame:
        """Run the stages that have not yet succeeded for ``run_time``, and return each stage's audit row."""
        stages = self._stages()
        self.warehouse.audit.run_stages(self.batch_id, stages)
        stage_no = array_position(lit(list(stages)), col("job_name")).cast("int")
        audit_df = self.warehouse.audit.read().filter(col("batch_id") == self.batch_id)
        return audit_df.select(
            stage_no.alias("stage_no"), "job_name", "status", "row_count"
        )

    def _stages(self) -> dict[str, Callable[[], int]]:
        warehouse = self.warehouse
        run_time = self.run_time
        batch_id = self.batch_id
        return {
            "extract": self._extract,
            "load_sink": self._load_sink,
            sink.STAGING_LOAD_JOB: self._load_typed_staging,
            "roll_memory": self._roll_memory,
            extracts.JOB_NAME: lambda: extracts.store_extracts(
                warehouse.typed_staging.read(), warehouse, batch_id
            ),
            "load_csv": lambda: staging.load_csv(
                self.csv_files, warehouse, run_time, f"{batch_id}-csv"
            ),
            "load_staging": lambda: staging.load_lake(
                self.lake.read_listings(), warehouse, run_time, batch_id
            ),
            "load_prod": lambda: promote_new_batches(warehouse, batch_id),
            "load_images": self._load_images,
            "snapshot": lambda: update_snapshot(
                warehouse.staging, warehouse.snapshot.path
            ),
            "dashboard": self._dashboard,
        }

    def _extract(self) -> int:
        land_by_model(self.list_pages, self.detail_pages, self.lake, self.run_time)
        return self.lake.read_listings().count()

    def _load_sink(self) -> int:
        """Write one sink batch per crawl date, matching what the daily load would produce."""
        extracted_date = coalesce(
            file_date().cast("timestamp_ntz"), timestamp_literal(self.run_time)
        )
        sink_df = sink.to_sink_rows(self.lake.read_listings(), extracted_date)
        self.warehouse.sink.put_all(
            sink_df.withColumn("batch_id", format_date_stamp("extracted_date"))
        )
        return self.warehouse.sink.read().count()

    def _load_typed_staging(self) -> int:
        """Stage the sink rows that daily deduplication would keep, processing all dates at once."""
        sink_df = self.warehouse.sink.read()
        sink.quarantine_unidentified(sink_df, self.warehouse, self.batch_id)
        retained_keys_df = memory.simulate_daily_dedup(sink_df, self.recent)
        dated_df = sink_df.withColumn("passed_date", to_date("extracted_date"))
        deduped_df = join_lookup(
            dated_df, retained_keys_df, retained_keys_df.columns, "left_semi"
        )
        return self.warehouse.typed_staging.put(
            sink.cast_sink_rows(deduped_df, self.run_time), self.batch_id
        )

    def _roll_memory(self) -> int:
        sink_df = self.warehouse.sink.read()
        updates_df = sink_df.withColumn("price", parse_rounded_bigint("price"))
        return self.warehouse.recent.replace(
            memory.merge_and_expire_entries(updates_df, self.recent, sink_df)
        )

    def _load_images(self) -> int:
        load_images(self.warehouse.staging.read(), self.warehouse, self.batch_id)
        return self.warehouse.images.read().count()

    def _dashboard(self) -> int:
        cars_df = charts.chart_rows(
            read_snapshot(self.warehouse.spark, self.warehouse.snapshot.path)
        )
        chart_dfs = {
            "price_gap": charts.price_gap(cars_df),
            "top_states": charts.top_states(cars_df),
            "bands_by_state": charts.heat_map(cars_df, "state"),
            "bands_by_variant": charts.heat_map(cars_df, "variant"),
        }
        folder = self.warehouse.folder / "dashboard"
        writes = (partial(publish, df, folder / name) for name, df in chart_dfs.items())
        return sum(run_concurrently(self.warehouse.spark, *writes))
