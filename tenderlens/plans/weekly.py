"""Weekly pipeline: build snapshots, indicators and the serving table from ten landed exports."""

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tenderlens.cleaning.datasets import PROCESSES
from tenderlens.cleaning.job import run_cleaning
from tenderlens.cleaning.layout import Dataset
from tenderlens.indicators.catalog import INDICATORS
from tenderlens.indicators.job import (
    DEDUPE_KEYS,
    get_input_datasets,
    run_indicator,
    shared_current_rows,
)
from tenderlens.serving.publishing import publish_results
from tenderlens.serving.schemas import INDICATOR_TABLE, TableSchema
from tenderlens.session import CONCURRENT_JOBS, submit
from tenderlens.sources.files import HadoopFileSystem
from tenderlens.sources.landing import ExportFormat, LandedExport
from tenderlens.sources.scratch import temporary_scratch
from tenderlens.sources.snapshots import Snapshots


@dataclass(frozen=True)
class Zones:
    """Storage paths for the landing zone, snapshots, results and serving table."""

    landing: str
    snapshots: str
    results: str
    serving: str


def run_weekly(
    spark: SparkSession,
    zones: Zones,
    run_date: date,
    *,
    formats: Mapping[str, ExportFormat] | None = None,
    resume: bool = False,
    wait_seconds: float = 0,
    table_schema: TableSchema = INDICATOR_TABLE,
) -> DataFrame:
    """Run the full pipeline for ``run_date`` and return the refreshed serving table.

    ``formats`` overrides the default CSV format per dataset. Steps run concurrently, each as soon
    as its input snapshots are written. Every step overwrites its own output, so an interrupted
    run is safe to restart; ``resume`` skips the steps that already completed. The serving
    table is updated only after all ten indicators have succeeded.
    """
    formats = formats or {}
    exports = {
        dataset: LandedExport(
            zones.landing,
            dataset,
            run_date,
            formats.get(dataset.name, ExportFormat.CSV),
        )
        for dataset in get_input_datasets()
    }
    for export in exports.values():
        export.await_marker(spark, wait_seconds)

    fs = HadoopFileSystem(spark)
    progress_dir = _resolve_progress_folder(
        fs, f"{zones.results}/_progress/{run_date}", resume
    )
    completed_steps = set(fs.names(progress_dir))
    pending = [
        name for name in INDICATORS if f"indicator-{name}" not in completed_steps
    ]

    def clean_dataset(dataset: Dataset) -> None:
        if f"snapshot-{dataset.name}" not in completed_steps:
            args = (zones.landing, zones.snapshots, dataset.name, run_date)
            run_cleaning(spark, *args, export_format=exports[dataset].export_format)
            fs.mark(f"{progress_dir}/snapshot-{dataset.name}")

    def read_snapshot(dataset: Dataset) -> DataFrame:
        cleaning_futures[dataset].result()
        return Snapshots(spark, zones.snapshots).as_of(dataset, run_date)

    def count_rows(dataset: Dataset) -> int:
        return read_snapshot(dataset).count()

    def deduplicate(key: str) -> DataFrame:
        return shared_current_rows(read_snapshot(PROCESSES), key)

    def compute_indicator(name: str) -> None:
        indicator = INDICATORS[name]
        for dataset in indicator.inputs:
            cleaning_futures[dataset].result()
        latest = (
            dedupe_futures[indicator.one_row_per].result()
            if indicator.one_row_per
            else None
        )
        args = (name, zones.snapshots, zones.results, run_date)
        run_indicator(spark, *args, current=latest, process_count=count_future.result())
        fs.mark(f"{progress_dir}/indicator-{name}")

    # Steps start in submission order and wait only for earlier ones, so the pool cannot deadlock.
    with temporary_scratch(spark), ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        submit_step = partial(submit, spark, pool)
        cleaning_futures = {
            dataset: submit_step(clean_dataset, dataset) for dataset in exports
        }
        count_future = submit_step(count_rows, PROCESSES) if pending else None
        keys = {INDICATORS[name].one_row_per for name in pending}
        dedupe_futures = {
            key: submit_step(deduplicate, key) for key in DEDUPE_KEYS if key in keys
        }
        indicator_futures = [submit_step(compute_indicator, name) for name in pending]
    for future in (*cleaning_futures.values(), *indicator_futures):
        future.result()
    return publish_results(spark, zones.results, zones.serving, run_date, table_schema)


def _resolve_progress_folder(
    fs: HadoopFileSystem, parent_dir: str, resume: bool
) -> str:
    """Create or reuse the directory for step completion markers. Each new attempt gets its own,
    so resuming it never reuses markers from an earlier attempt that processed older exports.
    """
    attempts = len(fs.partition_values(parent_dir, "start"))
    progress_dir = (
        f"{parent_dir}/start={attempts if resume and attempts else attempts + 1}"
    )
    fs.make_folder(progress_dir)
    return progress_dir
