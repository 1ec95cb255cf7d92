"""Cleaning job that converts one raw load into a typed snapshot."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tenderlens.cleaning.datasets import DATASETS
from tenderlens.cleaning.transform import clean
from tenderlens.sources.landing import ExportFormat, LandedExport
from tenderlens.sources.snapshots import Snapshots


def run_cleaning(
    spark: SparkSession,
    source: str,
    destination: str,
    dataset: str,
    cut_date: date,
    *,
    export_format: ExportFormat = ExportFormat.CSV,
    field_names: Mapping[str, str] | None = None,
    keep_other_fields: bool = True,
    wait_seconds: float = 0,
) -> DataFrame:
    """Clean a load from the landing zone ``source`` into the snapshot zone ``destination``.

    The job requires the load's success marker and waits up to ``wait_seconds`` for it. A rerun
    overwrites only the partitions it writes. Returns the stored rows with the declared columns.
    For JSON loads, ``keep_other_fields`` costs an extra scan to discover the names of the
    undeclared fields.
    """
    export = LandedExport(source, DATASETS[dataset], cut_date, export_format)
    export.await_marker(spark, wait_seconds)
    raw_df = export.read(spark, field_names, keep_other_fields)
    typed_df = clean(
        raw_df, export.dataset, cut_date, from_api=export_format == ExportFormat.API
    )
    snapshots = Snapshots(spark, destination)
    snapshots.write(export.dataset, typed_df, cut_date)
    return snapshots.as_of(export.dataset, cut_date)
