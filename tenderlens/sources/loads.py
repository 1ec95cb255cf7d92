"""Common interface for reports and models to read cleaned data from snapshots or an archive."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tenderlens.cleaning.layout import Dataset
from tenderlens.sources.archive import DEFAULT_CUT_DATE, Archive
from tenderlens.sources.files import HadoopFileSystem
from tenderlens.sources.snapshots import Snapshots


class SnapshotLoads:
    """``Archive``-compatible reader for a given date's snapshots, or each dataset's latest."""

    def __init__(self, snapshots: Snapshots, cut_date: date | None = None):
        self.snapshots = snapshots
        self.cut_date = cut_date

    def all_loads(self, dataset: Dataset) -> DataFrame:
        return self.snapshots.all_loads(dataset)

    def load(self, dataset: Dataset) -> DataFrame:
        if self.cut_date:
            return self.snapshots.required(dataset, self.cut_date)
        return self.snapshots.latest(dataset)

    def loads(self, datasets: Collection[Dataset]) -> dict[Dataset, DataFrame]:
        return {dataset: self.load(dataset) for dataset in datasets}


def open_loads(
    spark: SparkSession, path: str, cut_date: date | None = None
) -> Archive | SnapshotLoads:
    """Open ``path`` as an archive if it contains ``.parquet`` tables, else as a snapshot zone."""
    if any(name.endswith(".parquet") for name in HadoopFileSystem(spark).names(path)):
        return Archive(spark, path, cut_date or DEFAULT_CUT_DATE)
    return SnapshotLoads(Snapshots(spark, path), cut_date)
