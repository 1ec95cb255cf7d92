"""Reader for an archive: a folder of raw exports stored as ``<name>.parquet`` tables.

Export tables hold uncleaned strings and use the snapshot column names. Tables with multiple loads
include a snapshot date column; the others hold a single load whose date the caller supplies. The
archive also holds the recorded contract stream.
"""

from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlens.cleaning.layout import SNAPSHOT_DATE_COLUMN, Dataset
from tenderlens.cleaning.transform import clean
from tenderlens.session import run_each
from tenderlens.sources.scratch import scratch_folder
from tenderlens.sources.snapshots import Snapshots

DEFAULT_CUT_DATE = date(2024, 3, 31)


class Archive:
    def __init__(
        self, spark: SparkSession, folder: str, cut_date: date = DEFAULT_CUT_DATE
    ):
        self.spark = spark
        self.folder = folder
        self.cut_date = cut_date

    def raw(self, table_name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{table_name}.parquet")

    def stream_path(self, table_name: str) -> str:
        """Return the table path as a glob, the only form streams accept for files and folders."""
        return f"{self.folder}/{{{table_name}.parquet}}"

    def all_loads(self, dataset: Dataset) -> DataFrame:
        """Read and clean every load of a dataset."""
        return clean(self.raw(dataset.name), dataset, self.cut_date)

    def load(self, dataset: Dataset) -> DataFrame:
        """Return the cleaned load for the archive's snapshot date, ``cut_date``."""
        return self.all_loads(dataset).filter(
            F.col(SNAPSHOT_DATE_COLUMN) == self.cut_date
        )

    def loads(self, datasets: Collection[Dataset]) -> dict[Dataset, DataFrame]:
        return dict(zip(datasets, run_each(self.spark, self.load, datasets)))

    def to_snapshots(
        self,
        columns_by_dataset: Mapping[Dataset, Collection[str]],
        all_loads: bool = False,
    ) -> Snapshots:
        """Write the given columns as snapshots in a scratch folder, for snapshot-based jobs."""
        snapshots = Snapshots(self.spark, scratch_folder(self.spark, "snapshots"))

        def write_snapshot(dataset: Dataset) -> None:
            selected_columns = list(
                dict.fromkeys(
                    [
                        *columns_by_dataset[dataset],
                        SNAPSHOT_DATE_COLUMN,
                        *dataset.partition_by,
                    ]
                )
            )
            raw_df = self.raw(dataset.name)
            cleaned_df = clean(raw_df, dataset, self.cut_date).select(selected_columns)
            if all_loads and SNAPSHOT_DATE_COLUMN in raw_df.columns:
                snapshots.write(dataset, cleaned_df)
            else:
                snapshots.write(
                    dataset,
                    cleaned_df.filter(
                        cleaned_df[SNAPSHOT_DATE_COLUMN] == self.cut_date
                    ),
                    self.cut_date,
                )

        run_each(self.spark, write_snapshot, columns_by_dataset)
        return snapshots
