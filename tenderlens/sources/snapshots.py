"""The snapshot zone: one typed Parquet table per dataset, partitioned by snapshot date."""

import json
import zlib
from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tenderlens.cleaning.layout import SNAPSHOT_DATE_COLUMN, Dataset
from tenderlens.sources.files import HadoopFileSystem
from tenderlens.sources.partitioned import (
    create_empty_df,
    read_partition,
    replace_partitions,
)

# The root of the snapshot zone, or a mapping from dataset name to path.
Sources = str | Mapping[str, str]

# Partition for values that may be too long for a directory name; its files store the full value.
LONG_VALUE_PLACEHOLDER = "__long_value__"
_MAX_NAME_BYTES = 255


class MissingSnapshot(FileNotFoundError):
    """Raised when a required snapshot has not been written."""


class Snapshots:
    """Snapshot store backed by one root directory or an explicit path per dataset."""

    def __init__(self, spark: SparkSession, location: Sources):
        self.spark = spark
        self.location = location
        self._files = HadoopFileSystem(spark)

    def path(self, dataset: Dataset) -> str:
        if isinstance(self.location, str):
            return f"{self.location}/{dataset.name}"
        if dataset.name not in self.location:
            raise MissingSnapshot(f"no source is named for {dataset.name}")
        return self.location[dataset.name]

    def write(
        self, dataset: Dataset, df: DataFrame, cut_date: date | None = None
    ) -> None:
        """Write typed rows, overwriting only the partitions present in ``df``.

        A new snapshot is hidden from readers until all its partitions are written. Passing
        ``cut_date`` registers the snapshot even if it has no rows, which distinguishes an empty
        snapshot from a missing one.
        """
        table_path = self.path(dataset)
        snapshot_dates = [cut_date] if cut_date else _collect_cut_dates(df)
        self._files.make_folder(table_path)
        new_dates = set(snapshot_dates) - set(self.cut_dates(dataset))
        for snapshot_date in new_dates:
            self._files.mark(f"{table_path}/_loads/{snapshot_date}.begun")
        replace_partitions(
            _shorten_partition_values(df, dataset),
            table_path,
            (SNAPSHOT_DATE_COLUMN, *dataset.partition_by),
        )
        for snapshot_date in snapshot_dates:
            self._note_other_fields(dataset, df.schema, snapshot_date)
        for snapshot_date in new_dates:
            self._files.make_folder(
                f"{table_path}/{SNAPSHOT_DATE_COLUMN}={snapshot_date}"
            )
            self._files.mark(f"{table_path}/_loads/{snapshot_date}.done")

    def cut_dates(self, dataset: Dataset) -> list[date]:
        """Return the dates of complete snapshots, oldest first, using only directory listings."""
        if not self._files.exists(self.path(dataset)):
            raise MissingSnapshot(
                f"{dataset.name} has no snapshots in {self.path(dataset)}"
            )
        stored_dates = map(
            date.fromisoformat,
            self._files.partition_values(self.path(dataset), SNAPSHOT_DATE_COLUMN),
        )
        return sorted(set(stored_dates) - self._unfinished(dataset))

    def as_of(self, dataset: Dataset, cut_date: date) -> DataFrame:
        """Read the declared columns for exactly ``cut_date``; a missing snapshot has no rows."""
        return self._read(dataset, dataset.schema, f"{SNAPSHOT_DATE_COLUMN}={cut_date}")

    def all_columns(self, dataset: Dataset, cut_date: date) -> DataFrame:
        """Like ``as_of``, but append the snapshot's undeclared columns, sorted by name."""
        schema_dir, extra_fields = f"{self.path(dataset)}/_loads/{cut_date}", {}
        for schema_file in self._files.names(schema_dir):
            schema_json = json.loads(
                self._files.read_text(f"{schema_dir}/{schema_file}")
            )
            extra_fields |= {
                field.name: field for field in StructType.fromJson(schema_json)
            }
        schema = StructType(
            [*dataset.schema, *(extra_fields[name] for name in sorted(extra_fields))]
        )
        return self._read(dataset, schema, f"{SNAPSHOT_DATE_COLUMN}={cut_date}")

    def required(self, dataset: Dataset, cut_date: date) -> DataFrame:
        """Like ``as_of``, but raise on a missing snapshot so it is not mistaken for no findings."""
        if cut_date not in self.cut_dates(dataset):
            raise MissingSnapshot(f"{dataset.name} has no snapshot of {cut_date}")
        return self.as_of(dataset, cut_date)

    def latest(self, dataset: Dataset) -> DataFrame:
        """Read the latest complete snapshot, locating it without scanning any data."""
        if snapshot_dates := self.cut_dates(dataset):
            return self.as_of(dataset, snapshot_dates[-1])
        if self._unfinished(dataset):
            raise MissingSnapshot(
                f"the first snapshot of {dataset.name} is not complete"
            )
        return create_empty_df(self.spark, dataset.schema)

    def all_loads(self, dataset: Dataset) -> DataFrame:
        return self._read(dataset, dataset.schema)

    def _note_other_fields(
        self, dataset: Dataset, schema: StructType, cut_date: date
    ) -> None:
        """Save undeclared fields to a sidecar schema file, so readers need not open every file."""
        extra_schema = StructType(
            [field for field in schema if field.name not in dataset.schema.names]
        )
        schema_path = f"{self.path(dataset)}/_loads/{cut_date}/{zlib.crc32(extra_schema.json().encode())}.json"
        if extra_schema.fields and not self._files.exists(schema_path):
            self._files.create(schema_path, extra_schema.json())

    def _unfinished(self, dataset: Dataset) -> set[date]:
        markers = self._files.names(f"{self.path(dataset)}/_loads")
        started_dates = (
            marker.removesuffix(".begun")
            for marker in markers
            if marker.endswith(".begun")
        )
        return {
            date.fromisoformat(iso_date)
            for iso_date in started_dates
            if f"{iso_date}.done" not in markers
        }

    def _read(
        self, dataset: Dataset, schema: StructType, partition: str = ""
    ) -> DataFrame:
        """Read complete snapshots and restore long partition values.

        Restoring prevents partition pruning, so it is done only if a placeholder partition exists.
        """
        incomplete_dates = self._unfinished(dataset)
        partition_columns = _get_string_partition_columns(dataset)
        storage_schema = StructType(
            [
                *schema,
                *(
                    StructField(_full_value_column_name(n), StringType())
                    for n in partition_columns
                ),
            ]
        )
        df = read_partition(self.spark, self.path(dataset), storage_schema, partition)
        if incomplete_dates:
            df = df.filter(~F.col(SNAPSHOT_DATE_COLUMN).isin(incomplete_dates))
        for name in partition_columns:
            parent_glob = (partition or "*") + "/*" * dataset.partition_by.index(name)
            if self._files.matches(
                f"{self.path(dataset)}/{parent_glob}/{name}={LONG_VALUE_PLACEHOLDER}"
            ):
                df = df.withColumn(
                    name, F.coalesce(_full_value_column_name(name), name)
                )
        return (
            df.drop(*map(_full_value_column_name, partition_columns))
            if partition_columns
            else df
        )


def _collect_cut_dates(df: DataFrame) -> list[date]:
    return [
        snapshot_date
        for (snapshot_date,) in df.select(SNAPSHOT_DATE_COLUMN).distinct().collect()
    ]


def _get_string_partition_columns(dataset: Dataset) -> list[str]:
    return [
        name
        for name in dataset.partition_by
        if dataset.schema[name].dataType == StringType()
    ]


def _full_value_column_name(name: str) -> str:
    return f"_whole_{name}"


def _shorten_partition_values(df: DataFrame, dataset: Dataset) -> DataFrame:
    def is_too_long(name: str) -> Column:
        """Check the directory name limit, allowing three bytes per potentially escaped character."""
        max_bytes = _MAX_NAME_BYTES - len(f"{name}=")
        value_bytes = F.octet_length(name)
        special_char_count = F.regexp_count(name, F.lit(r"[\p{Punct}\p{Cntrl}]"))
        return (3 * value_bytes > max_bytes) & (
            value_bytes + 2 * special_char_count > max_bytes
        )

    for name in _get_string_partition_columns(dataset):
        partition_value = F.when(is_too_long(name), LONG_VALUE_PLACEHOLDER).otherwise(
            F.col(name)
        )
        full_value = F.when(is_too_long(name), F.col(name))
        df = df.withColumns(
            {_full_value_column_name(name): full_value, name: partition_value}
        )
    return df
