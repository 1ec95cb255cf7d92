"""The landing zone: dated CSV or JSON downloads, read as string columns.

A load is stored at ``<zone>/<dataset>/<dataset>_<yyyymmdd>.<csv|json>``, as one file or a directory
of part files. The producer creates ``<zone>/<dataset>/<yyyymmdd>_SUCCESS`` once it is complete.
"""

import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from enum import StrEnum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tenderlens.cleaning import rules
from tenderlens.cleaning.layout import (
    SNAPSHOT_DATE_COLUMN,
    Dataset,
    normalize_column_name,
)
from tenderlens.sources.files import HadoopFileSystem
from tenderlens.sources.json_arrays import read_json
from tenderlens.sources.quoted_csv import read_csv

MARKER_POLL_SECONDS = 30

# The API export wraps every URL in an object.
_URL_SCHEMA = StructType([StructField("url", StringType())])


class ExportFormat(StrEnum):
    """CSV with a header, JSON arrays with the same field names and dates, or the API's JSON."""

    CSV = "csv"
    JSON = "json"
    API = "api"


class IncompleteExport(FileNotFoundError):
    """Raised when a load has no success marker because it is missing or still downloading."""


@dataclass(frozen=True)
class LandedExport:
    """A raw export in the landing zone for one dataset and snapshot date."""

    zone: str
    dataset: Dataset
    cut_date: date
    export_format: ExportFormat = ExportFormat.CSV

    @property
    def path(self) -> str:
        extension = "csv" if self.export_format == ExportFormat.CSV else "json"
        name = self.dataset.name
        return f"{self.zone}/{name}/{name}_{self.cut_date:%Y%m%d}.{extension}"

    @property
    def marker(self) -> str:
        return f"{self.zone}/{self.dataset.name}/{self.cut_date:%Y%m%d}_SUCCESS"

    def await_marker(self, spark: SparkSession, timeout_seconds: float = 0) -> None:
        deadline = time.monotonic() + timeout_seconds
        while not HadoopFileSystem(spark).exists(self.marker):
            remaining = deadline - time.monotonic()
            if remaining <= 0:
                raise IncompleteExport(
                    f"{self.path} is not complete: {self.marker} is missing"
                )
            time.sleep(min(MARKER_POLL_SECONDS, remaining))

    def read(
        self,
        spark: SparkSession,
        field_overrides: Mapping[str, str] | None = None,
        keep_other_fields: bool = True,
    ) -> DataFrame:
        """Read the export as strings, renaming its fields to the snapshot's column names.

        ``field_overrides`` maps a column to its source field, either overriding the default
        mapping or adding a column. ``keep_other_fields`` includes all unmapped fields.
        """
        if self.export_format == ExportFormat.CSV:
            raw_df, column_mapping = self._read_csv(spark, field_overrides or {})
        else:
            raw_df, column_mapping = self._read_json(
                spark, field_overrides or {}, keep_other_fields
            )
        if keep_other_fields:
            column_mapping |= self._other_fields(raw_df.columns, column_mapping)
        fields_by_name = {field.name: field for field in raw_df.schema}
        return raw_df.select(
            [
                _field_as_string(fields_by_name[name]).alias(column)
                for column, name in column_mapping.items()
            ]
        )

    def _read_csv(
        self, spark: SparkSession, field_overrides: Mapping[str, str]
    ) -> tuple[DataFrame, dict[str, str]]:
        raw_df = read_csv(spark, self.path)
        headers = {header.strip().casefold(): header for header in raw_df.columns}
        aliases = {
            f.column: (f.header, f.api_name, f.column) for f in self.dataset.fields
        }
        aliases |= {column: (name,) for column, name in field_overrides.items()}
        column_mapping = {}
        for column, names in aliases.items():
            matches = [
                headers[key]
                for name in names
                if (key := name.strip().casefold()) in headers
            ]
            if not matches:
                raise ValueError(
                    f"{self.path} has no field {names[0]!r} for column {column}"
                )
            column_mapping[column] = matches[0]
        return raw_df, column_mapping

    def _read_json(
        self,
        spark: SparkSession,
        field_overrides: Mapping[str, str],
        keep_other_fields: bool,
    ) -> tuple[DataFrame, dict[str, str]]:
        is_api_export = self.export_format == ExportFormat.API
        fields = self.dataset.fields
        column_mapping = {
            f.column: f.api_name if is_api_export else f.header for f in fields
        } | field_overrides
        url_fields = {
            column_mapping[f.column]
            for f in fields
            if is_api_export and f.rule is rules.LINK
        }
        field_types = {
            name: _URL_SCHEMA if name in url_fields else StringType()
            for name in column_mapping.values()
        }
        schema = StructType(
            [StructField(name, data_type) for name, data_type in field_types.items()]
        )
        return read_json(spark, self.path, schema, keep_other_fields), column_mapping

    def _other_fields(
        self, source_names: Sequence[str], column_mapping: Mapping[str, str]
    ) -> dict[str, str]:
        reserved_names = {
            SNAPSHOT_DATE_COLUMN,
            *self.dataset.schema.names,
            *column_mapping,
        }
        extra_columns = {}
        for name in source_names:
            if name not in column_mapping.values():
                column = normalize_column_name(name)
                while column in reserved_names or column in extra_columns:
                    column += "_origen"
                extra_columns[column] = name
        return extra_columns


def _field_as_string(field: StructField) -> Column:
    value = F.col("`{}`".format(field.name.replace("`", "``")))
    if field.dataType == _URL_SCHEMA:
        return value["url"]
    return value if field.dataType == StringType() else F.to_json(value)
