"""Test helpers that write portal-format exports to the landing zone without Spark."""

import csv
import json
from pathlib import Path

import pyarrow.parquet as pq

from tenderlens.cleaning.layout import SNAPSHOT_DATE_COLUMN
from tenderlens.indicators.job import get_input_datasets
from tenderlens.sources.landing import LandedExport
from tests.support import CUTOFF_DATE


def write_csv_export(
    export: LandedExport, rows: list[dict], headers: dict[str, str] | None = None
) -> None:
    """Write rows keyed by column name as CSV. ``headers`` overrides or extends the portal's."""
    headers = {field.column: field.header for field in export.dataset.fields} | (
        headers or {}
    )
    Path(export.path).parent.mkdir(parents=True, exist_ok=True)
    with open(export.path, "w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file)
        writer.writerow(headers.values())
        writer.writerows([row.get(column) for column in headers] for row in rows)
    Path(export.marker).touch()


def write_json_export(export: LandedExport, records: list[dict]) -> None:
    Path(export.path).parent.mkdir(parents=True, exist_ok=True)
    Path(export.path).write_text(json.dumps(records, indent=2))
    Path(export.marker).touch()


def populate_landing_zone(archive: str, landing_zone: str) -> None:
    for dataset in get_input_datasets():
        rows = pq.read_table(f"{archive}/{dataset.name}.parquet").to_pylist()
        snapshot_rows = [
            row
            for row in rows
            if row.get(SNAPSHOT_DATE_COLUMN, CUTOFF_DATE) == CUTOFF_DATE
        ]
        write_csv_export(
            LandedExport(landing_zone, dataset, CUTOFF_DATE), snapshot_rows
        )
