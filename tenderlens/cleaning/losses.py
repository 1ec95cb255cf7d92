"""Audit values that fail to parse and become null. A spike indicates an export format change."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlens.cleaning.datasets import (
    CANCELLED_CONTRACTS,
    DATASETS,
    DELIVERIES,
    OFFERS,
    PROCESSES,
)
from tenderlens.cleaning.layout import Dataset
from tenderlens.functions.text import trim_to_null
from tenderlens.operators.combine import union_all
from tenderlens.sources.archive import Archive
from tenderlens.sources.landing import ExportFormat, LandedExport

AUDITED_DATASETS = (PROCESSES, OFFERS, CANCELLED_CONTRACTS, DELIVERIES)


def count_parse_failures(
    raw_df: DataFrame, dataset: Dataset, from_api: bool = False
) -> DataFrame:
    """Count blank, parsed and unparseable values for each date and amount column in one scan."""
    total_count = F.count("*")
    column_stats = []
    for field in dataset.fields:
        if field.column.startswith(("fecha_", "monto_")):
            non_blank_count = F.count(trim_to_null(field.column))
            parsed_count = F.count(field.rule.apply(F.col(field.column), from_api))
            column_stats.append(
                F.struct(
                    F.lit(dataset.name).alias("dataset"),
                    F.lit(field.column).alias("column_name"),
                    total_count.alias("total_rows"),
                    (total_count - non_blank_count).alias("blank_rows"),
                    parsed_count.alias("parsed_rows"),
                    (non_blank_count - parsed_count).alias("lost_rows"),
                )
            )
    if not column_stats:
        raise ValueError(f"{dataset.name} has no dates or amounts")
    return raw_df.agg(F.array(*column_stats).alias("tallies")).select(
        F.inline("tallies")
    )


def audit_export(
    spark: SparkSession,
    source: str,
    dataset: str,
    cut_date: date,
    export_format: ExportFormat = ExportFormat.CSV,
) -> DataFrame:
    """Count the date and amount values in a raw load that fail to parse."""
    export = LandedExport(source, DATASETS[dataset], cut_date, export_format)
    export.await_marker(spark)
    raw_df = export.read(spark, keep_other_fields=False)
    return count_parse_failures(
        raw_df, export.dataset, from_api=export_format == ExportFormat.API
    )


def cleaning_loss_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report parse failures for an archive's processes, offers, cancellations and deliveries."""
    archive = Archive(spark, folder)
    return union_all(
        count_parse_failures(archive.raw(dataset.name), dataset)
        for dataset in AUDITED_DATASETS
    )
