"""Full refreshes of a serving table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlens.indicators.results import read_results
from tenderlens.serving.schemas import ACCEPTED, INDICATOR_TABLE, TableSchema
from tenderlens.sources.versioned import VersionedTable


class SchemaViolation(ValueError):
    """Raised when rows to be published violate the serving table's schema."""


def open_indicator_table(
    spark: SparkSession, serving: str, table_schema: TableSchema = INDICATOR_TABLE
) -> VersionedTable:
    return VersionedTable(spark, serving, table_schema.struct)


def publish_results(
    spark: SparkSession,
    results: str,
    serving: str,
    run_date: date,
    table_schema: TableSchema = INDICATOR_TABLE,
) -> DataFrame:
    """Overwrite the table at ``serving`` with the stored results for one run date.

    If any row fails validation, raise ``SchemaViolation`` and leave the table unchanged.
    """
    results_df = read_results(spark, results, run_date)
    validation_df = results_df.withColumn("verdict", table_schema.verdict(results_df))
    if invalid_row := validation_df.filter(F.col("verdict") != ACCEPTED).first():
        raise SchemaViolation(
            f"the results of {run_date} cannot be published: {invalid_row.asDict()}"
        )
    table = open_indicator_table(spark, serving, table_schema)
    table.replace(table_schema.conform(results_df))
    return table.read()


def validate_and_load(
    df: DataFrame, schema: TableSchema, serving: str, quarantine_path: str
) -> DataFrame:
    """Load valid rows into the serving table and invalid rows, unchanged, into a quarantine table.

    Returns the ``row_count`` of each ``verdict``, computed from the written tables.
    """
    spark = df.sparkSession
    validation_df = df.withColumn("verdict", schema.verdict(df))
    is_valid = F.col("verdict") == ACCEPTED
    quarantine_table = VersionedTable(spark, quarantine_path, validation_df.schema)
    quarantine_table.replace(validation_df.filter(~is_valid))
    serving_table = VersionedTable(spark, serving, schema.struct)
    serving_table.replace(schema.conform(validation_df.filter(is_valid)))
    verdicts_df = (
        quarantine_table.read()
        .select("verdict")
        .union(serving_table.read().select(F.lit(ACCEPTED)))
    )
    return verdicts_df.groupBy("verdict").agg(F.count("*").alias("row_count"))
