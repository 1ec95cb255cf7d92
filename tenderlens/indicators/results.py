"""Read and write the results zone, stored as JSON partitioned by run date and indicator."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructType

from tenderlens.functions.numbers import AMOUNT_TYPE
from tenderlens.indicators.catalog import RUN_DATE_COLUMN
from tenderlens.sources.partitioned import read_partition, replace_partitions

RESULT_SCHEMA = (
    StructType()
    .add("nombre_grupo_indicador", StringType())
    .add("nombre_indicador", StringType())
    .add("cantidad_irregularidades", LongType())
    .add("cantidad_contratos_irregularidades", LongType())
    .add("monto_total_irregularidades", AMOUNT_TYPE)
    .add("cantidad_contratos_totales", LongType())
    .add(RUN_DATE_COLUMN, DateType())
)


def write_results(df: DataFrame, path: str, indicator: str) -> None:
    """Write an indicator's results, overwriting only the matching partitions."""
    output_df = df.withColumn("indicator", F.lit(indicator))
    replace_partitions(output_df, path, (RUN_DATE_COLUMN, "indicator"), "json")


def read_results(
    spark: SparkSession,
    path: str,
    run_date: date | None = None,
    indicator: str | None = None,
) -> DataFrame:
    """Read results, optionally for one date or one date and indicator. Fields resolve by name."""
    partition = f"{RUN_DATE_COLUMN}={run_date}" if run_date else ""
    if run_date and indicator:
        partition += f"/indicator={indicator}"
    return read_partition(spark, path, RESULT_SCHEMA, partition, "json")
