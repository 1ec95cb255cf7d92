"""Schemas and event-time helpers for the typed contract stream."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tenderlens.functions.dates import make_utc_timestamp
from tenderlens.functions.numbers import AMOUNT_TYPE
from tenderlens.streaming.runtime import AVAILABLE_NOW, Pace, read_files

CONTRACT = "id_no_contrato"
ALERT = "tipo_alerta_irregularidad"
WINDOW_SECONDS = 300
# SQL expression for the UTC date of a row's window, independent of the session time zone.
WINDOW_DAY = "date_from_unix_date(int(floor(unix_seconds(window_start) / 86400)))"

TEXT_FIELDS = (
    "event_time",
    CONTRACT,
    "id_nit_entidad",
    "id_nit_proveedor",
    "id_nit_empresa",
    "id_portafolio",
    "nombre_proveedor",
    "nombre_responsable_fiscal",
)
CONTRACT_COLUMNS = ("sequence_no", "event_date", *TEXT_FIELDS, "monto_contrato")

# ``event_date`` comes last because Spark appends partition columns to the end of the schema.
STORED_SCHEMA = StructType(
    [
        StructField("sequence_no", LongType()),
        StructField("arrived_at", TimestampNTZType()),
    ]
    + [StructField(name, StringType()) for name in TEXT_FIELDS]
    + [
        StructField("monto_contrato", AMOUNT_TYPE),
        StructField("event_date", DateType()),
    ]
)
CONTRACT_SCHEMA = StructType([STORED_SCHEMA[name] for name in CONTRACT_COLUMNS])


def read_contracts(
    spark: SparkSession, path: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Read typed contract files from all existing and new date partitions as a stream."""
    return read_files(spark, path, STORED_SCHEMA, "parquet", pace)


def with_event_timestamp(events: DataFrame) -> DataFrame:
    """Add the ``event_at`` timestamp and drop events without a valid date and time."""
    event_timestamp = make_utc_timestamp(F.col("event_date"), F.col("event_time"))
    return events.withColumn("event_at", event_timestamp).filter(
        F.col("event_at").isNotNull()
    )


def to_alert_flag(condition: Column) -> Column:
    return F.when(condition, "Si").otherwise("No").alias(ALERT)
