"""Five-minute windowed totals of the contract stream, either upserted or finalized by a watermark."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType, TimestampType

from tenderlens.functions.numbers import AMOUNT_TYPE, sum_amounts
from tenderlens.session import default_settings
from tenderlens.sources.snapshots import Snapshots, Sources
from tenderlens.streaming.checks import CHECKS, Screen
from tenderlens.streaming.contracts import (
    WINDOW_DAY,
    WINDOW_SECONDS,
    read_contracts,
    with_event_timestamp,
)
from tenderlens.streaming.runtime import (
    AVAILABLE_NOW,
    Pace,
    StreamJob,
    append_to_files,
    for_each_materialized_batch,
)
from tenderlens.streaming.sinks import UpsertTable

BUYER_TOTALS_SCHEMA = (
    StructType()
    .add("id_nit_entidad", StringType())
    .add("window_start", TimestampType())
    .add("window_end", TimestampType())
    .add("event_count", LongType())
    .add("exposed_count", LongType())
    .add("monto_contrato", AMOUNT_TYPE)
    .add("last_event_time", TimestampType())
)
FINAL_TOTALS_SCHEMA = (
    StructType()
    .add("window_start", TimestampType())
    .add("window_end", TimestampType())
    .add("event_count", LongType())
    .add("monto_contrato", AMOUNT_TYPE)
)

# By default, Spark accepts late events for one extra batch to support chained stateful operators.
_STRICT_WATERMARK_CONF = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}


def start_buyer_totals(
    spark: SparkSession,
    contracts: str,
    sources: Sources,
    output: str,
    checkpoint: str,
    pace: Pace = AVAILABLE_NOW,
    lateness: str | None = None,
) -> StreamJob:
    """Upsert event counts, exposed-supplier event counts and total amounts per buyer and window.

    Late events always update their window's row, unless ``lateness`` sets a watermark delay
    (e.g. "2 days") after which window state is evicted.
    """
    exposed_check = CHECKS["exposed_persons"]
    screen = Screen(Snapshots(spark, sources), [exposed_check])
    events_df = with_event_timestamp(read_contracts(spark, contracts, pace))
    totals_df = (
        screen.apply(
            events_df.withWatermark("event_at", lateness) if lateness else events_df
        )
        .groupBy("id_nit_entidad", _event_time_window())
        .agg(
            F.count("*").alias("event_count"),
            F.count_if(screen.matched(exposed_check)).alias("exposed_count"),
            sum_amounts("monto_contrato").alias("monto_contrato"),
            F.max("event_at").alias("last_event_time"),
        )
    )
    upsert_batch = get_buyer_totals_table(spark, output).upsert
    query = for_each_materialized_batch(
        _flatten_window(totals_df, BUYER_TOTALS_SCHEMA), upsert_batch, checkpoint, pace
    )
    return StreamJob(query, release=screen.close)


def get_buyer_totals_table(spark: SparkSession, output: str) -> UpsertTable:
    key = "struct(id_nit_entidad, window_start)"
    return UpsertTable(spark, output, BUYER_TOTALS_SCHEMA, key, WINDOW_DAY)


def start_final_totals(
    spark: SparkSession,
    contracts: str,
    output: str,
    checkpoint: str,
    pace: Pace = AVAILABLE_NOW,
    lateness: str = "5 minutes",
) -> StreamJob:
    """Append each window's total to Parquet once, when the watermark has passed its end.

    Events for a closed window are dropped, which keeps the state small and the rows final.
    """
    totals_df = (
        with_event_timestamp(read_contracts(spark, contracts, pace))
        .withWatermark("event_at", lateness)
        .groupBy(_event_time_window())
        .agg(
            F.count("*").alias("event_count"),
            sum_amounts("monto_contrato").alias("monto_contrato"),
        )
    )
    output_df = _flatten_window(totals_df, FINAL_TOTALS_SCHEMA)
    with default_settings(spark, _STRICT_WATERMARK_CONF):
        return StreamJob(
            append_to_files(output_df, output, "parquet", checkpoint, pace)
        )


def _event_time_window() -> Column:
    return F.window("event_at", f"{WINDOW_SECONDS} seconds")


def _flatten_window(totals_df: DataFrame, schema: StructType) -> DataFrame:
    bounds = {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
    return totals_df.withColumns(bounds).select(schema.names)
