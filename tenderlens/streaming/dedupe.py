"""Deduplication of the contract stream."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlens.streaming.contracts import CONTRACT, CONTRACT_SCHEMA, read_contracts
from tenderlens.streaming.runtime import AVAILABLE_NOW, Pace, StreamJob, for_each_batch
from tenderlens.streaming.sinks import BatchLog


def keep_first_events(events: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Emit each contract's event with the lowest sequence number, in the micro-batch it arrives in.

    ``dropDuplicates`` would keep an arbitrary event from the batch and send all duplicates to one
    task. An aggregation selects the correct event and combines duplicates before the shuffle. The
    batch timestamp, which Spark preserves on replay, distinguishes a new first event from one
    already in state. ``extra_aggs`` adds aggregates over all of a contract's events seen so far.
    """
    value_columns = [
        column for column in events.columns if column not in (CONTRACT, "sequence_no")
    ]
    valid_events = events.filter(F.col(CONTRACT).isNotNull()).withColumn(
        "taken_at", F.current_timestamp()
    )
    first_events = valid_events.groupBy(F.xxhash64(CONTRACT), CONTRACT).agg(
        F.min(F.struct("sequence_no", "taken_at", *value_columns)).alias("event"),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )
    new_events = first_events.filter(F.col("event.taken_at") == F.current_timestamp())
    return new_events.select("*", "event.*").select(*events.columns, *extra_aggs)


def open_deduplicated_log(spark: SparkSession, path: str) -> BatchLog:
    return BatchLog(spark, path, CONTRACT_SCHEMA, "parquet")


def start_deduplication(
    spark: SparkSession,
    contracts: str,
    output: str,
    checkpoint: str,
    pace: Pace = AVAILABLE_NOW,
) -> StreamJob:
    """Start a stream that deduplicates contracts across restarts, with no limit on lateness."""
    events = read_contracts(spark, contracts, pace).select(CONTRACT_SCHEMA.names)
    output_log = open_deduplicated_log(spark, output)
    return StreamJob(
        for_each_batch(keep_first_events(events), output_log.write, checkpoint, pace)
    )


def read_deduplicated(spark: SparkSession, output: str) -> DataFrame:
    """Read one row per contract, even if out-of-order files revised its first event."""
    return open_deduplicated_log(spark, output).latest(F.col(CONTRACT))
