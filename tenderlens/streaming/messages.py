"""Deliver raw contract messages to date-partitioned files and ingest them as typed rows.

A message is a transport envelope around one JSON payload. It is valid if the payload is a single
JSON object with a valid ``event_date``. Invalid messages are written to a dead-letter directory
with a rejection reason and never fail the stream.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    DateType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from tenderlens.functions.dates import parse_iso_date
from tenderlens.functions.json_text import parse_json_object
from tenderlens.functions.numbers import to_amount
from tenderlens.streaming.contracts import TEXT_FIELDS
from tenderlens.streaming.runtime import (
    AVAILABLE_NOW,
    Pace,
    StreamJob,
    append_to_files,
    read_files,
)

DELIVERY_TRIGGER = Pace(seconds=100)

MESSAGE_SCHEMA = (
    StructType()
    .add("sequence_no", LongType())
    .add("arrived_at", TimestampNTZType())
    .add("shard_key", StringType())
    .add("payload", StringType())
)
DELIVERED_SCHEMA = StructType([*MESSAGE_SCHEMA]).add("event_date", DateType())
REJECTED_SCHEMA = StructType([*MESSAGE_SCHEMA]).add("reason", StringType())
LANDED_SCHEMA = (
    StructType([*MESSAGE_SCHEMA])
    .add("_corrupt_record", StringType())
    .add("event_date", DateType())
)
JSON_OPTIONS = {
    "compression": "snappy",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def read_messages(
    spark: SparkSession, path: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Stream message envelopes from Parquet. Any source with the same columns can replace this."""
    return read_files(spark, path, MESSAGE_SCHEMA, "parquet", pace)


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse each payload into ``fields`` and ``event_date``, with a ``reason`` if it is invalid."""
    fields = parse_json_object(
        F.col("payload"), ("event_date", *TEXT_FIELDS, "monto_contrato")
    )
    # explode blocks predicate pushdown, so downstream filters do not each re-parse the JSON.
    parsed_fields = F.explode(F.array(fields)).alias("fields")
    reason = F.when(F.isnull("fields"), "malformed").otherwise("bad_event_date")
    return (
        messages.select(
            *MESSAGE_SCHEMA.names, *_get_position_columns(messages), parsed_fields
        )
        .withColumn("event_date", parse_iso_date(F.col("fields.event_date")))
        .withColumn("reason", F.when(F.isnull("event_date"), reason))
    )


def filter_valid_messages(messages: DataFrame) -> DataFrame:
    return parse_messages(messages).filter(F.col("event_date").isNotNull())


def parse_contracts(messages: DataFrame) -> DataFrame:
    """Parse valid messages into contracts. Text is unchanged; non-numeric amounts become null."""
    return filter_valid_messages(messages).select(
        "sequence_no",
        "arrived_at",
        *_get_position_columns(messages),
        *(f"fields.{name}" for name in TEXT_FIELDS),
        to_amount(F.col("fields.monto_contrato")).alias("monto_contrato"),
        "event_date",
    )


def landed_to_messages(lines: DataFrame) -> DataFrame:
    """Convert landed lines to messages, keeping corrupt records as malformed payloads."""
    return lines.withColumn("payload", F.coalesce("payload", "_corrupt_record"))


def start_delivery(
    messages: DataFrame,
    delivered: str,
    errors: str,
    checkpoint: str,
    pace: Pace = DELIVERY_TRIGGER,
) -> StreamJob:
    """Stream valid messages, unchanged, to compressed JSON partitioned by event date."""
    valid_df = filter_valid_messages(messages).select(DELIVERED_SCHEMA.names)
    return StreamJob(
        append_to_files(
            valid_df,
            delivered,
            "json",
            f"{checkpoint}/good",
            pace,
            "event_date",
            **JSON_OPTIONS,
        ),
        start_dead_letters(messages, errors, f"{checkpoint}/rejected", pace),
    )


def start_dead_letters(
    messages: DataFrame, errors: str, checkpoint: str, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Stream invalid messages and their rejection reasons to the dead-letter directory."""
    rejected_df = (
        parse_messages(messages)
        .filter(F.isnull("event_date"))
        .drop("fields", "event_date")
    )
    return append_to_files(
        rejected_df, errors, "json", checkpoint, pace, **JSON_OPTIONS
    )


def start_ingest(
    spark: SparkSession,
    landed: str,
    contracts: str,
    errors: str,
    checkpoint: str,
    pace: Pace = AVAILABLE_NOW,
    *,
    run_no: int | None = None,
) -> StreamJob:
    """Append landed messages of any date exactly once to Parquet partitioned by event date.

    ``run_no`` is stored with each row to trace it to the run that ingested it.
    """
    messages = landed_to_messages(
        read_files(spark, landed, LANDED_SCHEMA, "json", pace)
    )
    return store_contracts(messages, contracts, errors, checkpoint, pace, run_no)


def store_contracts(
    messages: DataFrame,
    contracts: str,
    errors: str,
    checkpoint: str,
    pace: Pace = AVAILABLE_NOW,
    run_no: int | None = None,
) -> StreamJob:
    contracts_df = parse_contracts(messages).withColumn(
        "run_no", F.lit(run_no).cast("int")
    )
    return StreamJob(
        append_to_files(
            contracts_df, contracts, "parquet", f"{checkpoint}/good", pace, "event_date"
        ),
        start_dead_letters(messages, errors, f"{checkpoint}/rejected", pace),
    )


def _get_position_columns(messages: DataFrame) -> list[str]:
    """Return the ``line_no`` column if present. Messages read from plain JSON Lines have it."""
    return [column for column in messages.columns if column == "line_no"]
