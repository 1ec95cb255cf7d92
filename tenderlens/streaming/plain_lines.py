"""Ingest the producer's native JSON Lines format: one contract per line, with no envelope.

A line's arrival time is its file's modification time. Files are ordered by that time, then by
path, and lines are numbered consecutively across files, including malformed and empty lines. They
are then processed as regular messages, with the file path as their ``shard_key``.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from tenderlens.sources.files import HadoopFileSystem
from tenderlens.sources.scratch import materialize, temporary_scratch
from tenderlens.streaming.messages import MESSAGE_SCHEMA, store_contracts
from tenderlens.streaming.runtime import (
    AVAILABLE_NOW,
    Pace,
    StreamJob,
    for_each_batch,
    read_files,
    start_stages,
)

LINE_SCHEMA = StructType().add("value", StringType())
NUMBERED_SCHEMA = StructType([*MESSAGE_SCHEMA]).add("line_no", LongType())


def start_plain_ingest(
    spark: SparkSession,
    landed: str,
    contracts: str,
    errors: str,
    checkpoint: str,
    pace: Pace = AVAILABLE_NOW,
) -> StreamJob:
    """Number the lines of landed files and append valid ones to Parquet partitioned by event date.

    Invalid lines go to ``errors`` with their file path and ``line_no``. Each batch's numbered lines
    are committed atomically under ``checkpoint`` and never rewritten, so sequence numbers are
    stable across restarts.
    """
    fs = HadoopFileSystem(spark)
    numbered_dir = f"{checkpoint}/numbered"
    fs.make_folder(numbered_dir)

    def write_numbered_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_dir = f"{numbered_dir}/batch-{batch_id}"
        if fs.exists(batch_dir):
            return
        prev_sequence_no = (
            int(fs.read_text(f"{numbered_dir}/batch-{batch_id - 1}/_last"))
            if batch_id
            else 0
        )
        with temporary_scratch(spark), fs.drafted(batch_dir) as staging_dir:
            messages, last_sequence_no = to_numbered_messages(
                batch_df, prev_sequence_no
            )
            messages.write.parquet(staging_dir)
            fs.create(f"{staging_dir}/_last", str(last_sequence_no))

    def start_numbering() -> StreamJob:
        lines = read_files(
            spark, landed, LINE_SCHEMA, "text", pace, recursiveFileLookup="true"
        )
        return StreamJob(
            for_each_batch(
                with_file_metadata(lines),
                write_numbered_batch,
                f"{checkpoint}/lines",
                pace,
            )
        )

    numbered_df = read_files(
        spark, f"{numbered_dir}/batch-*", NUMBERED_SCHEMA, "parquet", AVAILABLE_NOW
    )
    start_contract_sink = partial(
        store_contracts, numbered_df, contracts, errors, checkpoint, pace
    )
    return start_stages([start_numbering, start_contract_sink], pace)


def with_file_metadata(lines: DataFrame) -> DataFrame:
    """Return each text line with its file's modification time, path and input split offset."""
    modified_millis = F.unix_millis("_metadata.file_modification_time")
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return lines.select(
        F.timestamp_add("MILLISECOND", modified_millis, epoch).alias("arrived_at"),
        F.col("_metadata.file_path").alias("shard_key"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("payload"),
    )


def to_numbered_messages(
    lines_with_metadata: DataFrame, last_sequence_no: int = 0
) -> tuple[DataFrame, int]:
    """Assign consecutive sequence numbers to lines, starting after ``last_sequence_no``.

    Each task numbers its own input splits, then each split is offset to follow the previous one.
    Returns the numbered messages and the last sequence number assigned.
    """
    split_keys = ["arrived_at", "shard_key", "block"]
    lines = lines_with_metadata.withColumn("serial", F.monotonically_increasing_id())
    lines = materialize(lines, "lines")
    # The collected result and the broadcast table hold only one row per input split.
    split_stats = sorted(
        lines.groupBy(*split_keys).agg(F.min("serial"), F.count("*")).collect()
    )
    split_offsets, file_offsets = [], {}
    for _, path, split_start, first_serial, line_count in split_stats:
        split_offsets.append(
            (
                path,
                split_start,
                last_sequence_no + 1 - first_serial,
                file_offsets.setdefault(path, last_sequence_no),
            )
        )
        last_sequence_no += line_count
    schema = "shard_key string, block long, shift long, before_file long"
    joined_df = lines.join(
        F.broadcast(lines.sparkSession.createDataFrame(split_offsets, schema)),
        split_keys[1:],
    )
    sequence_no = F.col("serial") + F.col("shift")
    position_columns = {
        "sequence_no": sequence_no,
        "line_no": sequence_no - F.col("before_file"),
    }
    return (
        joined_df.withColumns(position_columns).select(NUMBERED_SCHEMA.names),
        last_sequence_no,
    )
