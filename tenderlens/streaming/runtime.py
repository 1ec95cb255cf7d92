"""Helpers for starting, triggering and supervising streaming queries."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tenderlens.session import default_settings, is_local
from tenderlens.sources.scratch import materialize, temporary_scratch

# Contract state never expires, so use RocksDB to let it grow beyond executor memory.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Pace:
    """Triggers a micro-batch every ``seconds``, reading at most ``max_files`` files.

    Without ``seconds``, the stream processes all available input and then stops.
    """

    seconds: float | None = None
    max_files: int | None = None


AVAILABLE_NOW = Pace()


class StreamJob:
    """A group of streaming queries that all stop if any of them fails.

    ``release`` is a cleanup callback that frees their resources once they have stopped.
    """

    def __init__(
        self, *queries: StreamingQuery, release: Callable[[], None] | None = None
    ):
        self.queries = list(queries)
        self._releases = [release] if release else []

    def adopt(self, other: "StreamJob") -> None:
        self.queries += other.queries
        self._releases += other._releases

    def wait(self) -> None:
        """Block until all queries terminate, raising the first failure as soon as it happens."""
        try:
            running = list(self.queries)
            while running:
                running = [query for query in running if not query.awaitTermination(1)]
        finally:
            self.stop()

    def process_landed(self) -> None:
        """Block until the running queries have processed all available input."""
        for query in self.queries:
            # The first call can return on a file listing that started before the new files landed.
            query.processAllAvailable()
            query.processAllAvailable()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()
        while self._releases:
            self._releases.pop()()


def start_stages(stages: Iterable[Callable[[], StreamJob]], pace: Pace) -> StreamJob:
    """Start pipeline stages in order. In available-now mode, each ends before the next starts."""
    pipeline = StreamJob()
    try:
        for start_stage in stages:
            pipeline.adopt(start_stage())
            if pace.seconds is None:
                pipeline.wait()
    except Exception:
        pipeline.stop()
        raise
    return pipeline


def read_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str,
    pace: Pace,
    **options: str,
) -> DataFrame:
    reader = spark.readStream.format(file_format).schema(schema).options(**options)
    if pace.max_files:
        reader = reader.option("maxFilesPerTrigger", pace.max_files)
    return reader.load(path)


def append_to_files(
    df: DataFrame,
    path: str,
    file_format: str,
    checkpoint: str,
    pace: Pace,
    partition_by: str | None = None,
    **options: str,
) -> StreamingQuery:
    """Append to Spark's file sink, whose metadata log gives the next stage exactly-once input."""
    writer = df.writeStream.format(file_format).options(path=path, **options)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    return _start_query(df.sparkSession, writer, checkpoint, pace)


def for_each_batch(
    df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    pace: Pace,
) -> StreamingQuery:
    """Pass each batch's new and updated rows to ``handler`` to read once. A crash may replay it."""
    writer = df.writeStream.outputMode("update").foreachBatch(handler)
    return _start_query(df.sparkSession, writer, checkpoint, pace)


def for_each_materialized_batch(
    df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    pace: Pace,
) -> StreamingQuery:
    """Materialize each micro-batch to shared storage so ``handler`` can read it more than once.

    Recomputing a batch would commit its state again, and caching does not reliably prevent
    that. The materialized DataFrame belongs to the application's session, which has adaptive
    query execution enabled, unlike a stateful stream's own session.
    """
    spark = df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_scratch(spark):
            handler(materialize(batch_df, "batch", session=spark), batch_id)

    return for_each_batch(df, process_batch, checkpoint, pace)


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, pace: Pace
) -> StreamingQuery:
    if pace.seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{pace.seconds} seconds")
    settings = dict(STATE_SETTINGS)
    if is_local(spark):
        # State partitions are never coalesced, and the default 200 would overload a single machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with default_settings(spark, settings):
        return writer.option("checkpointLocation", checkpoint).start()
