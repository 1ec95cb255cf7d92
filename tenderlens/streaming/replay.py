"""Replay a recorded stream in its original arrival batches.

Some results, such as which events a watermark drops, depend on arrival order and timing.
A replay shows how such a job handles recorded traffic. The rows are not modified.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.sources.files import HadoopFileSystem
from tenderlens.sources.scratch import scratch_folder


def arrival_date() -> Column:
    return F.col("arrived_at").cast("date")


class Replay:
    """Stages rows partitioned by ``batch_key`` and moves them into ``folder`` one batch at a time.

    With ``by_event_date``, the landed files are partitioned by event date, as in the delivery job.
    """

    def __init__(
        self,
        df: DataFrame,
        batch_key: Column,
        file_format: str,
        by_event_date: bool = False,
    ):
        root = scratch_folder(df.sparkSession, "replay")
        self.folder = f"{root}/landed"
        self._held = f"{root}/held"
        self._by_event_date = by_event_date
        self._files = HadoopFileSystem(df.sparkSession)
        partition_columns = (
            ["instalment", "event_date"] if by_event_date else ["instalment"]
        )
        writer = df.withColumn("instalment", batch_key).write.partitionBy(
            *partition_columns
        )
        writer.save(self._held, file_format, compression="snappy")
        self._files.make_folder(self.folder)

    @property
    def stream_path(self) -> str:
        """Glob path for streaming the released batches when ``by_event_date`` is not set."""
        return f"{self.folder}/*"

    def release(self, batch_key: str) -> None:
        """Move one staged batch into the landing folder. No-op if the batch has no rows."""
        staged_path = f"{self._held}/instalment={batch_key}"
        if self._by_event_date:
            for date_dir in self._files.names(staged_path):
                self._files.make_folder(f"{self.folder}/{date_dir}")
                self._files.move(
                    f"{staged_path}/{date_dir}", f"{self.folder}/{date_dir}/{batch_key}"
                )
        elif self._files.exists(staged_path):
            self._files.move(staged_path, f"{self.folder}/{batch_key}")

    def __iter__(self) -> Iterator[str]:
        """Release the batches in ascending key order, yielding each key after its release."""
        for batch_key in self._files.partition_values(self._held, "instalment"):
            self.release(batch_key)
            yield batch_key
