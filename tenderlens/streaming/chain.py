"""End-to-end streaming pipeline that chains the delivery, ingest and alert stages."""

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame

from tenderlens.sources.snapshots import Sources
from tenderlens.streaming.alerts import start_alerts
from tenderlens.streaming.messages import start_delivery, start_ingest
from tenderlens.streaming.runtime import AVAILABLE_NOW, Pace, StreamJob, start_stages


@dataclass(frozen=True)
class StreamZones:
    """Storage paths for the pipeline's intermediate data, outputs and checkpoints."""

    landed: str
    errors: str
    contracts: str
    results: str
    serving: str
    checkpoints: str

    @classmethod
    def under(cls, root: str) -> "StreamZones":
        return cls(*(f"{root}/{field.name}" for field in fields(cls)))


def run_alert_pipeline(
    messages: DataFrame,
    sources: Sources,
    zones: StreamZones,
    pace: Pace = AVAILABLE_NOW,
) -> StreamJob:
    """Run the pipeline from a stream of raw messages to the alert serving table.

    Each stage has its own checkpoint and reads only files committed by the upstream stage, so
    stages can stop and resume independently. When catching up on a backlog, they run sequentially.
    """
    spark = messages.sparkSession
    checkpoint_dir = zones.checkpoints
    stages = (
        lambda: start_delivery(
            messages,
            zones.landed,
            f"{zones.errors}/delivery",
            f"{checkpoint_dir}/delivery",
            pace,
        ),
        lambda: start_ingest(
            spark,
            zones.landed,
            zones.contracts,
            f"{zones.errors}/ingest",
            f"{checkpoint_dir}/ingest",
            pace,
        ),
        lambda: start_alerts(
            spark,
            zones.contracts,
            sources,
            zones.results,
            f"{checkpoint_dir}/alerts",
            serving=zones.serving,
            pace=pace,
        ),
    )
    return start_stages(stages, pace)
