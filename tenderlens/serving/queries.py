"""Entry points that run publishing and dashboard summaries on an archive."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StructField, StructType

from tenderlens.indicators.queries import all_indicators, backfill_results
from tenderlens.serving import dashboard
from tenderlens.serving.publishing import publish_results
from tenderlens.sources.archive import Archive
from tenderlens.sources.partitioned import read_partition
from tenderlens.sources.scratch import materialize, scratch_folder
from tenderlens.streaming.alerts import start_alerts
from tenderlens.streaming.chain import StreamZones
from tenderlens.streaming.queries import (
    EVENTS,
    write_watchlist_snapshots,
    serve_all_alerts,
)
from tenderlens.streaming.replay import Replay, arrival_date
from tenderlens.streaming.runtime import Pace

PUBLISHED_DATES = (date(2024, 3, 17), date(2024, 3, 24), date(2024, 3, 24))


def publish_batch_results(
    spark: SparkSession, folder: str, run_dates: Sequence[date] = PUBLISHED_DATES
) -> DataFrame:
    """Backfill, publish each run date in order and return the table, which holds only the last."""
    results_path = backfill_results(Archive(spark, folder))
    serving_path = scratch_folder(spark, "serving")
    for run_date in run_dates[:-1]:
        publish_results(spark, results_path, serving_path, run_date)
    return publish_results(spark, results_path, serving_path, run_dates[-1])


def dashboard_batch_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the ten indicators by group, with a grand total."""
    return dashboard.summarize_indicator_groups(
        materialize(all_indicators(spark, folder), "indicators")
    )


def dashboard_stream_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the stream's screened contracts and alerts by day and indicator."""
    dashboard.register_alert_view(spark, serve_all_alerts(Archive(spark, folder)))
    return dashboard.query_daily_alerts(spark)


def dashboard_live_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the results of the same dashboard query after each day of replayed events.

    The view is registered once, before any event arrives, and the stream runs throughout.
    """
    archive = Archive(spark, folder)
    zones = StreamZones.under(scratch_folder(spark, "stream"))
    replay = Replay(archive.raw(EVENTS), arrival_date(), "parquet")
    output_path = scratch_folder(spark, "answers")
    dashboard.register_alert_view(spark, zones.serving)
    paths = (
        replay.stream_path,
        write_watchlist_snapshots(archive),
        zones.results,
        zones.checkpoints,
    )
    job = start_alerts(spark, *paths, serving=zones.serving, pace=Pace(seconds=0.1))
    try:
        for day in replay:
            job.process_landed()
            dashboard.query_alert_totals(spark).write.parquet(
                f"{output_path}/round_date={day}"
            )
    finally:
        job.stop()
    fields = [
        StructField("round_date", DateType()),
        *dashboard.query_alert_totals(spark).schema,
    ]
    return read_partition(spark, output_path, StructType(fields))
