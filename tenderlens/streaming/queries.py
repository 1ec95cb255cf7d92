"""Run streaming jobs to completion over an archive's recorded stream, in a scratch directory."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from tenderlens.cleaning.datasets import PROCESSES
from tenderlens.reports.consistency import reconcile_contracts
from tenderlens.sources.archive import DEFAULT_CUT_DATE, Archive
from tenderlens.sources.partitioned import read_partition
from tenderlens.sources.scratch import scratch_folder
from tenderlens.streaming import (
    alerts,
    dedupe,
    messages,
    refresh,
    reloading,
    running,
    totals,
)
from tenderlens.streaming.chain import StreamZones, run_alert_pipeline
from tenderlens.streaming.checks import CHECKS
from tenderlens.streaming.contracts import CONTRACT, CONTRACT_COLUMNS, STORED_SCHEMA
from tenderlens.streaming.replay import Replay, arrival_date
from tenderlens.streaming.runtime import AVAILABLE_NOW, StreamJob

EVENTS = "contract_events"
MESSAGES = "contract_messages"
DEFAULT_MESSAGE_DAY = date(2024, 4, 3)


def _read_message_stream(archive: Archive) -> DataFrame:
    return messages.read_messages(archive.spark, archive.stream_path(MESSAGES))


def write_watchlist_snapshots(
    archive: Archive, check_names: Iterable[str] = tuple(CHECKS)
) -> str:
    columns_by_dataset = {
        CHECKS[name].dataset: CHECKS[name].columns for name in check_names
    }
    return archive.to_snapshots(columns_by_dataset, all_loads=True).location


def _create_scratch_zones(spark: SparkSession) -> StreamZones:
    return StreamZones.under(scratch_folder(spark, "stream"))


def delivered_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid messages after delivery to files partitioned by event date."""
    zones = _create_scratch_zones(spark)
    stream = _read_message_stream(Archive(spark, folder))
    messages.start_delivery(
        stream, zones.landed, zones.errors, zones.checkpoints, AVAILABLE_NOW
    ).wait()
    delivered_df = spark.read.schema(messages.DELIVERED_SCHEMA).json(zones.landed)
    return delivered_df.select("sequence_no", "event_date", "payload")


def dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Return the invalid messages with their rejection reasons."""
    zones = _create_scratch_zones(spark)
    stream = _read_message_stream(Archive(spark, folder))
    StreamJob(
        messages.start_dead_letters(stream, zones.errors, zones.checkpoints)
    ).wait()
    rejected_df = spark.read.schema(messages.REJECTED_SCHEMA).json(zones.errors)
    return rejected_df.select("sequence_no", "shard_key", "reason", "payload")


def _ingest(spark: SparkSession, replay: Replay, runs: Iterable[int]) -> DataFrame:
    zones = _create_scratch_zones(spark)
    for run_no in runs:
        replay.release(str(run_no))
        paths = (replay.stream_path, zones.contracts, zones.errors, zones.checkpoints)
        messages.start_ingest(spark, *paths, run_no=run_no).wait()
    schema = StructType([*STORED_SCHEMA]).add("run_no", IntegerType())
    return spark.read.schema(schema).parquet(zones.contracts)


def ingested_contracts(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the recorded messages and return the typed contract rows."""
    replay = Replay(Archive(spark, folder).raw(MESSAGES), F.lit(1), "json")
    return _ingest(spark, replay, runs=[1]).select(*CONTRACT_COLUMNS)


def ingested_across_restarts(
    spark: SparkSession, folder: str, restart_day: date = DEFAULT_MESSAGE_DAY
) -> DataFrame:
    """Return ingested rows with their run numbers, restarting on ``restart_day`` and at the end."""
    run_no = F.when(arrival_date() < restart_day, 1).otherwise(2)
    replay = Replay(Archive(spark, folder).raw(MESSAGES), run_no, "json")
    ingested_df = _ingest(spark, replay, runs=[1, 2, 3])
    return ingested_df.select(
        "sequence_no", "event_date", CONTRACT, "monto_contrato", "run_no"
    )


def refreshed_contracts(
    spark: SparkSession, folder: str, day: date = DEFAULT_MESSAGE_DAY
) -> DataFrame:
    """Return the typed contracts for ``day``, rebuilt after each arrival date is replayed."""
    contracts_path = _create_scratch_zones(spark).contracts
    delivered_df = messages.filter_valid_messages(Archive(spark, folder).raw(MESSAGES))
    delivered_df = delivered_df.select(messages.DELIVERED_SCHEMA.names)
    replay = Replay(delivered_df, arrival_date(), "json", by_event_date=True)
    refresh.run_contract_refresh(
        spark, replay.folder, contracts_path, day, pause_seconds=0, cycles=replay
    )
    return read_partition(spark, contracts_path, STORED_SCHEMA).select(
        *CONTRACT_COLUMNS
    )


def deduplicated_contracts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first event of each contract."""
    zones = _create_scratch_zones(spark)
    events_path = Archive(spark, folder).stream_path(EVENTS)
    dedupe.start_deduplication(
        spark, events_path, zones.results, zones.checkpoints
    ).wait()
    return dedupe.read_deduplicated(spark, zones.results)


def reconciled_contracts(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each contract's first event against the weekly processes export."""
    archive = Archive(spark, folder)
    return reconcile_contracts(archive.raw(EVENTS), archive.load(PROCESSES))


def buyer_window_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate events, politically exposed winners and amounts by buyer and five-minute window."""
    archive = Archive(spark, folder)
    zones = _create_scratch_zones(spark)
    inputs = (
        archive.stream_path(EVENTS),
        write_watchlist_snapshots(archive, ["exposed_persons"]),
    )
    totals.start_buyer_totals(spark, *inputs, zones.results, zones.checkpoints).wait()
    return totals.get_buyer_totals_table(spark, zones.results).read()


def final_window_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Run once per arrival date and return finalized window totals, excluding late events."""
    zones = _create_scratch_zones(spark)
    replay = Replay(Archive(spark, folder).raw(EVENTS), arrival_date(), "parquet")
    paths = (replay.stream_path, zones.results, zones.checkpoints)
    for _ in replay:
        totals.start_final_totals(spark, *paths).wait()
    return read_partition(spark, zones.results, totals.FINAL_TOTALS_SCHEMA)


def screened_on_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """Screen each event against the politically exposed persons list as of its arrival time."""
    archive = Archive(spark, folder)
    zones = _create_scratch_zones(spark)
    inputs = (
        archive.stream_path(EVENTS),
        write_watchlist_snapshots(archive, ["exposed_persons"]),
    )
    reloading.start_list_screening(
        spark, *inputs, zones.results, zones.checkpoints
    ).wait()
    return reloading.open_screened_log(spark, zones.results).read()


def running_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Return each contract's running award count for its buyer, supplier and year."""
    archive = Archive(spark, folder)
    zones = _create_scratch_zones(spark)
    history = archive.to_snapshots({PROCESSES: running.HISTORY_COLUMNS}, all_loads=True)
    inputs = (archive.stream_path(EVENTS), history.location)
    running.start_running_concentration(
        spark, *inputs, zones.results, zones.checkpoints
    ).wait()
    return running.read_running_alerts(spark, zones.results)


def _run_alert_check(spark: SparkSession, folder: str, check_name: str) -> DataFrame:
    archive = Archive(spark, folder)
    zones = _create_scratch_zones(spark)
    inputs = (
        archive.stream_path(EVENTS),
        write_watchlist_snapshots(archive, [check_name]),
    )
    alerts.start_alerts(
        spark, *inputs, zones.results, zones.checkpoints, names=[check_name]
    ).wait()
    return alerts.read_alerts(spark, zones.results)


def concentration_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Flag contracts whose buyer has already awarded the supplier two or more processes."""
    return _run_alert_check(spark, folder, "concentration")


def inactive_supplier_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Flag contracts whose company has a cancelled business registration."""
    return _run_alert_check(spark, folder, "inactive_suppliers")


def exposed_person_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Flag contracts whose supplier is a politically exposed person."""
    return _run_alert_check(spark, folder, "exposed_persons")


def sensitive_post_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Flag contracts whose supplier holds a sensitive public post."""
    return _run_alert_check(spark, folder, "sensitive_posts")


def cancelled_contractor_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Flag contracts whose supplier was the legal representative in a cancelled contract."""
    return _run_alert_check(spark, folder, "cancelled_contractors")


def fined_supplier_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Flag contracts whose supplier name matches a fined or sanctioned supplier."""
    return _run_alert_check(spark, folder, "fined_suppliers")


def unfinished_work_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Flag contracts whose supplier name matches a supplier with unfinished public works."""
    return _run_alert_check(spark, folder, "unfinished_works")


def fiscal_liability_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Flag contracts whose responsible party has been held fiscally liable."""
    return _run_alert_check(spark, folder, "fiscal_liability")


def serve_all_alerts(archive: Archive) -> str:
    """Run all eight checks over all recorded events and return the serving table's path."""
    zones = _create_scratch_zones(archive.spark)
    inputs = (archive.stream_path(EVENTS), write_watchlist_snapshots(archive))
    outputs = (zones.results, zones.checkpoints)
    alerts.start_alerts(archive.spark, *inputs, *outputs, serving=zones.serving).wait()
    return zones.serving


def all_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the serving table after running all eight checks over all recorded events."""
    return alerts.open_alert_table(
        spark, serve_all_alerts(Archive(spark, folder))
    ).read()


def refreshed_alerts(
    spark: SparkSession, folder: str, day: date = DEFAULT_CUT_DATE
) -> DataFrame:
    """Return the serving table's alerts for ``day``, recomputed after each arrival date."""
    archive = Archive(spark, folder)
    zones = _create_scratch_zones(spark)
    replay = Replay(archive.raw(EVENTS), arrival_date(), "parquet", by_event_date=True)
    paths = (
        replay.folder,
        write_watchlist_snapshots(archive),
        zones.results,
        zones.serving,
    )
    refresh.run_alert_refresh(spark, *paths, day, pause_seconds=0, cycles=replay)
    return alerts.open_alert_table(spark, zones.serving).read()


def alerts_from_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Deliver, ingest and screen the raw messages, then return the serving table."""
    archive = Archive(spark, folder)
    zones = _create_scratch_zones(spark)
    run_alert_pipeline(
        _read_message_stream(archive), write_watchlist_snapshots(archive), zones
    ).wait()
    return alerts.open_alert_table(spark, zones.serving).read()
