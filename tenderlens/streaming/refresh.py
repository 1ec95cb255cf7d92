"""Stateless alternative to streaming: periodically recompute a full daily partition.

Each cycle depends only on the input files, so no checkpoint is needed and a corrected watchlist
applies to the whole day at once.
"""

import itertools
import logging
import time
from collections.abc import Callable, Iterable
from contextlib import closing
from datetime import date, datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tenderlens.serving.schemas import ALERT_TABLE
from tenderlens.sources.files import HadoopFileSystem
from tenderlens.sources.partitioned import COMPRESSED_JSON, replace_partitions
from tenderlens.sources.scratch import materialize_if_any, temporary_scratch
from tenderlens.sources.snapshots import Snapshots, Sources
from tenderlens.streaming import alerts, messages, plain_lines
from tenderlens.streaming.checks import CHECKS, Screen
from tenderlens.streaming.contracts import STORED_SCHEMA

logger = logging.getLogger(__name__)

# Contract dates use the portal's time zone.
PORTAL_ZONE = ZoneInfo("America/Bogota")
INGEST_PAUSE_SECONDS = 90
ALERT_PAUSE_SECONDS = 60
ATTEMPTS = 3
# Number of days before today to keep refreshing, to pick up end-of-day and late-arriving data.
DAYS_BACK = 1


def today() -> date:
    return datetime.now(PORTAL_ZONE).date()


def repeat(
    step: Callable[[], object],
    pause_seconds: float,
    cycles: Iterable | None = None,
    attempts: int = ATTEMPTS,
) -> None:
    """Run ``step`` once per item of ``cycles``, or forever, with up to ``attempts`` tries each."""
    for cycle_index, _ in enumerate(itertools.count() if cycles is None else cycles):
        for attempt in range(1, attempts + 1):
            if cycle_index or attempt > 1:
                time.sleep(pause_seconds)
            try:
                step()
                break
            except Exception:
                if attempt == attempts:
                    raise
                logger.exception("attempt %d of %d failed", attempt, attempts)


def refresh_contracts(
    spark: SparkSession, landed: str, contracts: str, day: date, plain: bool = False
) -> bool:
    """Rebuild a day's typed contracts from its landed messages. Return False if there are none.

    Set ``plain`` for contract lines without an envelope, whether or not partitioned by event date.
    """
    with temporary_scratch(spark):
        messages_df = (
            _read_plain_messages(spark, landed, day)
            if plain
            else _read_landed_messages(spark, landed, day)
        )
        if messages_df is None:
            return False
        contracts_df = messages.parse_contracts(messages_df).filter(
            F.col("event_date") == day
        )
        if contracts_df.isEmpty():
            return False
        replace_partitions(contracts_df, contracts, ["event_date"])
    return True


class AlertRefresh:
    """Recomputes a day's alerts, listing the latest watchlists and the day's files on each cycle.

    The watchlist lookups are rebuilt only if their files have changed. If no input has changed,
    the cycle leaves the existing results in place.
    """

    def __init__(
        self, snapshots: Snapshots, contracts: str, results: str, serving: str
    ):
        self.snapshots = snapshots
        self.contracts = contracts
        self.results = results
        self.table = alerts.open_alert_table(snapshots.spark, serving)
        self._screen: Screen | None = None
        self._list_files: set[str] = set()
        self._inputs: dict[date, int] = {}
        self._served: date | None = None

    def run(self, day: date, serve: bool = True) -> bool:
        """Overwrite the day's JSON results and the serving table. Return False if no contracts."""
        spark = self.snapshots.spark
        events_df = _read_day(spark, self.contracts, day, STORED_SCHEMA, "parquet")
        if events_df is None:
            return False
        screen = self._latest_screen()
        event_files = [
            file for file in events_df.inputFiles() if f"/event_date={day}/" in file
        ]
        input_hash = hash(frozenset([*event_files, *self._list_files]))
        if input_hash != self._inputs.get(day) or (serve and day != self._served):
            with temporary_scratch(spark):
                states_df = materialize_if_any(
                    alerts.aggregate_contract_states(events_df, screen), "states"
                )
                if states_df is None:
                    return False
                self._publish(states_df, screen, day, serve)
            self._inputs[day] = input_hash
        return True

    def close(self) -> None:
        if self._screen:
            self._screen.close()
            self._screen = None

    def _publish(
        self, states_df: DataFrame, screen: Screen, day: date, serve: bool
    ) -> None:
        alerts_df = alerts.build_alert_rows(states_df, screen)
        results_df = alerts_df.select(
            *ALERT_TABLE.struct.names, F.lit(day).alias("event_date")
        )
        replace_partitions(
            results_df, self.results, ["event_date"], "json", **COMPRESSED_JSON
        )
        if serve:
            alerts.report_misfits(states_df, screen, self.table.path, day.toordinal())
            self.table.replace(alerts_df)
            self._served = day

    def _latest_screen(self) -> Screen:
        snapshot_dfs = [
            self.snapshots.latest(check.dataset) for check in CHECKS.values()
        ]
        files = {
            file for snapshot_df in snapshot_dfs for file in snapshot_df.inputFiles()
        }
        if not self._screen or files != self._list_files:
            self.close()
            self._screen, self._list_files = (
                Screen(self.snapshots, CHECKS.values()),
                files,
            )
        return self._screen


def run_contract_refresh(
    spark: SparkSession,
    landed: str,
    contracts: str,
    day: date | None = None,
    *,
    plain: bool = False,
    days_back: int = DAYS_BACK,
    pause_seconds: float = INGEST_PAUSE_SECONDS,
    cycles: Iterable | None = None,
) -> None:
    """Periodically refresh typed contracts for ``day``, or today and ``days_back`` prior days."""

    def run_cycle() -> None:
        for refresh_date in _get_refresh_dates(day, days_back):
            refresh_contracts(spark, landed, contracts, refresh_date, plain)

    repeat(run_cycle, pause_seconds, cycles)


def run_alert_refresh(
    spark: SparkSession,
    contracts: str,
    sources: Sources,
    results: str,
    serving: str,
    day: date | None = None,
    *,
    days_back: int = DAYS_BACK,
    pause_seconds: float = ALERT_PAUSE_SECONDS,
    cycles: Iterable | None = None,
) -> None:
    """Periodically refresh alerts for ``day``, or today and ``days_back`` prior days.

    The serving table holds the latest of these days that has contracts.
    """

    def run_cycle() -> None:
        served = False
        for refresh_date in _get_refresh_dates(day, days_back):
            served |= refresh.run(refresh_date, serve=not served)

    with closing(
        AlertRefresh(Snapshots(spark, sources), contracts, results, serving)
    ) as refresh:
        repeat(run_cycle, pause_seconds, cycles)


def _get_refresh_dates(day: date | None, days_back: int) -> list[date]:
    return (
        [day]
        if day
        else [today() - timedelta(days=offset) for offset in range(days_back + 1)]
    )


def _read_landed_messages(
    spark: SparkSession, landed: str, day: date
) -> DataFrame | None:
    lines_df = _read_day(spark, landed, day, messages.LANDED_SCHEMA, "json")
    return None if lines_df is None else messages.landed_to_messages(lines_df)


def _read_plain_messages(
    spark: SparkSession, landed: str, day: date
) -> DataFrame | None:
    fs = HadoopFileSystem(spark)
    path = (
        f"{landed}/event_date={day}"
        if fs.partition_values(landed, "event_date")
        else landed
    )
    if not fs.exists(path):
        return None
    lines_df = plain_lines.with_file_metadata(
        spark.read.text(path, recursiveFileLookup=True)
    )
    return plain_lines.to_numbered_messages(lines_df)[0]


def _read_day(
    spark: SparkSession, folder: str, day: date, schema: StructType, file_format: str
) -> DataFrame | None:
    """Read a day's partition, using the file sink's metadata log, if any, to skip failed batches."""
    fs = HadoopFileSystem(spark)
    path = f"{folder}/event_date={day}"
    if not fs.exists(path):
        return None
    reader = spark.read.format(file_format).schema(schema)
    if fs.exists(f"{folder}/_spark_metadata"):
        return reader.load(folder).filter(F.col("event_date") == day)
    return reader.load(path, recursiveFileLookup=True).withColumn(
        "event_date", F.lit(day)
    )
