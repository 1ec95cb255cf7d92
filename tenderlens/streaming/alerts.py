"""Streaming contract alerts: runs all checks in one query with a single stateful aggregation."""

from collections.abc import Iterable
from functools import partial
from operator import call

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tenderlens.functions.dates import to_utc_date
from tenderlens.functions.identifiers import is_valid_supplier_id
from tenderlens.functions.numbers import sum_amounts
from tenderlens.serving.schemas import ACCEPTED, ALERT_TABLE
from tenderlens.session import run_each
from tenderlens.sources.snapshots import Snapshots, Sources
from tenderlens.streaming.checks import CHECKS, Check, Screen
from tenderlens.streaming.contracts import (
    ALERT,
    CONTRACT,
    WINDOW_DAY,
    WINDOW_SECONDS,
    read_contracts,
    with_event_timestamp,
    to_alert_flag,
)
from tenderlens.streaming.runtime import (
    AVAILABLE_NOW,
    Pace,
    StreamJob,
    for_each_batch,
    for_each_materialized_batch,
)
from tenderlens.streaming.sinks import BatchLog, UpsertTable


def aggregate_contract_states(
    events: DataFrame, screen: Screen, lateness: str | None = None
) -> DataFrame:
    """Aggregate events into check state: one row per contract and one per contract and window.

    All aggregates are order-independent, so batch boundaries, late events and restarts do not
    affect the result. On a stream, the contract-level row is emitted only in the micro-batch
    that contains the contract's first event.
    """
    scopes = {
        check.first_event_only: (
            F.lit(None) if check.first_event_only else _window_start("event_at")
        )
        for check in screen.checks
    }
    scoped_events = screen.apply(
        with_event_timestamp(events.filter(F.col(CONTRACT).isNotNull()))
    ).select(
        CONTRACT,
        "sequence_no",
        "event_at",
        "monto_contrato",
        "hits",
        is_valid_supplier_id().alias("has_supplier"),
        F.current_timestamp().alias("taken_at"),
        F.explode(F.array(*scopes.values()).cast("array<timestamp_ltz>")).alias(
            "scope"
        ),
    )
    if lateness:
        scoped_events = scoped_events.withWatermark("scope", lateness)
    is_contract_scope = F.isnull("scope")

    def aggregate_by_scope(column: str, window_agg: Column) -> Column:
        first_value = F.min_by(column, "sequence_no")
        return (
            F.when(is_contract_scope, first_value).otherwise(window_agg).alias(column)
        )

    states = scoped_events.groupBy(CONTRACT, "scope").agg(
        aggregate_by_scope("event_at", F.max("event_at")),
        aggregate_by_scope("monto_contrato", sum_amounts("monto_contrato")),
        aggregate_by_scope("hits", F.bit_or("hits")),
        F.min_by("has_supplier", "sequence_no").alias("has_supplier"),
        F.min_by("taken_at", "sequence_no").alias("taken_at"),
        (F.min("taken_at") != F.max("taken_at")).alias("seen_before"),
        to_utc_date(F.min("event_at")).alias("first_day"),
        to_utc_date(F.max("event_at")).alias("last_day"),
    )
    return states.filter(
        ~is_contract_scope | (F.col("taken_at") == F.current_timestamp())
    )


def build_alert_rows(states: DataFrame, screen: Screen) -> DataFrame:
    """Build a "Si" or "No" alert row for each state row and applicable check.

    If files arrive out of order, a contract's actual first event may show that a check does not
    apply. In that case, a row with a null alert flag is emitted to retract the earlier alert.
    """

    def build_check_result(check: Check) -> Column:
        in_scope = F.isnull("scope") == check.first_event_only
        is_eligible = F.col("has_supplier") if check.needs_supplier else F.lit(True)
        return F.struct(
            F.lit(check.label.group).alias("nombre_grupo_indicador"),
            F.lit(check.label.name).alias("nombre_indicador"),
            F.when(is_eligible, to_alert_flag(screen.matched(check))).alias(ALERT),
            (in_scope & (is_eligible | F.col("seen_before"))).alias("applies"),
        )

    window_start = _window_start("event_at")
    return (
        states.select(
            CONTRACT,
            F.inline(F.array(*map(build_check_result, screen.checks))),
            "monto_contrato",
            window_start.alias("window_start"),
            F.timestamp_seconds(F.unix_seconds(window_start) + WINDOW_SECONDS).alias(
                "window_end"
            ),
            F.col("event_at").alias("fecha_ejecucion"),
            "first_day",
            "last_day",
        )
        .filter("applies")
        .drop("applies")
    )


def start_alerts(
    spark: SparkSession,
    contracts: str,
    sources: Sources,
    results: str,
    checkpoint: str,
    *,
    serving: str | None = None,
    names: Iterable[str] = tuple(CHECKS),
    lateness: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> StreamJob:
    """Start a stream that screens contract files against the latest snapshots in ``sources``.

    Each micro-batch writes new and updated alerts to ``results`` as gzip JSON and, if ``serving``
    is set, upserts them into that table. Rows that violate the table's declared schema are still
    upserted, and are also written to the quarantine log (see ``open_quarantine_log``). All checks
    run in one query, so they fail and resume together.

    By default, late events are always processed. Setting ``lateness`` (e.g. "2 days") adds a
    watermark: older windows are evicted and no longer updated, leaving one state row per contract.
    """
    screen = Screen(Snapshots(spark, sources), [CHECKS[name] for name in names])
    alert_log = BatchLog(spark, results, ALERT_TABLE.struct, "json")
    serving_table = open_alert_table(spark, serving) if serving else None

    def write_batch(states: DataFrame, batch_id: int) -> None:
        alert_log.write(build_alert_rows(states, screen), batch_id)

    def write_and_upsert_batch(states: DataFrame, batch_id: int) -> None:
        alerts = build_alert_rows(states, screen)
        writers = [
            partial(alert_log.write, alerts, batch_id),
            partial(serving_table.upsert, alerts, batch_id),
            partial(report_misfits, states, screen, serving, batch_id),
        ]
        run_each(spark, call, writers)

    states = aggregate_contract_states(
        read_contracts(spark, contracts, pace), screen, lateness
    )
    if serving_table:
        query = for_each_materialized_batch(
            states, write_and_upsert_batch, checkpoint, pace
        )
    else:
        query = for_each_batch(states, write_batch, checkpoint, pace)
    return StreamJob(query, release=screen.close)


def read_alerts(spark: SparkSession, results: str) -> DataFrame:
    """Read the latest version of each alert from the JSON results, excluding retracted alerts."""
    alert_log = BatchLog(spark, results, ALERT_TABLE.struct, "json")
    return alert_log.latest(F.expr(_key())).dropna(subset=ALERT)


def open_alert_table(spark: SparkSession, serving: str) -> UpsertTable:
    """Open the alert serving table, partitioned by day.

    A late-arriving first event can move a contract's alerts to a different partition.
    """
    days_in_range = (
        "filter(partitions, day -> day BETWEEN string(first_day) AND string(last_day))"
    )
    previous_partitions = f"if(first_day = last_day, NULL, {days_in_range})"
    schema = ALERT_TABLE.struct
    delete_condition = f"{ALERT} IS NULL"
    return UpsertTable(
        spark,
        serving,
        schema,
        _key(),
        WINDOW_DAY,
        delete_condition,
        previous_partitions,
        CONTRACT,
    )


def open_quarantine_log(spark: SparkSession, serving: str) -> BatchLog:
    schema = ALERT_TABLE.struct.add("verdict", StringType())
    return BatchLog(spark, f"{serving}/misfits", schema, "json")


def report_misfits(
    states: DataFrame, screen: Screen, serving: str, batch_id: int
) -> None:
    """Write alerts that fail schema validation to the quarantine log.

    Alert labels are constants, so only the state columns need to be validated.
    """
    validation_result = ALERT_TABLE.only(states.columns).verdict(
        states, empty_is_missing=False
    )
    invalid_states = states.filter(validation_result != ACCEPTED)
    if invalid_states.count():
        invalid_alerts = (
            build_alert_rows(invalid_states, screen)
            .dropna(subset=ALERT)
            .withColumn("verdict", validation_result)
        )
        open_quarantine_log(states.sparkSession, serving).write(
            invalid_alerts, batch_id
        )


def _window_start(timestamp_col: str) -> Column:
    seconds = F.unix_seconds(timestamp_col)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(WINDOW_SECONDS)))


def _key() -> str:
    """Return the alert key as a SQL expression. The window is included only for windowed checks."""
    windowed_checks = tuple(
        check.label.name for check in CHECKS.values() if not check.first_event_only
    )
    window_expr = f"if(nombre_indicador IN {windowed_checks}, window_start, NULL)"
    return f"struct({CONTRACT}, nombre_indicador, {window_expr} AS window)"
