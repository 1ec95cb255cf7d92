"""Streaming jobs must produce the same rows regardless of batching, restarts and replays."""

import gzip
import json
import os
import shutil
from datetime import datetime, timedelta
from decimal import Decimal
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from tenderlens.cleaning.datasets import EXPOSED_PERSONS, PROCESSES
from tenderlens.serving import dashboard
from tenderlens.sources.archive import Archive
from tenderlens.sources.snapshots import MissingSnapshot, Snapshots
from tenderlens.sources.versioned import VersionedTable
from tenderlens.streaming import (
    alerts,
    dedupe,
    messages,
    refresh,
    reloading,
    running,
    sql,
    totals,
)
from tenderlens.streaming.chain import StreamZones, run_alert_pipeline
from tenderlens.streaming.checks import CHECKS, Screen
from tenderlens.streaming.contracts import STORED_SCHEMA
from tenderlens.streaming.plain_lines import start_plain_ingest
from tenderlens.streaming.runtime import Pace, read_files
from tests.support import (
    CUTOFF_DATE,
    assert_matches_sql,
    create_cleaned_df,
    create_df,
    settings,
    collect_sorted_rows,
)

SINGLE_FILE_TRIGGER = Pace(max_files=1)
PROCESSING_TIME_TRIGGER = Pace(seconds=0.1)


@pytest.fixture(scope="module")
def lists(spark, archive):
    columns = {check.dataset: check.columns for check in CHECKS.values()}
    columns[PROCESSES] = running.HISTORY_COLUMNS
    return Archive(spark, archive).to_snapshots(columns, all_loads=True).location


@pytest.fixture
def zones(tmp_path):
    return StreamZones.under(str(tmp_path))


def split_into_batches(
    archive: str, table_name: str = "contract_events"
) -> list[pa.Table]:
    """Split the archived stream into four batches, with boundaries among the edge-case rows."""
    rows = pq.read_table(f"{archive}/{table_name}.parquet").sort_by("sequence_no")
    return [rows[:40], rows[40:70], rows[70:100], rows[100:]]


def write_input_batch(rows: pa.Table | list[dict], input_dir: str) -> None:
    if isinstance(rows, list):
        rows = pa.Table.from_pylist(rows, to_arrow_schema(STORED_SCHEMA))
    Path(input_dir).mkdir(parents=True, exist_ok=True)
    temp_file = Path(input_dir, ".draft")
    pq.write_table(rows, temp_file)
    temp_file.rename(f"{input_dir}/{rows['sequence_no'][0]}.parquet")


def make_event(sequence_no: int, event_time: str = "120000", **fields) -> dict:
    return {
        "sequence_no": sequence_no,
        "arrived_at": datetime(2024, 3, 31),
        "event_date": CUTOFF_DATE,
        "event_time": event_time,
        "id_no_contrato": f"C{sequence_no}",
        **fields,
    }


def make_message_json(sequence_no: int, **fields) -> str:
    return json.dumps({"sequence_no": sequence_no, "payload": json.dumps(fields)})


@pytest.fixture
def crashes(monkeypatch):
    """Make table updates fail once before committing batch 1 and once after committing batch 2."""
    pending_failures = {1, 2}
    replace_partitions = VersionedTable.replace_partitions

    def flaky_replace_partitions(table, df, partition, replaced_partitions, batch_id):
        should_fail = batch_id in pending_failures
        pending_failures.discard(batch_id)
        if not (should_fail and batch_id == 1):
            replace_partitions(table, df, partition, replaced_partitions, batch_id)
        if should_fail:
            raise RuntimeError("staged failure")

    monkeypatch.setattr(VersionedTable, "replace_partitions", flaky_replace_partitions)
    monkeypatch.setattr("tenderlens.streaming.sinks.BATCHES_PER_FOLD", 2)


def run_with_injected_failures(start_job, batches, input_dir):
    for batch_id, batch in enumerate(batches):
        write_input_batch(batch, input_dir)
        if batch_id in (1, 2):
            with pytest.raises(Exception, match="staged failure"):
                start_job().wait()
        start_job().wait()


def test_alerts_handle_failures_and_out_of_order_files(
    spark, archive, lists, zones, crashes
):
    def start_job():
        locations = (zones.contracts, lists, zones.results, zones.checkpoints)
        return alerts.start_alerts(spark, *locations, serving=zones.serving)

    run_with_injected_failures(
        start_job, split_into_batches(archive)[::-1], zones.contracts
    )
    assert_matches_sql(
        alerts.open_alert_table(spark, zones.serving).read(), archive, sql.ALL_ALERTS
    )
    assert_matches_sql(
        alerts.read_alerts(spark, zones.results), archive, sql.ALL_ALERTS
    )


@pytest.mark.parametrize("publishes", [True, False])
def test_batch_updates_state_only_once(spark, lists, zones, publishes):
    """Recomputing a batch would rewrite the same state store version, possibly concurrently."""
    locations = (zones.contracts, lists, zones.results, zones.checkpoints)
    options = {
        "serving": zones.serving if publishes else None,
        "names": ["fined_suppliers"],
    }
    for sequence_no in (1, 2):
        write_input_batch([make_event(sequence_no)], zones.contracts)
        job = alerts.start_alerts(spark, *locations, **options)
        job.wait()
        assert job.queries[0].lastProgress.stateOperators[0].numRowsUpdated == 1


def test_buyer_totals_recover_from_failures(spark, archive, lists, zones, crashes):
    locations = (zones.contracts, lists, zones.results, zones.checkpoints)
    start_job = partial(totals.start_buyer_totals, spark, *locations)
    run_with_injected_failures(start_job, split_into_batches(archive), zones.contracts)
    totals_df = totals.get_buyer_totals_table(spark, zones.results).read()
    assert_matches_sql(totals_df, archive, sql.BUYER_WINDOW_TOTALS)


def test_running_counts_handle_failures_and_out_of_order_files(
    spark, archive, lists, zones, crashes
):
    def start_job():
        locations = (zones.contracts, lists, zones.results, zones.checkpoints)
        return running.start_running_concentration(spark, *locations)

    first, second, third, fourth = split_into_batches(archive)
    run_with_injected_failures(
        start_job, [third, first, fourth, second], zones.contracts
    )
    alerts_df = running.read_running_alerts(spark, zones.results)
    assert_matches_sql(alerts_df, archive, sql.RUNNING_CONCENTRATION)


def test_running_counts_with_one_ingested_file_per_trigger(spark, lists, zones):
    parties = {"id_nit_entidad": "buyer", "id_nit_proveedor": "supplier"}
    events = [
        (1, "03", "A"),
        (2, "02", "B"),
        (3, "02", "A"),
        (4, "03", "B"),
        (5, "02", "C"),
    ]
    Path(zones.landed).mkdir()
    for run, batch in enumerate((events[:4], events[4:])):
        lines = [
            make_message_json(
                sequence_no,
                event_date=f"2024-04-{day}",
                id_no_contrato=contract_id,
                **parties,
            )
            for sequence_no, day, contract_id in batch
        ]
        Path(zones.landed, f"{run}.json").write_text("\n".join(lines))
        checkpoint_dir = f"{zones.checkpoints}/ingest"
        messages.start_ingest(
            spark, zones.landed, zones.contracts, zones.errors, checkpoint_dir
        ).wait()
        locations = (
            zones.contracts,
            lists,
            zones.results,
            f"{zones.checkpoints}/counts",
        )
        running.start_running_concentration(
            spark, *locations, SINGLE_FILE_TRIGGER
        ).wait()
    assert collect_sorted_rows(running.read_running_alerts(spark, zones.results)) == [
        ("A", 1, "buyer", "supplier", 1, "No"),
        ("B", 2, "buyer", "supplier", 2, "No"),
        ("C", 5, "buyer", "supplier", 3, "Si"),
    ]


def test_deduplicates_contracts_across_batches_and_restarts(spark, archive, zones):
    for batch in split_into_batches(archive):
        write_input_batch(batch, zones.contracts)
        dedupe.start_deduplication(
            spark, zones.contracts, zones.results, zones.checkpoints
        ).wait()
    deduplicated_df = dedupe.open_deduplicated_log(spark, zones.results).read()
    assert_matches_sql(deduplicated_df, archive, sql.FIRST_EVENTS)


def test_alerts_unchanged_when_lookups_exceed_broadcast_limit(
    spark, archive, lists, zones, monkeypatch
):
    monkeypatch.setattr(
        alerts, "Screen", lambda *args: Screen(*args, max_broadcast_bytes=0)
    )
    events_path = Archive(spark, archive).stream_path("contract_events")
    job = alerts.start_alerts(
        spark, events_path, lists, zones.results, zones.checkpoints
    )
    job.wait()
    plan = job.queries[0]._jsq.explainInternal(False)
    assert "InMemoryTableScan" in plan and "Broadcast" not in plan
    assert_matches_sql(
        alerts.read_alerts(spark, zones.results), archive, sql.ALL_ALERTS
    )


def test_missing_reference_snapshot_fails_job(spark, zones, tmp_path):
    with pytest.raises(MissingSnapshot):
        alerts.start_alerts(
            spark, zones.contracts, str(tmp_path), zones.results, zones.checkpoints
        )


@pytest.mark.parametrize("job", ["stream", "refresh"])
def test_alerts_exceeding_column_limits_are_logged_and_still_served(
    spark, lists, zones, job
):
    ids = ["", "C1", "x" * 101]
    events = [
        make_event(n, id_no_contrato=contract_id, id_nit_proveedor="9")
        for n, contract_id in enumerate(ids)
    ]
    write_input_batch(events, f"{zones.contracts}/event_date={CUTOFF_DATE}")
    locations = (zones.contracts, lists, zones.results)
    if job == "stream":
        alerts.start_alerts(
            spark, *locations, zones.checkpoints, serving=zones.serving
        ).wait()
    else:
        refresh.run_alert_refresh(
            spark, *locations, zones.serving, CUTOFF_DATE, cycles=[1]
        )
    dashboard.register_alert_view(spark, zones.serving)
    serving_df = spark.table(dashboard.ALERT_VIEW)
    assert collect_sorted_rows(serving_df.groupBy("id_no_contrato").count()) == [
        (contract_id, 8) for contract_id in ids
    ]
    quarantine_df = alerts.open_quarantine_log(spark, zones.serving).read()
    assert (
        collect_sorted_rows(quarantine_df, "id_no_contrato", "verdict")
        == [(ids[2], "too_long")] * 8
    )


@pytest.mark.parametrize("job", ["stream", "refresh"])
def test_json_results_are_complete_and_compressed_over_10x(spark, lists, zones, job):
    events = [
        make_event(sequence_no, id_nit_proveedor="9") for sequence_no in range(500)
    ]
    write_input_batch(events, f"{zones.contracts}/event_date={CUTOFF_DATE}")
    locations = (zones.contracts, lists, zones.results)
    if job == "stream":
        alerts.start_alerts(spark, *locations, zones.checkpoints).wait()
    else:
        refresh.run_alert_refresh(
            spark, *locations, zones.serving, CUTOFF_DATE, cycles=[1]
        )
    compressed = b"".join(
        file.read_bytes() for file in Path(zones.results).rglob("part-*")
    )
    lines = gzip.decompress(compressed).splitlines()
    keys = {
        (row["id_no_contrato"], row["nombre_indicador"])
        for row in map(json.loads, lines)
    }
    assert len(lines) == len(keys) == len(events) * len(CHECKS)
    assert 10 * len(compressed) < sum(map(len, lines))


def test_check_labels_fit_alert_column_limits():
    labels = [
        text
        for check in CHECKS.values()
        for text in (check.label.group, check.label.name)
    ]
    assert all(0 < len(label.encode()) <= 100 for label in labels)


def test_watermark_closes_old_windows_but_retains_contract_state(spark, lists, zones):
    locations = (zones.contracts, lists, zones.results, zones.checkpoints)
    options = {"names": ["exposed_persons", "fined_suppliers"], "lateness": "1 hour"}
    late_events = [
        make_event(2, "090000"),
        make_event(3, "113000", id_no_contrato="C1"),
    ]
    for batch in ([make_event(1, "120000")], late_events):
        write_input_batch(batch, zones.contracts)
        alerts.start_alerts(spark, *locations, serving=zones.serving, **options).wait()
    serving_df = alerts.open_alert_table(spark, zones.serving).read()
    rows = collect_sorted_rows(
        serving_df, "nombre_indicador", "id_no_contrato", "window_start"
    )
    assert [
        (name.split()[-1], contract_id, start.hour) for name, contract_id, start in rows
    ] == [
        ("PEP", "C1", 12),
        ("PEP", "C2", 9),
        ("multa", "C1", 11),
        ("multa", "C1", 12),
    ]


def test_closed_window_drops_late_events_in_next_batch(spark, zones):
    batches = [["120000", "120100", "121000"], ["120200", "120500"], ["122000"]]
    for batch_id, event_times in enumerate(batches):
        write_input_batch(
            [
                make_event(10 * batch_id + n, event_time)
                for n, event_time in enumerate(event_times)
            ],
            zones.contracts,
        )
        os.utime(
            f"{zones.contracts}/{10 * batch_id}.parquet", (batch_id + 1, batch_id + 1)
        )
    locations = (zones.contracts, zones.results, zones.checkpoints)
    totals.start_final_totals(spark, *locations, SINGLE_FILE_TRIGGER).wait()
    closed_windows = collect_sorted_rows(
        spark.read.parquet(zones.results), "window_start", "event_count"
    )
    assert [(start.minute, count) for start, count in closed_windows] == [
        (0, 2),
        (5, 1),
        (10, 1),
    ]


def test_running_stream_loads_new_reference_snapshot(spark, zones, tmp_path):
    snapshots = Snapshots(spark, f"{tmp_path}/typed")
    next_week = CUTOFF_DATE + timedelta(weeks=1)
    snapshots.write(
        EXPOSED_PERSONS,
        create_cleaned_df(spark, EXPOSED_PERSONS, [{"id_nit_pep": "1"}]),
        CUTOFF_DATE,
    )
    pre_snapshot_event = make_event(
        0, id_nit_proveedor="1", arrived_at=datetime(2024, 3, 30, 23, 59)
    )
    write_input_batch(
        [pre_snapshot_event, make_event(1, id_nit_proveedor="2")], zones.contracts
    )
    locations = (zones.contracts, snapshots.location, zones.results, zones.checkpoints)
    job = reloading.start_list_screening(spark, *locations, PROCESSING_TIME_TRIGGER)
    try:
        job.process_landed()
        new_snapshot_df = create_cleaned_df(
            spark, EXPOSED_PERSONS, [{"id_nit_pep": "2"}], next_week
        )
        snapshots.write(EXPOSED_PERSONS, new_snapshot_df, next_week)
        write_input_batch(
            [make_event(2, id_nit_proveedor="2", arrived_at=datetime(2024, 4, 7))],
            zones.contracts,
        )
        job.process_landed()
    finally:
        job.stop()
    assert collect_sorted_rows(
        reloading.open_screened_log(spark, zones.results).read()
    ) == [
        (0, "C0", None, "No"),
        (1, "C1", CUTOFF_DATE, "No"),
        (2, "C2", next_week, "Si"),
    ]


def test_pipeline_starts_from_empty_directories_and_resumes(
    spark, archive, lists, zones, tmp_path
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    stream_df = read_files(
        spark,
        str(input_dir),
        messages.MESSAGE_SCHEMA,
        "parquet",
        PROCESSING_TIME_TRIGGER,
    )
    first_batch, *remaining_batches = split_into_batches(archive, "contract_messages")
    job = run_alert_pipeline(stream_df, lists, zones, PROCESSING_TIME_TRIGGER)
    try:
        write_input_batch(first_batch, str(input_dir))
        job.process_landed()
    finally:
        job.stop()
    assert not alerts.open_alert_table(spark, zones.serving).read().isEmpty()
    for batch in remaining_batches:
        write_input_batch(batch, str(input_dir))
    run_alert_pipeline(stream_df, lists, zones).wait()

    serving_df = alerts.open_alert_table(spark, zones.serving).read()
    assert_matches_sql(serving_df, archive, sql.ALERTS_FROM_MESSAGES)
    rejected_df = spark.read.schema(messages.REJECTED_SCHEMA).json(
        f"{zones.errors}/delivery"
    )
    rejected_df = rejected_df.select("sequence_no", "shard_key", "reason", "payload")
    assert_matches_sql(rejected_df, archive, sql.DEAD_LETTERS)
    assert list(Path(zones.landed).glob("event_date=2024-04-03/*.json.snappy"))


def test_ingest_preserves_decimal_precision_and_rejects_malformed_lines(spark, zones):
    payload = (
        '{"event_date": "2024-04-02", "monto_contrato": 123456789012345678901.2345}'
    )
    Path(zones.landed).mkdir()
    # The second line is intentionally malformed.
    lines = [
        json.dumps({"sequence_no": 1, "payload": payload}),
        '{"sequence_no": 2, "pay',
    ]
    Path(zones.landed, "lines.json").write_text("\n".join(lines))
    locations = (zones.landed, zones.contracts, zones.errors, zones.checkpoints)
    messages.start_ingest(spark, *locations).wait()
    [(amount,)] = collect_sorted_rows(
        spark.read.parquet(zones.contracts), "monto_contrato"
    )
    assert str(amount) == "123456789012345678901.235"
    assert collect_sorted_rows(spark.read.json(zones.errors), "reason", "payload") == [
        ("malformed", lines[1])
    ]


def test_payloads_parse_exactly_without_length_or_depth_limits(spark):
    cases = {
        '"x": 1, "x": 2, "id_no_contrato": "a", "id_no_contrato": "b"': ("b", None),
        f'"monto_contrato": {"9" * 1100}': (None, None),
        f'"id_no_contrato": {"1234567890" * 4}': ("1234567890" * 4, None),
        '"monto_contrato": 1.234567890123456789012e20': (
            None,
            Decimal("123456789012345678901.2"),
        ),
        f'"monto_contrato": -0.0004{"9" * 1100}': (None, Decimal(0)),
        '"monto_contrato": 1e-10000, "id_no_contrato": "1 \\"2\\\\"': (
            '1 "2\\',
            Decimal(0),
        ),
        f'"x": {"[" * 2000}1{"]" * 2000}, "_seal": 1, "monto_contrato": {{"a": 1}}': (
            None,
            None,
        ),
    }
    # These JSON fragments are intentionally malformed.
    malformed = [
        '"x": 01',
        '"x": 1.',
        '"x": NaN',
        "1: 2",
        '"event_time": "\\x"',
        '}, {"x": 2',
    ]
    payloads = [
        f'{{{fields}, "event_date": "2024-04-02"}}' for fields in [*cases, *malformed]
    ]
    rows = [
        {"sequence_no": n, "payload": payload} for n, payload in enumerate(payloads)
    ]
    messages_df = create_df(spark, messages.MESSAGE_SCHEMA, rows)
    columns = ("sequence_no", "id_no_contrato", "monto_contrato")
    parsed_rows = collect_sorted_rows(messages.parse_contracts(messages_df), *columns)
    assert [row[1:] for row in parsed_rows] == list(cases.values())
    reasons_df = messages.parse_messages(messages_df).select("reason").dropna()
    assert collect_sorted_rows(reasons_df) == [("malformed",)] * len(malformed)


def test_plain_lines_are_numbered_in_file_order_across_splits_and_restarts(
    spark, zones
):
    line = json.dumps({"event_date": str(CUTOFF_DATE), "id_no_contrato": "C"})
    numbered_lines = "".join(
        line.replace('"C"', str(n)) + "\r\n" for n in range(1, 101)
    )
    locations = (zones.landed, zones.contracts, zones.errors, zones.checkpoints)
    Path(zones.landed).mkdir()
    for files in (
        {"z": (10, f"{line}\n\nping\n{line}"), "y": (20, numbered_lines)},
        {"x": (30, line)},
    ):
        for name, (mtime, text) in files.items():
            Path(zones.landed, name).write_text(text)
            os.utime(f"{zones.landed}/{name}", (mtime, mtime))
        with settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
            start_plain_ingest(spark, *locations).wait()

    second_file_rows = [(4 + n, n, str(n)) for n in range(1, 101)]
    expected = [(1, 1, "C"), (4, 4, "C"), *second_file_rows, (105, 1, "C")]
    columns = ("sequence_no", "line_no", "id_no_contrato")
    assert (
        collect_sorted_rows(spark.read.parquet(zones.contracts), *columns) == expected
    )
    rejected_rows = collect_sorted_rows(
        spark.read.json(zones.errors), "line_no", "payload", "shard_key"
    )
    assert [(*row[:2], row[2][-2:]) for row in rejected_rows] == [
        (2, "", "/z"),
        (3, "ping", "/z"),
    ]

    assert refresh.refresh_contracts(
        spark, zones.landed, zones.results, CUTOFF_DATE, plain=True
    )
    assert collect_sorted_rows(spark.read.parquet(zones.results), *columns) == expected


def test_refresh_ignores_uncommitted_files(spark, lists, zones, tmp_path):
    def create_uncommitted_copy(output_dir: str) -> None:
        [part_file] = Path(output_dir).glob("event_date=*/part-*")
        shutil.copy(part_file, part_file.with_name(f"part-99999{part_file.name[10:]}"))

    fields = {
        "event_date": str(CUTOFF_DATE),
        "event_time": "120000",
        "id_no_contrato": "C",
    }
    message = {"sequence_no": 1, "payload": json.dumps(fields | {"monto_contrato": 5})}
    write_input_batch(pa.Table.from_pylist([message]), f"{tmp_path}/inbox")
    run_alert_pipeline(
        messages.read_messages(spark, f"{tmp_path}/inbox"), lists, zones
    ).wait()
    create_uncommitted_copy(zones.landed)
    create_uncommitted_copy(zones.contracts)

    refresh_zones = StreamZones.under(f"{tmp_path}/again")
    assert refresh.refresh_contracts(
        spark, zones.landed, refresh_zones.contracts, CUTOFF_DATE
    )
    assert collect_sorted_rows(
        spark.read.parquet(refresh_zones.contracts), "sequence_no"
    ) == [(1,)]
    locations = (zones.contracts, lists, refresh_zones.results, refresh_zones.serving)
    refresh.run_alert_refresh(spark, *locations, CUTOFF_DATE, cycles=[1])
    serving_df = alerts.open_alert_table(spark, refresh_zones.serving).read()
    assert set(collect_sorted_rows(serving_df, "monto_contrato")) == {(Decimal(5),)}


def test_refresh_processes_late_rows_from_previous_day(
    spark, lists, zones, monkeypatch
):
    monkeypatch.setattr(refresh, "today", lambda: CUTOFF_DATE + timedelta(days=1))
    for sequence_no, day in enumerate(
        (CUTOFF_DATE - timedelta(days=1), CUTOFF_DATE, refresh.today())
    ):
        file = Path(zones.landed, f"event_date={day}", "late.json")
        file.parent.mkdir(parents=True)
        fields = {
            "event_date": str(day),
            "event_time": "235959",
            "id_no_contrato": f"C{sequence_no}",
        }
        file.write_text(make_message_json(sequence_no, **fields))
    refresh.run_contract_refresh(spark, zones.landed, zones.contracts, cycles=[1])
    locations = (zones.contracts, lists, zones.results, zones.serving)
    refresh.run_alert_refresh(spark, *locations, cycles=[1])
    assert set(
        collect_sorted_rows(spark.read.json(zones.results), "id_no_contrato")
    ) == {("C1",), ("C2",)}
    serving_df = alerts.open_alert_table(spark, zones.serving).read()
    assert set(collect_sorted_rows(serving_df, "id_no_contrato")) == {("C2",)}


def test_refresh_overwrites_one_results_partition_and_entire_serving_table(
    spark, zones, tmp_path
):
    snapshots = Snapshots(spark, f"{tmp_path}/typed")
    next_day = CUTOFF_DATE + timedelta(days=1)
    for check in CHECKS.values():
        Path(snapshots.path(check.dataset)).mkdir(parents=True)
    job = refresh.AlertRefresh(snapshots, zones.contracts, zones.results, zones.serving)
    assert not job.run(CUTOFF_DATE)
    assert not Path(zones.results).exists()

    write_input_batch(
        [make_event(1, id_nit_proveedor="9")],
        f"{zones.contracts}/event_date={CUTOFF_DATE}/morning",
    )
    write_input_batch(
        [make_event(2, id_nit_proveedor="9")],
        f"{zones.contracts}/event_date={next_day}",
    )
    assert job.run(CUTOFF_DATE) and job.run(next_day)
    snapshots.write(
        EXPOSED_PERSONS,
        create_cleaned_df(spark, EXPOSED_PERSONS, [{"id_nit_pep": "9"}]),
        CUTOFF_DATE,
    )
    assert job.run(next_day) and job.run(next_day)
    assert len(list(Path(zones.serving, "data").iterdir())) == 3

    group_columns = ("id_no_contrato", "tipo_alerta_irregularidad")
    latest_counts = [("C2", "No", 7), ("C2", "Si", 1)]
    assert (
        collect_sorted_rows(job.table.read().groupBy(*group_columns).count())
        == latest_counts
    )
    result_counts_df = spark.read.json(zones.results).groupBy(*group_columns).count()
    assert collect_sorted_rows(result_counts_df) == [("C1", "No", 8), *latest_counts]


def test_failed_cycle_is_retried_up_to_max_attempts(monkeypatch):
    sleep_calls = []
    outcomes = iter([OSError, None, OSError, OSError, None])
    monkeypatch.setattr(refresh.time, "sleep", sleep_calls.append)

    def flaky_step():
        if error := next(outcomes):
            raise error

    with pytest.raises(OSError):
        refresh.repeat(flaky_step, pause_seconds=60, attempts=2)
    assert sleep_calls == [60, 60, 60]
