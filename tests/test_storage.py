from collections import Counter
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tenderlens.cleaning.datasets import EXPOSED_PERSONS, REGISTRY
from tenderlens.plans import registry
from tenderlens.serving import dashboard
from tenderlens.serving.publishing import open_indicator_table
from tenderlens.sources import versioned
from tenderlens.sources.partitioned import replace_partitions
from tenderlens.sources.scratch import materialize, shared_folder, temporary_scratch
from tenderlens.sources.snapshots import MissingSnapshot, Snapshots
from tenderlens.sources.versioned import VersionedTable
from tenderlens.streaming import sinks
from tests.support import (
    CUTOFF_DATE,
    create_cleaned_df,
    get_final_plan,
    create_df,
    settings,
    count_shuffled_rows,
    collect_sorted_rows,
)

EARLIER = date(2024, 3, 24)
LATER = date(2024, 4, 7)


@pytest.fixture
def snapshots(spark, tmp_path):
    store = Snapshots(spark, f"{tmp_path}/typed")
    for cutoff_date, person_id in ((EARLIER, "old"), (CUTOFF_DATE, "new")):
        df = create_cleaned_df(
            spark, EXPOSED_PERSONS, [{"id_nit_pep": person_id}], cutoff_date
        )
        store.write(EXPOSED_PERSONS, df, cutoff_date)
    return store


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(
        spark, f"{tmp_path}/table", StructType.fromDDL("day string, value int")
    )


def test_snapshot_read_scans_single_date_partition(snapshots):
    latest_df = snapshots.latest(EXPOSED_PERSONS)
    assert collect_sorted_rows(latest_df, "id_nit_pep") == [("new",)]
    assert all(
        f"fecha_corte_datos={CUTOFF_DATE}" in file for file in latest_df.inputFiles()
    )


def test_missing_snapshot_is_distinguished_from_empty_snapshot(spark, snapshots):
    later_date = date(2024, 4, 7)
    assert snapshots.as_of(EXPOSED_PERSONS, later_date).isEmpty()
    with pytest.raises(MissingSnapshot):
        snapshots.required(EXPOSED_PERSONS, later_date)
    with pytest.raises(MissingSnapshot):
        snapshots.latest(REGISTRY)
    snapshots.write(
        EXPOSED_PERSONS,
        create_cleaned_df(spark, EXPOSED_PERSONS, [], later_date),
        later_date,
    )
    assert snapshots.required(EXPOSED_PERSONS, later_date).isEmpty()


def test_snapshot_is_not_visible_until_write_completes(spark, snapshots, monkeypatch):
    def write_then_fail(*args):
        replace_partitions(*args)
        raise RuntimeError("staged failure")

    dfs_by_dataset = {
        dataset: create_cleaned_df(spark, dataset, [{}], LATER)
        for dataset in (EXPOSED_PERSONS, REGISTRY)
    }
    with monkeypatch.context() as patch:
        patch.setattr(
            "tenderlens.sources.snapshots.replace_partitions", write_then_fail
        )
        for dataset, df in dfs_by_dataset.items():
            with pytest.raises(RuntimeError, match="staged failure"):
                snapshots.write(dataset, df)
    assert collect_sorted_rows(snapshots.latest(EXPOSED_PERSONS), "id_nit_pep") == [
        ("new",)
    ]
    assert snapshots.all_loads(EXPOSED_PERSONS).count() == 2
    with pytest.raises(MissingSnapshot, match="not complete"):
        snapshots.latest(REGISTRY)
    snapshots.write(EXPOSED_PERSONS, dfs_by_dataset[EXPOSED_PERSONS])
    assert snapshots.cut_dates(EXPOSED_PERSONS) == [EARLIER, CUTOFF_DATE, LATER]


def test_failed_write_preserves_previous_version(spark, table):
    table.replace(create_df(spark, table.schema, [("a", 1)]))
    previous_version_df = table.read()
    failing_df = spark.range(4).select(
        F.lit("b").alias("day"), (1 / (F.col("id") - 3)).alias("value")
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace(failing_df)
    assert collect_sorted_rows(table.read()) == [("a", 1)]
    table.replace(create_df(spark, table.schema, [("c", 3)]))
    assert collect_sorted_rows(table.read()) == [("c", 3)]
    assert collect_sorted_rows(previous_version_df) == [("a", 1)]


def test_indicator_view_reflects_latest_published_version(spark, tmp_path):
    table = open_indicator_table(spark, str(tmp_path))
    names = ["first", "second"]
    dashboard.register_indicator_view(spark, str(tmp_path))
    for name in names:
        table.replace(create_df(spark, table.schema, [{"nombre_indicador": name}]))
        assert collect_sorted_rows(
            spark.sql("SELECT nombre_indicador FROM batch_indicators")
        ) == [(name,)]


def test_replace_partitions_does_not_rewrite_other_partitions(spark, table):
    df = create_df(spark, table.schema, [("a", 1), ("b", 2), ("c", 3)])
    table.replace_partitions(df, F.col("day"), [], batch_id=0)
    original_files = table.read(["a"]).inputFiles()
    table.replace_partitions(
        create_df(spark, table.schema, [("b", 4)]), F.col("day"), ["b", "c"], 1
    )
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 4)]
    assert table.read(["a"]).inputFiles() == original_files
    assert table.includes(1) and not table.includes(2)
    with pytest.raises(ValueError, match="not replaced"):
        table.replace_partitions(df, F.col("day"), ["b"], 2)


def create_upsert_table(spark, path) -> sinks.UpsertTable:
    schema = StructType.fromDDL("key string, day date, value int")
    moved_from_expr = (
        f"filter(partitions, day -> key = 'moves' AND day >= '{CUTOFF_DATE}')"
    )
    change_exprs = {"withdrawn": "value IS NULL", "moved_from": moved_from_expr}
    return sinks.UpsertTable(
        spark, str(path), schema, "struct(key)", "day", **change_exprs
    )


def test_upsert_reads_are_consistent_before_and_after_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sinks, "BATCHES_PER_FOLD", 3)
    table = create_upsert_table(spark, tmp_path)
    reader_session = spark.newSession()
    reader_session.sql(
        f"CREATE TEMPORARY VIEW live AS {create_upsert_table(reader_session, tmp_path).live_sql()}"
    )
    assert collect_sorted_rows(reader_session.table("live")) == []
    # Versions are listed once per query, so every part of the plan reads the same batch.
    assert (
        reader_session.table("live")
        ._jdf.queryExecution()
        .analyzed()
        .toString()
        .count("] text")
        == 1
    )
    batches = [
        [
            ("old", EARLIER, 0),
            ("a", CUTOFF_DATE, 1),
            (None, CUTOFF_DATE, 1),
            ("moves", CUTOFF_DATE, 1),
        ],
        [
            ("a", CUTOFF_DATE, None),
            ("b", CUTOFF_DATE, 2),
            (None, CUTOFF_DATE, 2),
            ("moves", LATER, 2),
        ],
        [("b", CUTOFF_DATE, 3), ("moves", CUTOFF_DATE, 3)],
        [],
    ]
    latest_by_key, old_partition_files = {}, []
    for batch_id, batch in enumerate(batches):
        table.upsert(create_df(spark, table.schema, batch), batch_id)
        latest_by_key |= {key: (key, day, value) for key, day, value in batch}
        expected = Counter(row for row in latest_by_key.values() if row[2] is not None)
        assert (
            Counter(collect_sorted_rows(table.read()))
            == Counter(collect_sorted_rows(reader_session.table("live")))
            == expected
        )
        old_partition_files.append(
            [file for file in table.read().inputFiles() if str(EARLIER) in file]
        )
    assert old_partition_files[0] and old_partition_files[-1] == old_partition_files[0]
    assert "Join" not in get_final_plan(table.read())


def test_upsert_writes_only_batch_rows_and_view_survives_version_expiry(
    spark, tmp_path
):
    table = create_upsert_table(spark, tmp_path)
    bytes_written = []
    seen_files = set()
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW live AS {table.live_sql()}")
    for batch_id in range(40):
        ids_df = spark.range(50 * batch_id, 50 * batch_id + 100, 1, 1)
        batch_df = ids_df.selectExpr(
            "md5(hex(id)) key", f"DATE '{CUTOFF_DATE}' day", f"{batch_id} AS value"
        )
        table.upsert(batch_df, batch_id)
        new_files = set(tmp_path.rglob("*.parquet")) - seen_files
        bytes_written.append(sum(file.stat().st_size for file in new_files))
        seen_files |= new_files
        if batch_id % 13 == 0:
            result = spark.sql("SELECT count(*), max(value) FROM live").first()
            assert result == (50 * batch_id + 100, batch_id)
    non_compaction_bytes = (
        bytes_written[1 : sinks.BATCHES_PER_FOLD]
        + bytes_written[sinks.BATCHES_PER_FOLD + 1 :]
    )
    assert max(non_compaction_bytes) < 1.1 * min(non_compaction_bytes)


def create_updated_table(spark, path) -> tuple[sinks.UpsertTable, list[tuple]]:
    """Insert 5,000 rows for one day, update or delete 20, and return the table and expected rows."""
    initial_rows = [(str(n), CUTOFF_DATE, 0) for n in range(5000)]
    change_rows = [(str(n), CUTOFF_DATE, 1 if n < 10 else None) for n in range(20)]
    table = create_upsert_table(spark, path)
    for batch_id, batch in enumerate((initial_rows, change_rows)):
        table.upsert(create_df(spark, table.schema, batch), batch_id)
    return table, sorted(change_rows[:10] + initial_rows[20:])


def test_merge_on_read_shuffles_changes_instead_of_full_partitions(spark, tmp_path):
    table, expected = create_updated_table(spark, tmp_path)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for df in (table.read(), spark.sql(table.live_sql())):
            assert 0 < count_shuffled_rows(df) < 200
            assert collect_sorted_rows(df) == expected


@pytest.mark.parametrize("slots", [1, 64])
def test_hash_collisions_do_not_drop_unchanged_rows(
    spark, tmp_path, monkeypatch, slots
):
    monkeypatch.setattr(sinks, "CHANGE_SLOTS", slots)
    table, expected = create_updated_table(spark, tmp_path)
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(spark.sql(table.live_sql()))
        == expected
    )


def test_writer_expires_only_its_own_versions(spark, table, monkeypatch):
    monkeypatch.setattr(versioned, "KEPT_VERSIONS", 2)
    table.replace(create_df(spark, table.schema, [("of another run", 0)]))
    other_run_df = table.read()
    writer = VersionedTable(spark, table.path, table.schema)
    for value in range(4):
        writer.replace(create_df(spark, table.schema, [("a", value)]))
    assert len(list(Path(table.path, "data").iterdir())) == 3
    assert collect_sorted_rows(other_run_df) == [("of another run", 0)]
    assert collect_sorted_rows(table.read()) == [("a", 3)]


def test_correction_overwrites_only_affected_partitions(spark, tmp_path):
    snapshots = Snapshots(spark, f"{tmp_path}/typed")
    rows = [
        {"tipo_estado_matricula": status} for status in ("CANCELADA", "Cancelada", None)
    ]
    snapshots.write(REGISTRY, create_cleaned_df(spark, REGISTRY, rows * 2), CUTOFF_DATE)
    for correction in ([rows[0] | {"fecha_cancelacion": "20240101"}], []):
        summary_df = registry.apply_correction(
            snapshots, create_cleaned_df(spark, REGISTRY, correction)
        )
        assert collect_sorted_rows(summary_df) == [
            (CUTOFF_DATE, None, 2, 0),
            (CUTOFF_DATE, "CANCELADA", 1, 1),
            (CUTOFF_DATE, "Cancelada", 2, 0),
        ]


def test_registry_merge_resumes_after_last_merged_snapshot(spark, tmp_path):
    snapshots = Snapshots(spark, f"{tmp_path}/typed")
    records_by_date = {
        EARLIER: [("1", "ACTIVA"), ("2", "ACTIVA")],
        CUTOFF_DATE: [("1", None), ("3", "ACTIVA")],
    }
    for cutoff_date, records in records_by_date.items():
        rows = [
            {
                "id_camara": "07",
                "id_matricula_mercantil": registration_id,
                "tipo_estado_matricula": status,
            }
            for registration_id, status in records
        ]
        snapshots.write(
            REGISTRY, create_cleaned_df(spark, REGISTRY, rows, cutoff_date), cutoff_date
        )
        merged_df = registry.run_registry_merge(
            spark, snapshots.location, f"{tmp_path}/current"
        )
    columns = (
        "id_matricula_mercantil",
        "tipo_estado_matricula",
        "first_cut",
        "last_cut",
    )
    assert collect_sorted_rows(merged_df, *columns) == [
        ("1", None, EARLIER, CUTOFF_DATE),
        ("2", "ACTIVA", EARLIER, EARLIER),
        ("3", "ACTIVA", CUTOFF_DATE, CUTOFF_DATE),
    ]
    assert len(list((tmp_path / "current/data").iterdir())) == 2
    assert collect_sorted_rows(
        registry.upsert_load(merged_df, snapshots.as_of(REGISTRY, CUTOFF_DATE))
    ) == collect_sorted_rows(merged_df)


def test_temporary_scratch_deletes_only_files_written_in_context(spark):
    retained_df = materialize(spark.range(1), "kept")
    with temporary_scratch(spark):
        temp_files = materialize(spark.range(1), "gone").inputFiles()
    assert all(file.startswith(f"file://{shared_folder(spark)}") for file in temp_files)
    assert not any(Path(file.removeprefix("file://")).exists() for file in temp_files)
    assert collect_sorted_rows(retained_df) == [(0,)]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=cluster_context))
