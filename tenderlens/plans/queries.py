"""Snapshot queries and registry history maintenance on an archive."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlens.cleaning.datasets import EXPOSED_PERSONS, REGISTRY
from tenderlens.cleaning.layout import SNAPSHOT_DATE_COLUMN
from tenderlens.operators.combine import union_all
from tenderlens.plans import registry
from tenderlens.sources.archive import DEFAULT_CUT_DATE, Archive
from tenderlens.sources.scratch import scratch_folder

PREVIOUS_CUT_DATE = DEFAULT_CUT_DATE - timedelta(weeks=1)


def snapshot_as_of(
    spark: SparkSession, folder: str, cut_date: date = PREVIOUS_CUT_DATE
) -> DataFrame:
    """Return the business registry as of ``cut_date``, reading only that snapshot's files."""
    columns = (
        *registry.REGISTRATION_KEYS,
        "nombre_razon_social",
        "id_empresa",
        "id_nit_empresa",
        "tipo_estado_matricula",
        "fecha_cancelacion",
    )
    snapshots = Archive(spark, folder).to_snapshots({REGISTRY: columns}, all_loads=True)
    return snapshots.as_of(REGISTRY, cut_date).select(*columns, SNAPSHOT_DATE_COLUMN)


def snapshot_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the parties in the latest registry and politically exposed persons snapshots."""
    party_columns = {
        REGISTRY: ("id_nit_empresa", "nombre_razon_social"),
        EXPOSED_PERSONS: ("id_nit_pep", "nombre_pep"),
    }
    snapshots = Archive(spark, folder).to_snapshots(party_columns, all_loads=True)
    return union_all(
        snapshots.latest(dataset)
        .select(F.lit(dataset.name), *columns, SNAPSHOT_DATE_COLUMN)
        .toDF("dataset", "party_id", "party_name", SNAPSHOT_DATE_COLUMN)
        for dataset, columns in party_columns.items()
    )


def registry_changes(
    spark: SparkSession,
    folder: str,
    old: date = PREVIOUS_CUT_DATE,
    new: date = DEFAULT_CUT_DATE,
) -> DataFrame:
    """Return the registrations added, removed or changed between two weekly loads."""
    loads = Archive(spark, folder).all_loads(REGISTRY)
    cut_date = F.col(SNAPSHOT_DATE_COLUMN)
    return registry.diff_loads(
        loads.filter(cut_date == old), loads.filter(cut_date == new)
    )


def registry_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all weekly loads into one table with the latest record for each registration."""
    columns = (*registry.REGISTRATION_KEYS, *registry.DETAIL_COLUMNS)
    snapshots = Archive(spark, folder).to_snapshots({REGISTRY: columns}, all_loads=True)
    return registry.run_registry_merge(
        spark, snapshots.location, scratch_folder(spark, "registry")
    )
