"""Change detection and incremental upserts for weekly business registry loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from tenderlens.cleaning.datasets import REGISTRY
from tenderlens.cleaning.layout import SNAPSHOT_DATE_COLUMN
from tenderlens.operators.dedupe import group_by_hashed_keys
from tenderlens.sources.snapshots import Snapshots, Sources
from tenderlens.sources.versioned import VersionedTable

REGISTRATION_KEYS = ("id_camara", "id_matricula_mercantil")
# A load may contain stale duplicates; keep the row that sorts highest by these columns.
RECENCY_COLUMNS = (
    "fecha_actualizacion",
    "tipo_estado_matricula",
    "id_nit_rep_leg",
    "nombre_razon_social",
)
DETAIL_COLUMNS = (
    "nombre_razon_social",
    "tipo_estado_matricula",
    "id_nit_rep_leg",
    "fecha_actualizacion",
)

CURRENT_SCHEMA = StructType(
    [REGISTRY.schema[column] for column in (*REGISTRATION_KEYS, *DETAIL_COLUMNS)]
    + [StructField("first_cut", DateType()), StructField("last_cut", DateType())]
)


def diff_loads(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return registrations added, removed, or changed in status or representative between loads.

    Deduplicating and comparing the two loads takes a single shuffle.
    """
    is_new = F.col("is_new")
    combined = old.withColumn("is_new", F.lit(False)).unionByName(
        new.withColumn("is_new", F.lit(True))
    )
    row = F.struct(*RECENCY_COLUMNS[:3])
    paired = group_by_hashed_keys(
        combined.dropna(subset=REGISTRATION_KEYS), *REGISTRATION_KEYS
    ).agg(
        F.max(F.when(~is_new, row)).alias("old"),
        F.max(F.when(is_new, row)).alias("new"),
    )
    status = [F.col(f"{side}.tipo_estado_matricula") for side in ("old", "new")]
    representative = [F.col(f"{side}.id_nit_rep_leg") for side in ("old", "new")]
    is_unchanged = F.equal_null(*status) & F.equal_null(*representative)
    change_kind = F.when(F.isnull("old"), "added").when(F.isnull("new"), "removed")
    return paired.select(
        *REGISTRATION_KEYS,
        change_kind.when(~is_unchanged, "changed").alias("change_kind"),
        status[0].alias("old_status"),
        status[1].alias("new_status"),
        representative[0].alias("old_representative"),
        representative[1].alias("new_representative"),
    ).filter(F.col("change_kind").isNotNull())


def apply_correction(snapshots: Snapshots, correction: DataFrame) -> DataFrame:
    """Overwrite only the partitions present in ``correction``.

    Returns each partition's resulting row count and number of rows with a cancellation date.
    """
    snapshots.write(REGISTRY, correction)
    return (
        snapshots.all_loads(REGISTRY)
        .groupBy(SNAPSHOT_DATE_COLUMN, *REGISTRY.partition_by)
        .agg(
            F.count("*").alias("row_count"),
            F.count("fecha_cancelacion").alias("dated_rows"),
        )
    )


def upsert_load(current: DataFrame, load: DataFrame) -> DataFrame:
    """Upsert a load into ``current``, retaining registrations missing from the load.

    The latest cut date takes precedence, so the merge is idempotent and handles out-of-order loads.
    """
    cut_dates = [
        F.col(SNAPSHOT_DATE_COLUMN).alias(name) for name in ("first_cut", "last_cut")
    ]
    incoming = load.dropna(subset=REGISTRATION_KEYS).select(
        *REGISTRATION_KEYS, *DETAIL_COLUMNS, *cut_dates
    )
    merged = group_by_hashed_keys(
        current.unionByName(incoming), *REGISTRATION_KEYS
    ).agg(
        F.max(F.struct("last_cut", *RECENCY_COLUMNS)).alias("row"),
        F.min("first_cut").alias("first_cut"),
    )
    return merged.select(*REGISTRATION_KEYS, "row.*", "first_cut").select(
        CURRENT_SCHEMA.names
    )


def run_registry_merge(
    spark: SparkSession, sources: Sources, destination: str
) -> DataFrame:
    """Incrementally merge the stored loads into the table at ``destination``, oldest first.

    Each load creates a new table version, and each run resumes after the last merged load.
    """
    snapshots = Snapshots(spark, sources)
    table = VersionedTable(spark, destination, CURRENT_SCHEMA)
    for cut_date in snapshots.cut_dates(REGISTRY):
        if not table.includes(cut_date.toordinal()):
            merged = upsert_load(table.read(), snapshots.as_of(REGISTRY, cut_date))
            table.replace(merged, cut_date.toordinal())
    return table.read()
