"""Idempotent sinks for streams with updated rows: replaying a micro-batch is safe."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tenderlens.operators.dedupe import keep_first
from tenderlens.sources.files import HadoopFileSystem
from tenderlens.sources.partitioned import (
    COMPRESSED_JSON,
    read_partition,
    replace_partitions,
)
from tenderlens.sources.versioned import VersionedTable

BATCHES_PER_FOLD = 30
# Changed keys are hashed into this many buckets, which caps the broadcast size at any data volume.
CHANGE_SLOTS = 2**22
# Separates the base partition name from the batch ID in the name of a delta.
_LAYER_SEPARATOR = "~"
_BASE_PARTITION_SQL = f"substring_index(part, '{_LAYER_SEPARATOR}', 1)"


class BatchLog:
    """Stores each batch's new and updated rows in its own partition, which a replay overwrites."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, file_format: str
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.file_format = file_format

    def write(self, df: DataFrame, batch_id: int) -> None:
        batch_df = df.select(*self.schema.names, F.lit(batch_id).alias("batch_id"))
        options = COMPRESSED_JSON if self.file_format == "json" else {}
        replace_partitions(
            batch_df, self.path, ["batch_id"], self.file_format, **options
        )

    def read(self) -> DataFrame:
        """Return every row written. Intended for append-only logs."""
        return self._numbered().drop("batch_id")

    def latest(self, key: Column) -> DataFrame:
        """Return the latest record for each key."""
        df = self._numbered()
        if (
            len(HadoopFileSystem(self.spark).partition_values(self.path, "batch_id"))
            > 1
        ):
            df = keep_first(df.withColumn("_key", key), ["_key"], [F.desc("batch_id")])
        return df.select(self.schema.names)

    def _numbered(self) -> DataFrame:
        schema = StructType([*self.schema, StructField("batch_id", LongType())])
        return read_partition(
            self.spark, self.path, schema, file_format=self.file_format
        )


class UpsertTable:
    """A partitioned merge-on-read table that is up to date after every batch.

    A batch writes only its own rows, as a delta on each affected partition, and readers take each
    key's row from its latest delta. Deltas are periodically compacted into their base partitions.
    Other partitions are never joined or rewritten, so cost does not grow with the table's history.

    ``key``, ``partition`` and ``withdrawn`` are SQL expressions; ``withdrawn`` is the delete
    condition. If a row's partition can change, ``moved_from`` is the array of its possible previous
    partitions, and may reference the array of all ``partitions``. If rows tend to be updated
    together, ``subject`` is the part of the key that they share.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: str,
        partition: str,
        withdrawn: str = "false",
        moved_from: str = "NULL",
        subject: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._key = key
        self._partition = f"string({partition})"
        self._withdrawn = withdrawn
        self._moved_from = moved_from
        self._subject = subject or key
        metadata_schema = StructType.fromDDL("_batch long, _removed boolean")
        self._stored = VersionedTable(
            spark, path, StructType([*schema, *metadata_schema])
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Return the current rows of the given partitions, or of all partitions by default."""
        version = self._stored.version()
        names = {
            n
            for n in version.folders
            if partitions is None or _get_base_partition(n) in partitions
        }
        deltas = {name for name in names if _LAYER_SEPARATOR in name}
        to_merge = deltas | set(map(_get_base_partition, deltas))
        base_only_df = self._stored.read(names - to_merge, version).select(
            self.schema.names
        )
        if not deltas:
            return base_only_df
        part_column = F.regexp_extract(
            "_metadata.file_path", "part=([^/]*)/[^/]*$", 1
        ).alias("part")
        older, newer = (
            self._stored.read(n, version).select("*", part_column)
            for n in (to_merge, deltas)
        )
        merge_sql = self._overlay("{older}", "{newer}")
        return base_only_df.union(self.spark.sql(merge_sql, older=older, newer=newer))

    def live_sql(self) -> str:
        """Return SQL that reads the rows current at query time, from any session or application."""
        is_delta = f"contains(part, '{_LAYER_SEPARATOR}')"
        bases_with_deltas = f"transform(filter(map_keys(folders), part -> {is_delta}), part -> {_BASE_PARTITION_SQL})"
        needs_merge = f"array_contains((SELECT {bases_with_deltas} FROM latest), {_BASE_PARTITION_SQL})"
        older = f"(SELECT * FROM stored WHERE {needs_merge})"
        newer = f"(SELECT * FROM stored WHERE {is_delta})"
        return f"""{self._stored.live_sql()}
            SELECT {", ".join(self.schema.names)} FROM stored WHERE NOT {needs_merge}
            UNION ALL {self._overlay(older, newer)}"""

    def includes(self, batch_id: int) -> bool:
        return self._stored.includes(batch_id)

    def replace(self, df: DataFrame) -> None:
        self._settle(df, self._stored.version().folders, None)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch with at most one row per key, unless it has already been committed."""
        if self.includes(batch_id):
            return
        existing_partitions = sorted(
            set(map(_get_base_partition, self._stored.version().folders))
        )
        df = df.withColumn(
            "partitions", F.lit(existing_partitions).cast("array<string>")
        )
        previous_partitions = f"coalesce({self._moved_from}, array())"
        target_partitions = f"explode(array_union(array({self._partition}), {previous_partitions})) AS _place"
        is_tombstone = f"_place != {self._partition} OR ({self._withdrawn}) AS _removed"
        changes_df = df.selectExpr("*", target_partitions).selectExpr(
            "*", f"{batch_id}L AS _batch", is_tombstone
        )

        is_delta = F.col("_place").isin(existing_partitions)
        partition_name = F.concat(
            "_place", F.when(is_delta, f"{_LAYER_SEPARATOR}{batch_id}").otherwise("")
        )
        output_df = changes_df.filter(is_delta | ~F.col("_removed"))
        self._stored.replace_partitions(output_df, partition_name, [], batch_id)
        if batch_id % BATCHES_PER_FOLD == 0:
            self._fold(batch_id)

    def _fold(self, batch_id: int) -> None:
        names = self._stored.version().folders
        if to_compact := {
            _get_base_partition(name) for name in names if _LAYER_SEPARATOR in name
        }:
            self._settle(
                self.read(to_compact),
                [n for n in names if _get_base_partition(n) in to_compact],
                batch_id,
            )

    def _settle(
        self, df: DataFrame, replaced_partitions: Collection[str], batch_id: int | None
    ) -> None:
        base_df = df.selectExpr("*", "-1L AS _batch", "false AS _removed")
        self._stored.replace_partitions(
            base_df, F.expr(self._partition), replaced_partitions, batch_id
        )

    def _overlay(self, older: str, newer: str) -> str:
        """Build the merge SQL. Only changed hash buckets can be stale, so no others are shuffled."""
        columns = ", ".join(self.schema.names)
        join_keys = f"{self._key} AS _key, {_BASE_PARTITION_SQL} AS _base"
        bucket = f"pmod(xxhash64({self._subject}), {CHANGE_SLOTS}) AS _slot"
        candidates = (
            f"(SELECT *, {join_keys}, {bucket} FROM {older} WHERE NOT _removed) a"
        )
        changed_buckets = (
            f"(SELECT DISTINCT {bucket} FROM {newer}) c ON a._slot = c._slot"
        )
        return f"""
            SELECT /*+ BROADCAST(c) */ {columns} FROM {candidates} ANTI JOIN {changed_buckets}
            UNION ALL
            SELECT /*+ BROADCAST(c) */ {columns} FROM {candidates} SEMI JOIN {changed_buckets}
            ANTI JOIN (SELECT _batch, {join_keys} FROM {newer}) b
            ON a._key = b._key AND a._base = b._base AND a._batch < b._batch"""


def _get_base_partition(name: str) -> str:
    return name.partition(_LAYER_SEPARATOR)[0]
