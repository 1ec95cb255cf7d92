"""A versioned Parquet table with atomic commits, so readers never see a partial write."""

import json
import uuid
from collections import deque
from collections.abc import Collection
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tenderlens.sources.files import HadoopFileSystem
from tenderlens.sources.partitioned import create_empty_df

# Number of its own versions that a long-running writer retains for in-flight readers.
KEPT_VERSIONS = 20


@dataclass(frozen=True)
class Version:
    """Version manifest: each partition's data directory and the batch that produced the version."""

    number: int = 0
    folders: dict[str, str] = field(default_factory=dict)
    batch_id: int | None = None


class VersionedTable:
    """Table that writes data to new directories, then commits by creating a small manifest file.

    An interrupted write leaves the previous version intact. Supports concurrent readers but
    only one writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._files = HadoopFileSystem(spark)
        self._own_versions: deque[Version] = deque()
        self._own_folders: set[str] = set()

    def version(self) -> Version:
        manifests = [
            n for n in self._files.names(f"{self.path}/versions") if n.endswith(".json")
        ]
        if not manifests:
            return Version()
        return Version(
            **json.loads(self._files.read_text(f"{self.path}/versions/{manifests[-1]}"))
        )

    def read(
        self, partitions: Collection[str] | None = None, version: Version | None = None
    ) -> DataFrame:
        """Read the given partitions (default: all) at the given version (default: latest)."""
        paths = [
            f"{self.path}/{data_dir}"
            for partition, data_dir in (version or self.version()).folders.items()
            if partitions is None or partition in partitions
        ]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def includes(self, batch_id: int) -> bool:
        """Return whether the batch is already committed, so that a replay can skip it."""
        last_batch_id = self.version().batch_id
        return last_batch_id is not None and batch_id <= last_batch_id

    def replace(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Overwrite the entire table with ``df``, creating the table if needed."""
        data_dir = f"{self._new_folder()}/part=all"
        df.select(self.schema.names).write.parquet(f"{self.path}/{data_dir}")
        self._commit(self.version(), {}, {"all": data_dir}, batch_id)

    def replace_partitions(
        self,
        df: DataFrame,
        partition_expr: Column,
        target_partitions: Collection[str],
        batch_id: int,
    ) -> None:
        """Overwrite ``target_partitions`` with ``df`` without rewriting any other partition."""
        previous = self.version()
        commit_dir = self._new_folder()
        output_df = df.select(*self.schema.names, partition_expr.alias("part"))
        output_df.write.partitionBy("part").parquet(f"{self.path}/{commit_dir}")
        partition_values = self._files.partition_values(
            f"{self.path}/{commit_dir}", "part"
        )
        unchanged_dirs = {
            name: data_dir
            for name, data_dir in previous.folders.items()
            if name not in target_partitions
        }
        if conflicts := unchanged_dirs.keys() & partition_values:
            raise ValueError(
                f"rows fall into partitions that are not replaced: {sorted(conflicts)}"
            )
        new_dirs = {value: f"{commit_dir}/part={value}" for value in partition_values}
        self._commit(previous, unchanged_dirs, new_dirs, batch_id)

    def live_sql(self) -> str:
        """Return a WITH clause that resolves the latest version at query time.

        It defines two CTEs: ``latest``, one row with the ``folders`` map, and ``stored``, the data
        with its ``part`` column. Spark relists both for each query, manifests first, and prunes
        other versions' directories. An empty version 0 makes this work before the first commit.
        """
        if not self._files.exists(self._pointer(Version())):
            empty_df = create_empty_df(self.spark, self.schema)
            empty_df.write.parquet(
                f"{self.path}/data/commit=base/part=none", mode="ignore"
            )
            self._files.create(self._pointer(Version()), json.dumps(asdict(Version())))
        root = self.path.replace("`", "``")
        read_options = "WITH (ignoreMissingFiles = true)"
        return f"""
            WITH latest AS (
                SELECT from_json(max_by(value, _metadata.file_name), 'folders map<string, string>')
                       .folders AS folders
                FROM text.`{root}/versions` {read_options}),
            stored AS (
                SELECT * FROM parquet.`{root}/data` {read_options}
                WHERE array_contains((SELECT map_values(folders) FROM latest),
                                     concat('data/commit=', commit, '/part=', part)))
        """

    def _new_folder(self) -> str:
        commit_dir = f"data/commit=c{uuid.uuid4().hex}"
        self._own_folders.add(commit_dir)
        return commit_dir

    def _pointer(self, version: Version) -> str:
        return f"{self.path}/versions/{version.number:012d}.json"

    def _commit(
        self,
        previous: Version,
        unchanged_dirs: dict[str, str],
        new_dirs: dict[str, str],
        batch_id: int | None,
    ) -> None:
        version = Version(previous.number + 1, unchanged_dirs | new_dirs, batch_id)
        self._files.create(self._pointer(version), json.dumps(asdict(version)))
        self._own_versions.append(version)
        self._own_folders.update(new_dirs.values())
        if len(self._own_versions) > KEPT_VERSIONS:
            self._expire_oldest()

    def _expire_oldest(self) -> None:
        """Delete this writer's oldest version and directories it wrote that no retained one uses."""
        self._files.discard(self._pointer(self._own_versions.popleft()))
        referenced_dirs = {
            data_dir
            for version in self._own_versions
            for data_dir in version.folders.values()
        }
        referenced_dirs |= {data_dir.rpartition("/")[0] for data_dir in referenced_dirs}
        for data_dir in self._own_folders - referenced_dirs:
            self._files.discard(f"{self.path}/{data_dir}")
        self._own_folders &= referenced_dirs
