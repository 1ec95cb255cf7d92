"""Directory listings and small marker files on any file system that Spark supports."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem API that uses the session's configuration."""

    def __init__(self, spark: SparkSession):
        self._path_of = spark._jvm.org.apache.hadoop.fs.Path
        self._configuration = spark._jsc.hadoopConfiguration()

    def _locate(self, path: str):
        hadoop_path = self._path_of(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def matches(self, pattern: str) -> bool:
        """Return whether any path matches the glob pattern."""
        fs, hadoop_path = self._locate(pattern)
        return bool(fs.globStatus(hadoop_path))

    def names(self, directory: str) -> list[str]:
        """Return sorted, non-hidden entry names, or an empty list if the directory is missing."""
        fs, hadoop_path = self._locate(directory)
        if not fs.exists(hadoop_path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
        return sorted(name for name in names if not name.startswith("."))

    def partition_values(self, directory: str, column: str) -> list[str]:
        """Return sorted values of the ``column=value`` partitions directly under ``directory``."""
        prefix = f"{column}="
        return [
            name.removeprefix(prefix)
            for name in self.names(directory)
            if name.startswith(prefix)
        ]

    def total_bytes(self, path: str) -> int:
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def sizes(self, path: str) -> Iterator[int]:
        """Yield the size in bytes of each file at or under ``path``, listing directories lazily."""
        fs, hadoop_path = self._locate(path)
        pending_paths = [hadoop_path]
        while pending_paths:
            for status in fs.listStatus(pending_paths.pop()):
                if status.isDirectory():
                    pending_paths.append(status.getPath())
                else:
                    yield status.getLen()

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    @contextmanager
    def drafted(self, path: str) -> Iterator[str]:
        """Yield a hidden staging path for a file or directory; rename it to ``path`` on success."""
        staging_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
        yield staging_path
        self.move(staging_path, path)

    def create(self, path: str, text: str = "") -> None:
        """Create a new file atomically."""
        with self.drafted(path) as staging_path:
            fs, hadoop_path = self._locate(staging_path)
            stream = fs.create(hadoop_path)
            try:
                stream.write(text.encode())
            finally:
                stream.close()

    def mark(self, path: str) -> None:
        """Create an empty marker file if it does not exist."""
        if not self.exists(path):
            self.create(path)

    def move(self, path: str, target: str) -> None:
        fs, hadoop_path = self._locate(path)
        if self.exists(target):
            raise FileExistsError(target)
        if not fs.rename(hadoop_path, self._path_of(target)):
            raise OSError(f"could not move {path} to {target}")

    def discard(self, path: str) -> None:
        """Recursively delete a file or directory that the caller created earlier in this run."""
        fs, hadoop_path = self._locate(path)
        fs.delete(hadoop_path, True)


def has_file_larger_than(spark: SparkSession, path: str, max_bytes: int) -> bool:
    """Return whether any file at or under ``path`` exceeds ``max_bytes``, using only metadata."""
    fs = HadoopFileSystem(spark)
    return fs.total_bytes(path) > max_bytes and any(
        size > max_bytes for size in fs.sizes(path)
    )
