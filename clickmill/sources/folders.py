"""Directory listing and small metadata files on any file system Spark supports: HDFS, S3 or local."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession

HIDDEN_PREFIXES = ("_", ".")


class Folder:
    """A path on a Hadoop-compatible file system. Exposes no delete operations."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def create(self) -> None:
        self._system.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return sorted entry names, skipping hidden ones as Spark does. Empty if the directory is missing."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(HIDDEN_PREFIXES))

    def sizes(self) -> dict[str, int]:
        """Return the size in bytes of each non-hidden entry, keyed by path."""
        if not self.exists():
            return {}
        entries = {
            status.getPath().getName(): status.getLen()
            for status in self._system.listStatus(self._path)
        }
        return {
            f"{self.path}/{name}": entries[name]
            for name in sorted(entries)
            if not name.startswith(HIDDEN_PREFIXES)
        }

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._system.getContentSummary(self._path).getLength()

    def move_to(self, target: "Folder") -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small text file by writing a temporary file and renaming it."""
        temp_file = self / f".{name}.{uuid.uuid4().hex}"
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self / name)

    def read_text(self, name: str) -> str:
        stream = self._system.open((self / name)._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


class Journal:
    """An append-only log of JSON records. The record with the highest sequence number is the current state.

    The latest record is cached. The directory is listed on first use, and again only if another writer
    has appended the next record, so the cost of a call doesn't grow with the length of the log.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Folder(spark, path)
        self._head: tuple[int, str] | None = None

    @staticmethod
    def _name(sequence_number: int) -> str:
        return f"{sequence_number:012d}.json"

    def latest(self) -> tuple[int, dict[str, Any]]:
        """Return the latest ``(sequence_number, state)``, or ``(-1, {})`` if the journal is empty."""
        if self._head is None or (self.folder / self._name(self._head[0] + 1)).exists():
            latest_file = max(self.folder.names(), default=None)
            self._head = (
                (
                    int(latest_file.removesuffix(".json")),
                    self.folder.read_text(latest_file),
                )
                if latest_file
                else (-1, "{}")
            )
        return self._head[0], json.loads(self._head[1])

    def record(self, sequence_number: int, state: dict[str, Any]) -> None:
        """Append a record. Fails if the sequence number already exists, which indicates a concurrent writer."""
        text = json.dumps(state, sort_keys=True)
        self.folder.write_text(self._name(sequence_number), text)
        self._head = sequence_number, text
