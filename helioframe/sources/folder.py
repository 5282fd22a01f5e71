"""Small-file I/O and directory listings on any Hadoop-compatible file system."""

import uuid
from collections import Counter

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Maximum bytes transferred between Python and the JVM per call.
_CHUNK_BYTES = 4 << 20


class Folder:
    """A handle to the folder at `path`, which need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(path).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def _entry(self, name: str) -> JavaObject:
        return self._hadoop_path(f"{self.path}/{name}")

    def names(self, pattern: str) -> list[str]:
        """Return the base names of the entries matching a glob pattern."""
        return [
            status.getPath().getName()
            for status in self._files.globStatus(self._entry(pattern)) or []
        ]

    def bytes_by_folder(self, pattern: str) -> Counter[str]:
        """Return the total size of the files matching a glob pattern, grouped by parent folder name."""
        sizes: Counter[str] = Counter()
        for status in self._files.globStatus(self._entry(pattern)) or []:
            sizes[status.getPath().getParent().getName()] += status.getLen()
        return sizes

    def is_folder(self, name: str) -> bool:
        return self._files.getFileStatus(self._entry(name)).isDirectory()

    def touch(self, name: str, mtime_ms: int) -> None:
        """Set an entry's modification time in epoch milliseconds, if the file system supports it."""
        self._files.setTimes(self._entry(name), mtime_ms, -1)

    def finish(self, temp_name: str, name: str) -> None:
        """Commit a fully written file or folder by renaming it to its final name."""
        if not self._files.rename(self._entry(temp_name), self._entry(name)):
            raise OSError(f"could not publish {self.path}/{name}")

    def read(self, name: str) -> bytes:
        stream = self._files.open(self._entry(name))
        try:
            return b"".join(iter(lambda: stream.readNBytes(_CHUNK_BYTES), b""))
        finally:
            stream.close()

    def publish(self, name: str, content: bytes) -> str:
        """Write a new file and return its URI. Renames a temporary file so readers never see a partial write."""
        temp_name = f"_draft-{name}"
        stream = self._files.create(self._entry(temp_name))
        try:
            for offset in range(0, len(content), _CHUNK_BYTES):
                stream.write(content[offset : offset + _CHUNK_BYTES])
        finally:
            stream.close()
        self.finish(temp_name, name)
        return self._files.makeQualified(self._entry(name)).toUri().toString()


class ManagedFolder(Folder):
    """A folder handle that tracks the entries it creates and can delete only those."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._claimed: set[str] = set()

    def claim(self, name: str) -> str:
        """Register an unused `name` as owned by this instance, before the entry is written."""
        if self._files.exists(self._entry(name)):
            raise FileExistsError(f"{self.path}/{name}")
        self._claimed.add(name)
        return name

    def discard(self, name: str) -> None:
        """Delete an entry if this instance claimed it or its top-level folder; otherwise do nothing."""
        if name.partition("/")[0] in self._claimed:
            self._files.delete(self._entry(name), True)
            self._claimed.discard(name)


class ScratchFolder(Folder):
    """A uniquely named temporary folder under `parent`, deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, name: str) -> None:
        super().__init__(spark, f"{parent}/{name}-{uuid.uuid4().hex}")
        self._made = self._hadoop_path(self.path)
        self._files.mkdirs(self._made)
        self._files.deleteOnExit(self._made)

    def discard(self) -> None:
        """Delete the folder immediately. Call only when nothing will read it again."""
        self._files.delete(self._made, True)
