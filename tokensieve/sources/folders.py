"""File operations that Spark's readers and writers do not provide, for any Hadoop-compatible file system."""

import re
from uuid import uuid4

from pyspark.sql import SparkSession


def literally(path: str) -> str:
    """Escape glob characters in a path, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[\\\[\]{}*?]", r"\\\g<0>", str(path))


class Folder:
    """A folder on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        root = self._hadoop_path(str(path))
        self._files = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._files.makeQualified(root).toString()

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def subfolders(self, depth: int) -> list[str]:
        """Return the sorted relative paths of the subfolders exactly ``depth`` levels down."""
        paths = [""]
        for _ in range(depth):
            statuses = (
                (path, status)
                for path in paths
                for status in self._files.listStatus(self._child(path))
            )
            paths = [
                f"{path}/{status.getPath().getName()}"
                for path, status in statuses
                if status.isDirectory()
            ]
        return sorted(path.removeprefix("/") for path in paths)

    def data_files(self, name: str) -> dict[str, list[int]]:
        """Map the full path of each file that Spark would read at ``name`` to its size and modification time."""
        root = f"{self.path}/{name}"
        file_stats = {}
        statuses = self._files.listFiles(self._child(name), True)
        while statuses.hasNext():
            status = statuses.next()
            if not re.search(
                r"/[._]|\._COPYING_$",
                (path := status.getPath().toString()).removeprefix(root),
            ):
                file_stats[path] = [status.getLen(), status.getModificationTime()]
        return file_stats

    def size(self, name: str) -> int:
        return self._files.getContentSummary(self._child(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def create_file(self, name: str, content: bytes) -> None:
        """Create a file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._child(f".draft-{uuid4().hex}")
        target_path = self._child(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self._files.mkdirs(target_path.getParent())
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name}")


class OwnedFolder(Folder):
    """A new, uniquely named folder. Deletion is exposed only on this object, so only its creator can remove it."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid4().hex[:16]}"
        super().__init__(spark, f"{parent}/{self.name}")
        self._files.mkdirs(self._child(""))

    def remove(self, subfolder: str = "") -> None:
        self._files.cancelDeleteOnExit(self._child(subfolder))
        self._files.delete(self._child(subfolder), True)


class TemporaryFolder(OwnedFolder):
    """A new folder that is removed on request or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, parent, "intermediate")
        self._files.deleteOnExit(self._child(""))
