"""Path handling through the same Hadoop FileSystem API that Spark uses for I/O."""

import uuid
from functools import partial

from pyspark.sql import SparkSession


class Location:
    """A folder on shared storage, with the file operations needed to manage table metadata."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._class = partial(getattr, sc._jvm)
        self._path = self._class("org.apache.hadoop.fs.Path")
        hadoop_path = self._path(str(path))
        self._fs = hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration())
        self.uri: str = self._fs.makeQualified(hadoop_path).toString().rstrip("/")

    def _child(self, name: str):
        return self._path(f"{self.uri}/{name}")

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._fs.mkdirs(self._child(""))

    def exists(self, name: str = "") -> bool:
        """Return whether the folder, or the given path within it, exists."""
        return self._fs.exists(self._child(name))

    def names(self, folder: str = "", depth: int = 1) -> list[str]:
        """Return relative paths ``depth`` levels below a folder, or an empty list if it is missing.

        Paths are fetched from the JVM as a single string to avoid one Py4J call per path.
        """
        if not self.exists(folder):
            return []
        paths = root = self._child(folder)
        statuses_to_paths = self._class("org.apache.hadoop.fs.FileUtil").stat2Paths
        for _ in range(depth):
            paths = statuses_to_paths(self._fs.listStatus(paths))
        serialized_paths = self._class("org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        _, *relative_paths = f",{serialized_paths[1:-1]}".split(
            f",{root.toString().rstrip('/')}/"
        )
        return [path for path in relative_paths if path.count("/") == depth - 1]

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, content: str) -> None:
        """Atomically create a small text file, raising ``FileExistsError`` if it already exists."""
        temp_path = self._child(f".{uuid.uuid4().hex}.part")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._fs.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.uri}/{name} was written by another job")
