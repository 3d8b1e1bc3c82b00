"""Directory listing and marker file helpers for any file system that Spark can write to."""

import uuid
from datetime import UTC, datetime

from pyspark.sql import SparkSession


class Folder:
    """A Hadoop FileSystem wrapper that resolves names relative to a root folder."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._path_class(path)
        self._fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._fs.makeQualified(root).toString()

    def names(self, name: str = ".", include_hidden: bool = False) -> list[str]:
        """List a subfolder's entries in sorted order, skipping hidden ones by default. Return [] if it is missing."""
        folder = self._at(name)
        if not self._fs.exists(folder):
            return []
        # Fetch the listing from the JVM as a single string to avoid several Py4J round trips per entry.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._fs.listStatus(folder)
        )
        listing = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )[1:-1]
        entries = (
            path.rpartition("/")[2]
            for path in listing.split(f",{listing.partition(':')[0]}:/")
            if path
        )
        return sorted(
            entry
            for entry in entries
            if include_hidden or not entry.startswith(("_", "."))
        )

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._at(name))

    def is_folder(self, name: str) -> bool:
        return self._fs.getFileStatus(self._at(name)).isDirectory()

    def extent(self, name: str = ".") -> tuple[int, int]:
        """Return the recursive file count and total size in bytes of ``name``."""
        summary = self._fs.getContentSummary(self._at(name))
        return summary.getFileCount(), summary.getLength()

    def modified(self, name: str) -> datetime:
        """Return the latest modification time of ``name`` or any file under it."""
        path = self._at(name)
        latest_mtime = self._fs.getFileStatus(path).getModificationTime()
        files = self._fs.listFiles(path, True)
        while files.hasNext():
            latest_mtime = max(latest_mtime, files.next().getModificationTime())
        return datetime.fromtimestamp(latest_mtime / 1000, UTC)

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, text: str) -> None:
        """Atomically create a file containing ``text``. Raise FileExistsError if it already exists."""
        target = self._at(name)
        temp_path = self._path_class(target.getParent(), f"_draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self._rename(temp_path, target)

    def move(self, name: str, new_name: str) -> None:
        """Move a file or folder. Raise FileExistsError if the destination already exists."""
        target = self._at(new_name)
        self._fs.mkdirs(target.getParent())
        self._rename(self._at(name), target)

    def remove(self, name: str) -> None:
        self._fs.delete(self._at(name), True)

    def _rename(self, source, target) -> None:
        if self._fs.exists(target) or not self._fs.rename(source, target):
            raise FileExistsError(target.toString())

    def _at(self, name: str):
        return self._path_class(f"{self.path}/{name}")
