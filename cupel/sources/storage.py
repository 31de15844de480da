"""File utilities for any file system that Spark supports: HDFS, object stores or local disk."""

from collections.abc import Sequence

from pyspark.sql import SparkSession


class Storage:
    """A wrapper around the Hadoop file system of `root`. All names are relative to `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._hadoop_path(root)
        self._fs = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.root: str = self._fs.makeQualified(path).toString().rstrip("/")

    def uri(self, name: str = "") -> str:
        """Return the fully qualified URI of `name`."""
        return f"{self.root}/{name}" if name else self.root

    def overlaps(self, other: "Storage") -> bool:
        """Return whether the two roots are equal or one contains the other."""
        shorter, longer = sorted((f"{self.root}/", f"{other.root}/"), key=len)
        return longer.startswith(shorter)

    def is_file(self, name: str = "") -> bool:
        return self._fs.isFile(self._path(name))

    def make_folder(self, name: str = "") -> None:
        """Create a folder and its parents if they do not exist."""
        self._fs.mkdirs(self._path(name))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted names that match a glob."""
        return [self._name(status) for status in self._glob(pattern)]

    def find_last(self, pattern: str) -> str | None:
        """Return the last name that matches a glob, without fetching the others from the JVM."""
        matches = self._glob(pattern)
        return self._name(matches[-1]) if len(matches) else None

    def modified(self, pattern: str) -> dict[str, float]:
        """Return the modification time of each glob match, in seconds by the store's clock."""
        return {
            self._name(s): s.getModificationTime() / 1000 for s in self._glob(pattern)
        }

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files in a folder."""
        return self._fs.getContentSummary(self._path(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, content: str) -> None:
        stream = self._fs.create(self._path(name), True)
        try:
            stream.write(bytearray(content.encode()))
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        if not self._fs.rename(self._path(name), self._path(new_name)):
            raise OSError(f"could not rename {self.uri(name)} to {new_name}")

    def discard(self, name: str) -> None:
        """Recursively delete a file or folder. Use only on paths this run generated and wrote."""
        self._fs.delete(self._path(name), True)

    def discard_at_exit(self, name: str) -> None:
        """Like `discard`, but deferred until the Spark application exits."""
        self._fs.deleteOnExit(self._path(name))

    def _path(self, name: str):
        return self._hadoop_path(self.uri(name))

    def _glob(self, pattern: str) -> Sequence:
        """Return the `FileStatus` of each glob match. Hadoop sorts them by name."""
        escaped_root = "".join(f"\\{c}" if c in "*?[]{}\\" else c for c in self.root)
        return self._fs.globStatus(self._hadoop_path(f"{escaped_root}/{pattern}")) or []

    def _name(self, status) -> str:
        return status.getPath().toString().removeprefix(f"{self.root}/")
