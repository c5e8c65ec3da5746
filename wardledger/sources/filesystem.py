"""Small-file I/O and directory listing on any Hadoop-compatible file system (HDFS, S3, local, ...)."""

import posixpath
import uuid

from pyspark.sql import SparkSession

from wardledger.errors import ConcurrentWriteError


class Directory:
    """A directory on a Hadoop file system, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path)
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @classmethod
    def temporary(cls, spark: SparkSession, parent: str, prefix: str) -> "Directory":
        """Create a uniquely named directory under `parent` that is deleted on application exit."""
        directory = cls(spark, posixpath.join(parent, f"{prefix}-{uuid.uuid4().hex}"))
        hadoop_path = directory._hadoop_path(directory.path)
        directory._fs.mkdirs(hadoop_path)
        directory._fs.deleteOnExit(hadoop_path)
        return directory

    def _child(self, name: str):
        return self._hadoop_path(posixpath.join(self.path, name))

    def uri_of(self, name: str) -> str:
        """Return the fully qualified, escaped URI of a relative path."""
        qualified = self._fs.makeQualified(self._child(name)).toString()
        return self._hadoop_path(qualified).toUri().toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._fs.exists(self._hadoop_path(self.path))

    def move_to(self, path: str) -> None:
        """Move the directory within the same file system. The target path must not exist."""
        source = self._hadoop_path(self.path)
        target = self._hadoop_path(path)
        self._fs.mkdirs(self._fs.makeQualified(target).getParent())
        if self._fs.exists(target) or not self._fs.rename(source, target):
            raise OSError(f"Could not move {self.path} to {path}")

    def contains(self, name: str) -> bool:
        """Return whether a file or directory exists at the relative path."""
        return self._fs.exists(self._child(name))

    def contains_file(self, name: str) -> bool:
        """Return whether a regular file exists at the relative path."""
        return (
            self.contains(name) and self._fs.getFileStatus(self._child(name)).isFile()
        )

    def size_of(self, name: str) -> int:
        """Return the size in bytes of the file or directory at the relative path, or 0 if missing."""
        if not self.contains(name):
            return 0
        return self._fs.getContentSummary(self._child(name)).getLength()

    def names(self, pattern: str) -> list[str]:
        """List the base names of the paths matching a glob such as 'data/*', sorted by path."""
        return [
            entry.getPath().getName()
            for entry in self._fs.globStatus(self._child(pattern))
        ]

    def has_match(self, pattern: str) -> bool:
        """Return whether any path matches a glob such as 'data/*.gz'."""
        return bool(self._fs.globStatus(self._child(pattern)))

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob such as '*.json', or None."""
        entries = self._fs.globStatus(self._child(pattern))
        return entries[-1].getPath().getName() if entries else None

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._child(name))
        try:
            return getattr(self._jvm, "org.apache.commons.io.IOUtils").toString(
                stream, "UTF-8"
            )
        finally:
            stream.close()

    def write_bytes(
        self, name: str, content: bytes, *, overwrite: bool = False
    ) -> None:
        """Create a file with the given content."""
        stream = self._fs.create(self._child(name), overwrite)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a new file by writing a temporary file and renaming it."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        self.write_bytes(temp_name, text.encode())
        if self.contains(name) or not self._fs.rename(
            self._child(temp_name), self._child(name)
        ):
            raise ConcurrentWriteError(f"{name} already exists in {self.path}")
