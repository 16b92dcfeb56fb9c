"""Directory listing and control file I/O on any file system that Spark supports.

PySpark has no file system API, so all calls to Hadoop's JVM API are isolated in this module.
"""

import uuid
from datetime import UTC, datetime
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """Metadata for a file or directory. `name` is relative to the listed directory."""

    name: str
    modified_at: datetime
    size: int


class HadoopDirectory:
    """A directory accessed through the session's Hadoop configuration. Not used for row I/O."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def is_local(self) -> bool:
        """Whether the directory is on a mounted disk rather than in distributed or object storage."""
        return self._fs.getUri().getScheme() == "file"

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme, for tools other than Spark."""
        return (
            self._fs.makeQualified(self._hadoop_path(self.path)).toUri().toASCIIString()
        )

    def child(self, name: str) -> str:
        """Return the full path of an entry in this directory."""
        return f"{self.path}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether the named entry exists in this directory."""
        return self._fs.exists(self._locate(name))

    def size_of(self, name: str) -> int:
        """Return the size of a file, or the recursive size of a directory, in bytes."""
        return self._fs.getContentSummary(self._locate(name)).getLength()

    def glob(self, pattern: str) -> list[FileEntry]:
        """List the entries matching a glob pattern such as `*/day=*`, sorted by name."""
        depth = pattern.count("/") + 1
        return sorted(
            FileEntry(
                "/".join(status.getPath().toString().split("/")[-depth:]),
                datetime.fromtimestamp(status.getModificationTime() / 1000, UTC),
                status.getLen(),
            )
            for status in self._fs.globStatus(self._locate(pattern)) or ()
        )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_text_if_present(self, name: str) -> str | None:
        """Like `read_text`, but return None if the file is missing, e.g. after a concurrent move."""
        try:
            return self.read_text(name)
        except Py4JJavaError:
            if self.exists(name):
                raise
            return None

    def put_if_absent(self, name: str, content: str | bytes = "") -> bool:
        """Write a small file atomically. Returns False without writing if it already exists.

        This is not a lock: concurrent writers to the same name must write identical content.
        """
        if self.exists(name):
            return False
        staging_name = f".draft-{uuid.uuid4().hex}" if content else name
        stream = self._fs.create(self._locate(staging_name))
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        if content:
            self.move(staging_name, name)
        return True

    def create(self) -> None:
        """Create this directory if it does not exist."""
        self._fs.mkdirs(self._hadoop_path(self.path))

    def make_temporary(self, prefix: str) -> str:
        """Create an empty temporary subdirectory that is deleted when the application exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._locate(name))
        self._fs.deleteOnExit(self._locate(name))
        return self.child(name)

    def move(
        self, name: str, new_name: str, modified_at: datetime | None = None
    ) -> None:
        """Rename a file within this directory, optionally setting its modification time."""
        source = self._locate(name)
        target = self._locate(new_name)
        if modified_at:
            self._fs.setTimes(source, int(modified_at.timestamp() * 1000), -1)
        if not self._fs.exists(target.getParent()):
            self._fs.mkdirs(target.getParent())
        if not self._fs.rename(source, target):
            raise OSError(f"cannot move {self.child(name)} to {self.child(new_name)}")

    def move_if_present(self, name: str, new_name: str) -> None:
        """Move a file if it exists. An earlier attempt or another job may have moved it already."""
        try:
            if self.exists(name):
                self.move(name, new_name)
        except (OSError, Py4JJavaError):
            if self.exists(name):
                raise

    def remove_own(self, name: str) -> None:
        """Recursively delete a file or directory. The caller must have created it in this run."""
        self._fs.delete(self._locate(name), True)

    def _locate(self, name: str):
        return self._hadoop_path(self.child(name))
