"""File operations that Spark's readers and writers don't provide, for any Hadoop-compatible file system."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Storage:
    """A wrapper around the Hadoop file system for ``location``, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the files and directories that match a glob pattern."""
        return [
            match.getPath().getName()
            for match in self._files.globStatus(self._path(pattern)) or ()
        ]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name that matches a glob pattern, without fetching the others from the JVM."""
        matches = self._files.globStatus(self._path(pattern))
        return matches[-1].getPath().getName() if matches else None

    def uri(self, path: str) -> str:
        """Return the fully qualified URI of a path, for libraries that don't use Hadoop's default file system."""
        return self._files.makeQualified(self._path(path)).toUri().toASCIIString()

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they don't exist."""
        self._files.mkdirs(self._path(path))

    def make_temporary_folder(self, parent_dir: str, prefix: str) -> str:
        """Create a uniquely named directory under ``parent_dir``. It is deleted when the application exits."""
        temp_dir = f"{parent_dir.rstrip('/')}/{prefix}-{uuid4().hex}"
        self.make_folder(temp_dir)
        self._files.deleteOnExit(self._path(temp_dir))
        return temp_dir

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, failing if ``target`` already exists."""
        if self._files.exists(self._path(target)):
            raise FileExistsError(target)
        if not self._files.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_file(self, path: str, content: bytes) -> None:
        """Write a small new file atomically."""
        temp_path = f"{path.rpartition('/')[0]}/.{uuid4().hex}.unfinished"
        stream = self._files.create(self._path(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_path, path)

    @contextmanager
    def new_folder(self, prefix: str, keep: bool = True) -> Iterator[str]:
        """Yield a unique path that starts with ``prefix``.

        Anything written to the path is deleted on exit if the block raises or ``keep`` is false.
        """
        path = f"{prefix}{uuid4().hex}"
        should_keep = False
        try:
            yield path
            should_keep = keep
        finally:
            if not should_keep:
                self._files.delete(self._path(path), True)
