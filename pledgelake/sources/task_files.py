"""Direct file I/O from Python tasks, for formats that Spark's readers and writers don't support."""

from collections.abc import Iterator
from contextlib import contextmanager
from io import BytesIO
from pathlib import Path
from threading import Lock
from uuid import uuid4
from zipfile import ZipFile

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from pledgelake.sources.scratch import create_scratch_dir
from pledgelake.sources.storage import Storage

_OBJECT_STORES = ("s3", "gcs", "abfs")
_LIBRARY = Path(__file__).parents[1]
_LIBRARY_ZIP = f"{_LIBRARY.name}-shipped.zip"
_ship_lock = Lock()


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and a path within it."""
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


@contextmanager
def whole_file(file_system: FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream that atomically replaces the file at ``path``, so task retries are safe.

    On object stores, write directly to the final path: an object only becomes visible once closed, and a rename would
    copy it. On other file systems, write to a hidden temporary file and rename it.
    """
    is_object_store = file_system.type_name in _OBJECT_STORES
    write_path = (
        path if is_object_store else f"{path.rpartition('/')[0]}/.{uuid4().hex}"
    )
    with file_system.open_output_stream(write_path, compression=None) as stream:
        yield stream
    if not is_object_store:
        file_system.move(write_path, path)


def ship_library(spark: SparkSession) -> None:
    """Ship this package to executors so tasks can import it even if only the driver has it. Repeated calls are no-ops."""
    with _ship_lock:
        if not _LIBRARY.is_dir() or any(
            file.endswith(_LIBRARY_ZIP) for file in spark.sparkContext.listFiles
        ):
            return
        zip_buffer = BytesIO()
        with ZipFile(zip_buffer, "w") as archive:
            for module in _LIBRARY.rglob("*.py"):
                archive.writestr(
                    module.relative_to(_LIBRARY.parent).as_posix(), module.read_bytes()
                )
        path = f"{create_scratch_dir(spark, 'library')}/{_LIBRARY_ZIP}"
        storage = Storage(spark, path)
        storage.create_file(path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(storage.uri(path))
