"""I/O for files validated as a unit, read as one row each: ``file_id``, ``file_path``, ``saved_at`` and ``content``."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgelake.functions.text import regexp_extract_or_null
from pledgelake.schemas import TEXT, schema
from pledgelake.sources.files import FileFormat
from pledgelake.sources.storage import Storage
from pledgelake.sources.task_files import resolve_filesystem, ship_library, whole_file

_WHOLE_TEXT = FileFormat(
    "text", read_options={"wholetext": True, "recursiveFileLookup": True}
)
_CONTENT_SCHEMA = schema(content=TEXT)


def land_files(
    files: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    extension: str = "csv",
) -> None:
    """Write each row's ``content`` verbatim to ``<folder>/.../file_<file_id>.<extension>``.

    Tasks write the files directly because Spark's writers can't set file names and would commit each file on the driver.
    Paths are deterministic per row and writes are atomic, so task retries are safe.
    Files are sharded into one subdirectory per cluster core so that Spark can list them in parallel.
    """
    storage = Storage(files.sparkSession, folder)
    storage.make_folder(folder)
    uri = storage.uri(folder)
    ship_library(files.sparkSession)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = resolve_filesystem(uri)
        for batch in batches:
            for subfolder in batch["subfolder"].unique():
                file_system.create_dir(f"{root}/{subfolder}")
            for subfolder, file_id, content in zip(*batch.columns):
                with whole_file(
                    file_system, f"{root}/{subfolder}/file_{file_id}.{extension}"
                ) as stream:
                    stream.write(content.as_buffer())
            yield batch.select(["file_id"])

    shard = F.pmod(
        F.xxhash64("file_id"), F.lit(files.sparkSession.sparkContext.defaultParallelism)
    )
    subfolder = F.concat_ws(
        "/", *(F.concat(F.lit(f"{name}="), name) for name in partition_by), shard
    )
    sharded_df = files.select(subfolder.alias("subfolder"), "file_id", "content")
    sharded_df.mapInArrow(write_batches, "file_id bigint").write.save(
        format="noop", mode="append"
    )


def scan_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files under ``folder``, one row per file."""
    return _with_file_id(_WHOLE_TEXT.scan(spark, folder, _CONTENT_SCHEMA))


def stream_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files under ``folder`` as a stream, one row per file."""
    return _with_file_id(_WHOLE_TEXT.stream(spark, folder, _CONTENT_SCHEMA))


def _with_file_id(files: DataFrame) -> DataFrame:
    """Add file metadata columns. ``file_id`` is the file name's numeric suffix, falling back to a hash of the path."""
    path = F.col("_metadata.file_path")
    file_id = F.coalesce(
        regexp_extract_or_null(path, r"_(-?\d+)\.\w+\z", 1).try_cast("bigint"),
        F.xxhash64(path),
    )
    saved_at = F.col("_metadata.file_modification_time")
    return files.select(
        file_id.alias("file_id"),
        path.alias("file_path"),
        saved_at.alias("saved_at"),
        "content",
    )
