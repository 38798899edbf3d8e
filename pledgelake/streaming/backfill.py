"""Backfill a streaming job by replaying stored historical data through it."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from pledgelake.sources.feed_responses import land_responses, stream_responses
from pledgelake.sources.files import PARQUET, listing_in_few_tasks
from pledgelake.sources.storage import Storage
from pledgelake.sources.warehouse import Warehouse
from pledgelake.sources.whole_files import land_files, stream_files


class HistoryChangedError(ValueError):
    """Raised when a backfill is restarted with input data that differs from the original run."""


@dataclass(frozen=True)
class LandingFormat:
    """A pair of functions for landing a dataset as files and reading those files as a stream."""

    land: Callable[[DataFrame, str, Sequence[str]], None]
    stream: Callable[[SparkSession, str], DataFrame]


RESPONSE_LANDING = LandingFormat(land_responses, stream_responses)
FILE_LANDING = LandingFormat(land_files, stream_files)


def create_parquet_landing(schema: StructType) -> LandingFormat:
    """Create a landing format for Parquet files with the given schema."""
    return LandingFormat(
        PARQUET.write,
        lambda spark, folder: PARQUET.stream(
            spark, folder, schema, recursiveFileLookup=True
        ),
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Resume a streaming query from its checkpoint, process all available data, and wait for it to terminate."""
    writer.trigger(availableNow=True).start().awaitTermination()


def backfill(
    history_df: DataFrame,
    warehouse: Warehouse,
    inbox_name: str,
    job: Callable[[DataFrame, Warehouse], DataStreamWriter],
    landing_format: LandingFormat | None = None,
    num_batches: int = 3,
) -> None:
    """Replay every row of ``history_df``, unchanged, through a streaming job via the warehouse inbox ``inbox_name``.

    Rows are hash-partitioned into batches regardless of order. The job runs to completion and checkpoints after each
    batch, so an interrupted backfill resumes where it stopped and rerunning a completed one is a no-op.
    An inbox can be backfilled from only one dataset. Any other is rejected, since its rows would be lost or duplicated.
    """
    spark = warehouse.spark
    landing_format = landing_format or create_parquet_landing(history_df.schema)
    storage = Storage(spark, warehouse.root)
    inbox_dir = warehouse.inbox_folder(inbox_name)
    staging_dir = f"{inbox_dir}-backfill"
    storage.make_folder(inbox_dir)
    row_hash = F.xxhash64(F.to_json(F.struct("*")))
    row_count, checksum = history_df.agg(
        F.count("*"), F.sum(row_hash.cast("decimal(38, 0)"))
    ).first()
    checksum_marker = f"_history_{row_count}_{checksum}"
    if not storage.names(staging_dir):
        with storage.new_folder(f"{staging_dir}-") as temp_dir:
            batch_id = F.pmod(F.xxhash64(*history_df.columns), F.lit(num_batches))
            landing_format.land(
                history_df.withColumn("delivery", batch_id), temp_dir, ["delivery"]
            )
            storage.create_file(f"{temp_dir}/{checksum_marker}", b"")
            storage.move(temp_dir, staging_dir)
    elif not storage.names(f"{staging_dir}/{checksum_marker}"):
        raise HistoryChangedError(
            f"{inbox_name} was backfilled from other rows; deliver new ones to {inbox_dir}"
        )

    writer = job(landing_format.stream(spark, inbox_dir), warehouse)
    pending_batch_dirs = storage.names(f"{staging_dir}/delivery=*")
    with listing_in_few_tasks(spark):
        for batch_dir in pending_batch_dirs:
            storage.move(f"{staging_dir}/{batch_dir}", f"{inbox_dir}/{batch_dir}")
            run_available_now(writer)
        if not pending_batch_dirs:
            run_available_now(writer)
