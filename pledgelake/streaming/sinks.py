"""Idempotent streaming sinks for warehouse tables, so that micro-batches can be replayed safely."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from pledgelake.plans.upserts import RevisionLog
from pledgelake.sources.warehouse import Table, Warehouse


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch. ``mark`` is its idempotency key, which is unchanged when Spark replays it after a restart."""

    rows: DataFrame
    mark: str
    warehouse: Warehouse

    def is_in(self, table: Table) -> bool:
        """Return whether this batch is already committed to the table. Only the latest batch can be replayed."""
        return self.warehouse.notes(table).get("batch") == self.mark

    def append_once(self, table: Table, df: DataFrame, **metadata: object) -> None:
        """Atomically append ``df`` and record the idempotency key, unless this batch is already committed."""
        if not self.is_in(table):
            self.warehouse.append(table, df, notes={"batch": self.mark, **metadata})

    def revise_once(self, revision_log: RevisionLog) -> None:
        """Idempotently append the batch's latest row per key, without reading or rewriting existing rows."""
        self.append_once(revision_log.table, revision_log.latest(self.rows))


def for_each_batch(
    stream: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    process_batch: Callable[[MicroBatch], None],
) -> DataStreamWriter:
    """Return a writer that calls ``process_batch`` on each batch and checkpoints in the warehouse under ``job_name``."""

    def dispatch_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs restart at 0 for each new checkpoint, so include the query ID, which is tied to the checkpoint.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(
            MicroBatch(batch_df, f"{job_name}/{query_id}/{batch_id}", warehouse)
        )

    return stream.writeStream.option(
        "checkpointLocation", warehouse.progress_folder(job_name)
    ).foreachBatch(dispatch_batch)
