"""Upsert strategies: copy-on-write partition rewrites for daily batches, and merge-on-read appends at any frequency."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from pledgelake.operators.keyed import dedup_keep_last, merge_upsert
from pledgelake.sources.scratch import staged
from pledgelake.sources.warehouse import Table, Warehouse, in_partitions, partition_name


@dataclass(frozen=True)
class RevisionLog:
    """A merge-on-read table. Each batch only appends its latest row per key, so write cost scales with batch size.

    The key is the table's ``cluster_by``. The current row for a key is the one with the greatest ``order`` across all
    batches, with the ``summed`` columns totalled over all of the key's rows.
    """

    table: Table
    order: Sequence[str]
    summed: Sequence[str] = ()

    def latest(self, df: DataFrame) -> DataFrame:
        """Deduplicate ``df`` to the latest row per key."""
        return dedup_keep_last(
            df.select(*self.table.schema.names),
            self.table.cluster_by,
            self.order,
            self.summed,
        )

    def current(self, warehouse: Warehouse) -> DataFrame:
        """Read the table and return the latest row per key."""
        return self.latest(warehouse.read(self.table))


def upsert(
    warehouse: Warehouse,
    table: Table,
    batch: DataFrame,
    order_by: Sequence[str],
    finish: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Atomically upsert the latest row per key from ``batch``. The key is the table's ``cluster_by``.

    The latest row is the one with the greatest ``order_by``, and it always overwrites the existing row. ``finish`` is
    applied after deduplication, to avoid transforming rows that would be discarded.

    Only partitions that receive an incoming row or already contain an incoming key are rewritten; the latter matter
    because an update can move a row to another partition. Finding them takes a separate scan of just two columns of the
    table and the batch, so the batch must be deterministic. An empty batch writes nothing and creates no table.
    """
    key = table.cluster_by
    partition = partition_name(table.partition_by)
    existing = warehouse.read(table)
    with staged(batch.select(key, table.partition_by).distinct()) as batch_keys:
        matched_partitions = existing.join(batch_keys, key, "left_semi").select(
            partition
        )
        affected_partitions = [
            name
            for (name,) in batch_keys.select(partition)
            .union(matched_partitions)
            .distinct()
            .collect()
        ]
        if not affected_partitions:
            return
        has_layout = warehouse.ensure(table)
        if has_layout:
            existing = existing.filter(
                in_partitions(table.partition_by, affected_partitions)
            )
        deduplicated = dedup_keep_last(batch, key, order_by)
        merged = merge_upsert(
            existing,
            finish(deduplicated) if finish else deduplicated,
            key,
            keys=batch_keys,
        )
        if has_layout:
            warehouse.append(table, merged, replacing=affected_partitions)
        else:
            warehouse.replace(table, merged)
