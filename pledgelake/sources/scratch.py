"""Scratch storage for intermediate data that survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from pledgelake.session import is_local_mode
from pledgelake.sources.storage import Storage


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``). It may be left unset only in local mode."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pledgelake-"))
    return spark.sparkContext.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a temporary directory under the checkpoint directory. It is deleted when the application exits."""
    checkpoint_dir = get_checkpoint_dir(spark)
    return Storage(spark, checkpoint_dir).make_temporary_folder(checkpoint_dir, prefix)


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Compute ``rows`` once by writing them to a scratch directory and reading them back.

    This truncates the lineage. It also gives the planner accurate size statistics, so a join broadcasts only small results.
    """
    return _materialize_to_parquet(
        rows, f"{create_scratch_dir(rows.sparkSession, 'step')}/rows", compression
    )


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files when the context exits."""
    checkpoint_dir = get_checkpoint_dir(rows.sparkSession)
    with Storage(rows.sparkSession, checkpoint_dir).new_folder(
        f"{checkpoint_dir}/staged-", keep=False
    ) as path:
        yield _materialize_to_parquet(rows, path)


def _materialize_to_parquet(
    rows: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across actions and unpersist on exit. Lost partitions are recomputed from their lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
