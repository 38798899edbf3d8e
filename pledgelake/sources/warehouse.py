"""A layered warehouse of versioned tables with atomic commits on plain files.

Spark can't atomically replace a Parquet directory or overwrite one that it is reading. Loads therefore follow the
write-audit-publish pattern: each is written to a new directory, audited there, and committed with a small manifest::

    <root>/<layer>/<table>/load=<id>/[<partition column>=<value>/]part-*
    <root>/<layer>/<table>/versions/<number>.json

Readers use the latest manifest, so they never see a failed or partial load. Published files are never modified or
deleted. Each table is expected to have a single writer at a time.
"""

import json
import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pledgelake.schemas import BOOLEAN
from pledgelake.sources import files
from pledgelake.sources.scratch import create_scratch_dir
from pledgelake.sources.storage import Storage
from pledgelake.sources.tables import create_local_df

log = logging.getLogger(__name__)

FORMATS = {
    "parquet": files.PARQUET,
    "json": files.JSON_RECORDS,
    "csv": files.CSV_WITH_HEADER,
    "bulk_csv": files.BULK_LOAD_CSV,
}
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

Audit = Callable[[DataFrame], object]


class TableNotFoundError(LookupError):
    """Raised when the requested table does not exist in the warehouse."""


@dataclass(frozen=True)
class Table:
    """A table definition. ``name`` is ``layer.table``; if ``schema`` is omitted, the written DataFrame's schema is used."""

    name: str
    schema: StructType | None = None
    partition_by: str | None = None
    cluster_by: str | None = None
    format: str = "parquet"


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: its layout, its data directories, and commit metadata (``notes``) from the job that wrote it."""

    name: str
    number: int
    schema: dict
    partition_by: str | None
    cluster_by: str | None
    format: str
    folders: Sequence[str] = ()
    notes: Mapping = field(default_factory=dict)

    def folders_of(self, partitions: Iterable) -> list[str]:
        """Return the data directories for the given partition values."""
        partition_values = set(map(_format_partition_value, partitions))
        return [
            folder
            for folder in self.folders
            if unquote(folder.rpartition("=")[2]) in partition_values
        ]


class Warehouse:
    """Manages the tables under ``root``, which defaults to a scratch directory deleted when the application exits."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            str(root).rstrip("/") if root else create_scratch_dir(spark, "warehouse")
        )
        self._storage = Storage(spark, self.root)
        self._views: dict[str, DataFrame] = {}

    def current(self, table: Table | str) -> TableVersion | None:
        """Return the latest published version of a table, or None if there is none."""
        versions_dir = f"{self._folder(_get_table_name(table))}/versions"
        latest_manifest = self._storage.last_name(f"{versions_dir}/*.json")
        return (
            TableVersion(
                **json.loads(
                    self._storage.read_text(f"{versions_dir}/{latest_manifest}")
                )
            )
            if latest_manifest
            else None
        )

    def notes(self, table: Table) -> Mapping:
        """Return the commit metadata of the table's current version."""
        version = self.current(table)
        return version.notes if version else {}

    def names(self) -> list[str]:
        """List the names of all published tables."""
        layers = self._storage.names(f"{self.root}/*")
        names = [
            f"{layer}.{table}"
            for layer in layers
            for table in self._storage.names(f"{self.root}/{layer}/*")
        ]
        return [name for name in names if self.current(name)]

    def paths(self, table: Table | str) -> list[str]:
        """Return the current version's data directories, for tools that read the files directly."""
        version = self.current(table)
        return (
            [f"{self._folder(version.name)}/{folder}" for folder in version.folders]
            if version
            else []
        )

    def unused_paths(self, table: Table | str) -> list[str]:
        """List loads the current version doesn't reference. A retention job may delete them while no job is running."""
        table_dir = self._folder(_get_table_name(table))
        version = self.current(table)
        referenced_loads = (
            {path.partition("/")[0] for path in version.folders} if version else set()
        )
        return [
            f"{table_dir}/{load}"
            for load in self._storage.names(f"{table_dir}/load=*")
            if load not in referenced_loads
        ]

    def inbox_folder(self, name: str) -> str:
        """Return the input directory of a streaming job."""
        return f"{self.root}/inbox/{name}"

    def progress_folder(self, job_name: str) -> str:
        """Return the checkpoint location of a streaming job."""
        return f"{self.root}/progress/{job_name}"

    def read(self, table: Table | str, partitions: Iterable | None = None) -> DataFrame:
        """Read a view or the current version of a table. An unpublished table with a declared schema reads as empty."""
        if _get_table_name(table) in self._views:
            return self._views[_get_table_name(table)]
        version = self.current(table)
        if version:
            return self._scan(
                version,
                (
                    version.folders
                    if partitions is None
                    else version.folders_of(partitions)
                ),
            )
        if isinstance(table, Table) and table.schema:
            return create_local_df(self.spark, [], table.schema)
        raise TableNotFoundError(f"{self.root} has no table {_get_table_name(table)}")

    def read_version(self, version: TableVersion) -> DataFrame:
        """Read a specific table version, which may be an unpublished draft."""
        return self._scan(version, version.folders)

    def expose(self, name: str, df: DataFrame) -> None:
        """Register ``df`` as a temporary view. In this session's SQL, ``layer.view`` is available as ``layer_view``."""
        self._views[name] = df
        df.createOrReplaceTempView(name.replace(".", "_"))

    def ensure(self, table: Table) -> bool:
        """Create the layer and an empty, typed table if missing. Return whether the table has the declared layout."""
        version = self.current(table)
        if version is None:
            self.publish(_build_next_version(None, table, table.schema))
        elif not _has_layout(version, table):
            log.warning(
                "%s should be partitioned by %s and clustered by %s, but has %s and %s; it costs more to read",
                table.name,
                table.partition_by,
                table.cluster_by,
                version.partition_by,
                version.cluster_by,
            )
            return False
        return True

    def draft(
        self,
        table: Table,
        df: DataFrame,
        audit: Audit | None = None,
        notes: Mapping | None = None,
    ) -> TableVersion:
        """Stage a full overwrite of a table without publishing it. ``audit`` can reject it by raising an exception."""
        return self._write(table, df, self.current(table), [], audit, notes)

    def publish(self, version: TableVersion) -> None:
        """Commit a draft as the current version. Fails if another version was published since the draft was started."""
        manifest_path = (
            f"{self._folder(version.name)}/versions/{version.number:012d}.json"
        )
        self._storage.create_file(manifest_path, json.dumps(asdict(version)).encode())

    def replace(
        self,
        table: Table,
        df: DataFrame,
        audit: Audit | None = None,
        notes: Mapping | None = None,
    ) -> DataFrame:
        """Overwrite a table with ``df`` and return the data read back from storage."""
        version = self.draft(table, df, audit, notes)
        self.publish(version)
        return self.read_version(version)

    def append(
        self,
        table: Table,
        df: DataFrame,
        replacing: Iterable = (),
        audit: Audit | None = None,
        notes: Mapping | None = None,
    ) -> None:
        """Append ``df`` to a table and, in the same commit, drop the existing rows of the partitions in ``replacing``."""
        previous_version = self.current(table)
        retained_folders = set()
        if previous_version:
            schema_matches = (
                StructType.fromJson(previous_version.schema).simpleString()
                == df.schema.simpleString()
            )
            if not (schema_matches and _has_layout(previous_version, table)):
                raise ValueError(
                    f"{table.name} is stored in another schema or layout; replace it before appending"
                )
            retained_folders = set(previous_version.folders) - set(
                previous_version.folders_of(replacing)
            )
        self.publish(
            self._write(
                table, df, previous_version, sorted(retained_folders), audit, notes
            )
        )

    def compact(
        self, name: str, transform: Callable[[DataFrame], DataFrame] | None = None
    ) -> None:
        """Compact a table's small appends into a single load of evenly sized files, preserving its commit metadata.

        ``transform`` may drop or merge superseded rows.
        """
        version = self.current(name)
        if version is None:
            raise TableNotFoundError(f"{self.root} has no table {name}")
        table = Table(
            name, None, version.partition_by, version.cluster_by, version.format
        )
        df = self.read_version(version)
        self.replace(
            table,
            (transform(df) if transform else df).hint("rebalance"),
            notes=version.notes,
        )

    def _folder(self, name: str) -> str:
        return f"{self.root}/{name.replace('.', '/')}"

    def _write(
        self,
        table: Table,
        df: DataFrame,
        previous_version: TableVersion | None,
        retained_folders: list[str],
        audit: Audit | None,
        notes: Mapping | None,
    ) -> TableVersion:
        df = _apply_layout(table, df)
        with self._storage.new_folder(f"{self._folder(table.name)}/load=v") as path:
            FORMATS[table.format].write(
                df, path, [table.partition_by] if table.partition_by else []
            )
            new_folders = [path.rpartition("/")[2]]
            if table.partition_by:
                new_folders = [
                    f"{new_folders[0]}/{name}"
                    for name in self._storage.names(f"{path}/{table.partition_by}=*")
                ]
            version = _build_next_version(
                previous_version,
                table,
                df.schema,
                retained_folders + new_folders,
                notes,
            )
            if audit:
                audit(self.read_version(version))
        return version

    def _scan(self, version: TableVersion, folders: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        table_dir = self._folder(version.name)
        if not folders:
            return create_local_df(self.spark, [], schema)
        options = {"basePath": table_dir} if version.partition_by else {}
        paths = [f"{table_dir}/{folder}" for folder in folders]
        df = FORMATS[version.format].scan(self.spark, paths, schema, **options)
        return df.select(*schema.names) if version.partition_by else df


def partition_name(value: Column | str) -> Column:
    """Cast a partition value to the string used in its directory name, preserving nulls."""
    return (F.col(value) if isinstance(value, str) else value).cast("string")


def in_partitions(value: Column | str, partition_names: Sequence[str | None]) -> Column:
    """Build a null-safe predicate that matches the given partitions. Filtering on it enables partition pruning."""
    name_col = partition_name(value)
    return F.when(name_col.isNull(), None in partition_names).otherwise(
        name_col.isin([name for name in partition_names if name is not None])
    )


def _format_partition_value(value: object) -> str:
    if value is None:
        return _NULL_PARTITION
    return str(value).lower() if isinstance(value, bool) else str(value)


def _get_table_name(table: Table | str) -> str:
    return table if isinstance(table, str) else table.name


def _has_layout(version: TableVersion, table: Table) -> bool:
    return (version.partition_by, version.cluster_by) == (
        table.partition_by,
        table.cluster_by,
    )


def _build_next_version(
    previous_version: TableVersion | None,
    table: Table,
    schema: StructType,
    folders: Sequence[str] = (),
    notes: Mapping | None = None,
) -> TableVersion:
    version_number = previous_version.number + 1 if previous_version else 0
    layout = (table.partition_by, table.cluster_by, table.format)
    return TableVersion(
        table.name,
        version_number,
        schema.toNullable().jsonValue(),
        *layout,
        folders,
        notes or {},
    )


def _apply_layout(table: Table, df: DataFrame) -> DataFrame:
    """Validate ``df`` against the declared schema, then rebalance and sort it to produce few, evenly sized files."""
    if table.schema and df.schema.simpleString() != table.schema.simpleString():
        raise TypeError(
            f"{table.name} holds {table.schema.simpleString()}, not {df.schema.simpleString()}"
        )
    # Skip the shuffle for boolean partition columns: cardinality is low enough for each task to write a file per value.
    if table.partition_by and df.schema[table.partition_by].dataType != BOOLEAN:
        # Unlike a plain repartition, a rebalance splits skewed partitions across tasks.
        df = df.hint("rebalance", table.partition_by)
    sort_cols = [column for column in (table.partition_by, table.cluster_by) if column]
    return df.sortWithinPartitions(*sort_cols) if sort_cols else df
