"""File formats with reader and writer options that guarantee a lossless round trip."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pledgelake.session import LISTING_PARALLELISM_KEY, get_parallelism


@contextmanager
def listing_in_few_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap file listing parallelism to avoid one task per path, unless the session already configures it."""
    if spark.conf.get(LISTING_PARALLELISM_KEY, None):
        yield
        return
    spark.conf.set(LISTING_PARALLELISM_KEY, get_parallelism(spark))
    try:
        yield
    finally:
        spark.conf.unset(LISTING_PARALLELISM_KEY)


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source and its options."""

    source: str
    write_options: Mapping[str, object] = field(default_factory=dict)
    read_options: Mapping[str, object] = field(default_factory=dict)

    def write(self, df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
        """Write ``df`` to a directory that must not already exist."""
        writer = df.write.format(self.source).options(**self.write_options)
        writer.save(path, partitionBy=list(partition_by) or None)

    def scan(
        self,
        spark: SparkSession,
        paths: str | list[str],
        schema: StructType,
        **options: object
    ) -> DataFrame:
        """Read files with an explicit schema."""
        with listing_in_few_tasks(spark):
            return spark.read.load(
                paths, self.source, schema, **{**self.read_options, **options}
            )

    def stream(
        self, spark: SparkSession, path: str, schema: StructType, **options: object
    ) -> DataFrame:
        """Read files as a stream with an explicit schema, regardless of file age."""
        # By default, Spark ignores files more than a week older than the latest file it has seen.
        reader = spark.readStream.option("maxFileAge", "36500d")
        return reader.load(
            path, self.source, schema, **{**self.read_options, **options}
        )


def csv_format(header: bool, null: str = "") -> FileFormat:
    """Build a UTF-8 CSV format with doubled quotes, LF line endings, ``null`` for nulls and ``""`` for empty strings.

    The reader maps columns by position and fails on the first malformed record. Files with a header may also use CRLF.
    """
    dialect = {
        "header": header,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "timeZone": "UTC",
    }
    write_options = {
        "lineSep": "\n",
        "nullValue": null,
        "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    }
    read_options = {
        "multiLine": True,
        "mode": "FAILFAST",
        # With an empty null marker, Spark also reads "" as null. A unique sentinel keeps the two distinct.
        "nullValue": null or uuid4().hex,
        # The reader defaults this option to NUL, which strips NUL characters from the data.
        "charToEscapeQuoteEscaping": '"',
    }
    if not header:
        # The reader infers the separator from the first line ending, which may be inside a value if there is no header.
        read_options["lineSep"] = "\n"
    return FileFormat("csv", dialect | write_options, dialect | read_options)


PARQUET = FileFormat("parquet")
JSON_RECORDS = FileFormat("json", {"ignoreNullFields": False}, {"mode": "FAILFAST"})
CSV_WITH_HEADER = csv_format(header=True)
BULK_LOAD_CSV = csv_format(header=False, null=r"\N")
