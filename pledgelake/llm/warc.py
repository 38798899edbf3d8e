"""Write web pages to WARC archives and read archives that may be corrupt.

Tasks open and stream files directly through pyarrow, so the folder's URI scheme must be supported by pyarrow. Each
file is written by a single task and read by a single task.
"""

import logging
import zlib
from collections.abc import Iterable, Iterator, Mapping
from datetime import UTC, datetime
from io import BufferedReader
from itertools import chain
from string import punctuation
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pledgelake.llm.documents import split_batch, sanitize_text
from pledgelake.llm.warc_records import format_record, sha1_base32
from pledgelake.llm.warc_salvage import Extent, recover_records
from pledgelake.sources.scratch import materialize
from pledgelake.sources.storage import Storage
from pledgelake.sources.task_files import resolve_filesystem, ship_library, whole_file

log = logging.getLogger(__name__)

ENTRY_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "fault": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_ARCHIVE_INFO = b"software: pledgelake\r\nformat: WARC File Format 1.1\r\n"
_SLICE_BYTES = 4 << 20
_BUFFER_BYTES = 1 << 20


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    compression_level: int = 4,
) -> DataFrame:
    """Write each row of ``page_id``, ``url`` and ``html`` to an empty folder as a WARC record in its own gzip member.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest ID is written as a response
    record and the rest as revisit records. Null IDs sort last, null HTML is treated as empty, and a null URL becomes
    ``about:blank``. Duplicate rows produce identical records. All records are dated ``captured_at`` (default: now).

    Each partition is written atomically to one file, so task retries are safe. Returns one row per ``file`` with its
    ``records`` and ``bytes`` counts.
    """
    storage = Storage(pages.sparkSession, folder)
    if storage.names(f"{folder}/*"):
        raise FileExistsError(f"{folder} isn't empty")
    storage.make_folder(folder)
    uri = storage.uri(folder)
    warc_date = f"{(captured_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for chunk in split_batch(batch, "payload", _SLICE_BYTES)
            for row in chunk.to_pylist()
        )
        if (first_row := next(rows, None)) is None:
            return
        file_system, root = resolve_filesystem(uri)
        filename = f"pages-{TaskContext.get().partitionId():06d}.warc.gz"
        record_count = 0
        with whole_file(file_system, f"{root}/{filename}") as stream:
            stream.write(
                zlib.compress(
                    _format_warcinfo_record(filename, warc_date),
                    compression_level,
                    wbits=31,
                )
            )
            for page in chain([first_row], rows):
                stream.write(
                    zlib.compress(
                        _format_page_record(page, warc_date),
                        compression_level,
                        wbits=31,
                    )
                )
                record_count += 1
            file_size = stream.tell()
        yield pa.record_batch(
            {
                "file": [f"{uri}/{filename}"],
                "records": [record_count],
                "bytes": [file_size],
            }
        )

    ship_library(pages.sparkSession)
    prepared_pages = _with_originals(pages, min_revisit_bytes)
    return materialize(
        prepared_pages.mapInArrow(
            write_partition, "file string, records bigint, bytes bigint"
        )
    )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``.warc`` and ``.warc.gz`` files under ``folder`` into one row per valid record or quarantined gap.

    Every row has a source ``file``, byte ``offset`` and ``length``. A gap is a corrupt byte range; it is logged, and
    ``fault`` holds its first error. A record has a null ``fault``, header ``fields`` keyed by lowercase name, a
    ``payload``, and ``record_type``, ``record_id``, ``refers_to``, ``url`` and ``page_id`` extracted from the header.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in chain.from_iterable(batch["file"].to_pylist() for batch in batches):
            file_system, path = resolve_filesystem(uri)
            with file_system.open_input_file(path) as source:
                yield from _batch_entries(
                    uri,
                    recover_records(
                        BufferedReader(source, _BUFFER_BYTES), source.size()
                    ),
                )

    ship_library(spark)
    files = spark.read.load(
        folder,
        "binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter="*.{warc,warc.gz}",
    )
    entries = files.select(F.col("_metadata.file_path").alias("file")).mapInArrow(
        read_partition, from_arrow_schema(ENTRY_SCHEMA)
    )
    fields = F.col("fields")
    return entries.withColumns(
        {
            "record_type": fields["warc-type"],
            "record_id": fields["warc-record-id"],
            "refers_to": fields["warc-refers-to"],
            "url": fields["warc-target-uri"],
            "page_id": fields["page-id"].try_cast("bigint"),
        }
    )


def quarantined_gaps(entries: DataFrame) -> DataFrame:
    """Return the ``file``, ``offset``, ``length`` and ``fault`` of each gap in the output of ``read_archives``."""
    return entries.where(F.isnotnull("fault")).select(
        "file", "offset", "length", "fault"
    )


def resolve_revisits(entries: DataFrame, *columns: str) -> DataFrame:
    """Return responses and revisits with an ``original`` struct holding the referenced response's ``columns``.

    A response resolves to itself. ``original`` is null for a revisit whose response is missing.
    """
    is_response = F.col("record_type") == "response"
    responses = entries.where(is_response).withColumn("original", F.struct(*columns))
    originals = responses.select(
        F.col("record_id").alias("original_id"), "original"
    ).dropDuplicates(["original_id"])
    revisits = entries.where(F.col("record_type") == "revisit")
    resolved = revisits.join(
        originals, F.equal_null("refers_to", "original_id"), "left"
    )
    return responses.unionByName(resolved.drop("original_id"))


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each ``page`` and its ``payload``, plus the ``original`` page for revisits.

    Payloads are matched by SHA-256 because SHA-1 is vulnerable to collision attacks.
    """
    page = F.struct(
        F.isnull("page_id").alias("unnamed"),
        "page_id",
        F.make_valid_utf8("url").alias("url"),
    )
    df = pages.select(
        page.alias("page"), sanitize_text("html").cast("binary").alias("payload")
    )
    df = df.withColumn("sha256", F.sha2("payload", 256))
    by_hash = df.where(F.length("payload") >= min_revisit_bytes).groupBy("sha256")
    duplicates = by_hash.agg(
        F.min("page").alias("original"), F.count("*").alias("pages")
    ).where("pages > 1")
    joined = df.join(materialize(duplicates.drop("pages")), "sha256", "left")
    return joined.withColumn("original", F.nullif("original", "page"))


def _format_page_record(row: Mapping, warc_date: str) -> bytes:
    def get_record_id(page: Mapping) -> str:
        return _record_id(page["page_id"], page["url"], row["sha256"], warc_date)

    def get_target_uri(page: Mapping) -> str:
        return quote(page["url"] or "about:blank", safe=punctuation)

    page = row["page"]
    original = row["original"]
    payload = row["payload"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": get_record_id(page),
        "WARC-Date": warc_date,
        "WARC-Target-URI": get_target_uri(page),
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": get_record_id(original),
            "WARC-Refers-To-Target-URI": get_target_uri(original),
            "WARC-Refers-To-Date": warc_date,
        }
    return format_record(
        fields, _HTTP_HEADER % len(payload) + (b"" if original else payload)
    )


def _format_warcinfo_record(filename: str, warc_date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(filename, warc_date),
        "WARC-Date": warc_date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return format_record(fields, _ARCHIVE_INFO)


def _record_id(*key_parts: object) -> str:
    """Return a deterministic record ID, so a revisit can reference a response written by another task."""
    return f"<{uuid5(NAMESPACE_URL, repr(key_parts)).urn}>"


def _batch_entries(uri: str, extents: Iterable[Extent]) -> Iterator[pa.RecordBatch]:
    """Convert a file's extents to Arrow batches of bounded size."""
    rows, buffered_bytes = [], 0
    for extent in extents:
        row = {
            "file": uri,
            "offset": extent.offset,
            "length": extent.length,
            "fault": extent.fault,
        }
        if record := extent.record:
            row |= {"fields": list(record.fields.items()), "payload": record.payload}
            buffered_bytes += len(record.block) + sum(map(len, record.fields.values()))
        else:
            log.warning(
                "quarantined %d bytes at offset %d of %s: %s",
                extent.length,
                extent.offset,
                uri,
                extent.fault,
            )
        rows.append(row)
        if buffered_bytes >= _SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(rows, ENTRY_SCHEMA)
            rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, ENTRY_SCHEMA)
