"""Tests for WARC reading, writing and recovery, using synthetic pages and deliberately corrupted archives."""

import gzip
import hashlib
import random
from base64 import b32encode
from datetime import UTC, datetime
from io import BytesIO
from itertools import accumulate

import pytest
from pyspark.sql.types import LongType, StringType

from pledgelake.llm import warc, warc_salvage
from pledgelake.llm.queries import archived_pages
from pledgelake.llm.settings import read_table
from pledgelake.llm.warc_records import format_record
from pledgelake.schemas import schema
from pledgelake.sources.tables import create_local_df
from tests.llm.corpora import id_sort_key, prose, with_conflicting_columns
from tests.support import fail_first_attempt, sort_rows, collect_sorted

PAGE_SCHEMA = schema(page_id=LongType(), url=StringType(), html=StringType())


def record(record_id, block=None):
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:x:{record_id}>",
        "WARC-Date": "2025-01-01T00:00:00Z",
    }
    return format_record(
        fields, prose(record_id, 60).encode() if block is None else block
    )


EDGE_CASE_PAGES = [
    (5, "https://a.example/é\r\nWARC-Type: revisit", "<p>same</p>"),
    (3, None, "<p>same</p>"),
    *[(9, "https://b.example/", "<p>same</p>")] * 2,
    (None, "https://c.example/", "<p>same</p>"),
    (None, "", "<p>no id</p>"),
    *[(1, "https://d.example/", None)] * 2,
    (2, "https://d.example/", ""),
    (4, "https://e.example/", "\r\n\r\n" + record(0).decode() + "\x1f\x8b\x08 😀\x00"),
    (6, "https://f.example/", "long " * 4_000_000),
]


def recover_records_and_gaps(content):
    """Return the valid record IDs and each gap's (offset, length, fault), asserting that together they cover the content."""
    extents = list(warc_salvage.recover_records(BytesIO(content), len(content)))
    byte_ranges = list(
        dict.fromkeys((extent.offset, extent.length) for extent in extents)
    )
    assert [offset for offset, _ in byte_ranges] + [len(content)] == [
        0,
        *accumulate(length for _, length in byte_ranges),
    ]
    record_ids = [
        int(extent.record.fields["warc-record-id"][7:-1])
        for extent in extents
        if extent.record
    ]
    return record_ids, [
        (extent.offset, extent.length, extent.fault)
        for extent in extents
        if extent.fault
    ]


def reference_record_index(pages):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    original_ids = {
        payload: page_id
        for page_id, payload in sorted(
            payloads, key=lambda row: id_sort_key(row[0]), reverse=True
        )
    }
    return sort_rows(
        (page_id, len(payload), b32encode(hashlib.sha1(payload).digest()).decode())
        + (
            ("response", None)
            if original_ids[payload] == page_id
            else ("revisit", original_ids[payload])
        )
        for page_id, payload in payloads
    )


@pytest.mark.parametrize(
    ("damaged", "fault"),
    [
        (record(1).replace(b"WARC/1.1", b"WARX/1.1"), "no version line"),
        (record(1).replace(b"WARC-Date:", b"WARC-Date "), "malformed header"),
        (record(1)[:25], "malformed header"),
        (record(1).replace(b"WARC-Type", b"WARC-Tape"), "incomplete header"),
        (
            record(1).replace(b"Content-Length: ", b"Content-Length: 99"),
            "record is cut off",
        ),
        (record(1)[:-40], "wrong content length"),
        (record(1)[:-9] + b"#" + record(1)[-8:], "wrong block digest"),
        (
            record(1).replace(b"Block-Digest: sha1:", b"Payload-Digest: sha1:A"),
            "wrong payload digest",
        ),
        (gzip.compress(record(1), mtime=0)[:-8] + bytes(8), "corrupt gzip member"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_validation_failure_quarantines_exactly_the_corrupt_bytes(damaged, fault):
    content = record(0) + damaged + record(2) + record(3)
    assert recover_records_and_gaps(content) == (
        [0, 2, 3],
        [(len(record(0)), len(damaged), fault)],
    )


@pytest.mark.parametrize("packed", [bytes, gzip.compress])
def test_recovers_all_intact_records_after_random_corruption(packed, monkeypatch):
    monkeypatch.setattr(warc_salvage, "_READ_BYTES", 37)
    rng = random.Random(0)
    records = [packed(record(record_id)) for record_id in range(12)]
    for _ in range(150):
        corrupt_ids = set(rng.sample(range(12), 3))
        damaged = list(records)
        for record_id in corrupt_ids:
            offset = rng.randrange(
                len(records[record_id]) // 2, len(records[record_id]) - 9
            )
            noise = rng.choice([b"", b"\x1f\x8b\x08", b"WARC/1.0\r\n"]) + rng.randbytes(
                rng.randrange(8, 50)
            )
            damaged[record_id] = records[record_id][:offset] + rng.choice(
                [b"", noise, noise + records[record_id][offset + 3 :]]
            )
        assert recover_records_and_gaps(b"".join(damaged))[0] == sorted(
            set(range(12)) - corrupt_ids
        )


def test_archive_nested_in_valid_record_is_treated_as_payload():
    assert recover_records_and_gaps(
        record(1, record(7) + gzip.compress(record(8))) + record(2)
    ) == ([1, 2], [])


@pytest.mark.parametrize("held_bytes", [100, 1 << 20])
def test_recovers_records_from_multi_record_gzip_member(monkeypatch, held_bytes):
    monkeypatch.setattr(warc_salvage, "HELD_BYTES", held_bytes)
    member = gzip.compress(record(1) + record(2)[:-50] + record(3))
    assert recover_records_and_gaps(member + record(4)) == (
        [1, 3, 4],
        [(0, len(member), "wrong content length")],
    )


def test_empty_and_truncated_files():
    assert recover_records_and_gaps(b"") == ([], [])
    assert recover_records_and_gaps(gzip.compress(record(1))[:50]) == (
        [],
        [(0, 50, "gzip member is cut off")],
    )


def test_edge_case_pages_round_trip(spark, tmp_path):
    archive_dir = tmp_path / "my archives"
    pages = with_conflicting_columns(
        create_local_df(spark, EDGE_CASE_PAGES, PAGE_SCHEMA)
    )
    files = warc.write_archives(
        pages, str(archive_dir), 1, datetime(2025, 1, 2, tzinfo=UTC)
    )
    assert sum(row.records for row in files.collect()) == len(EDGE_CASE_PAGES)
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")
        for file in archive_dir.iterdir()
    )

    entries = warc.read_archives(spark, str(archive_dir))
    records = warc.resolve_revisits(entries, "payload").collect()
    assert sort_rows(
        (row.page_id, row.original.payload.decode()) for row in records
    ) == sort_rows((page_id, html or "") for page_id, _, html in EDGE_CASE_PAGES)
    assert {row.page_id for row in records if row.record_type == "revisit"} == {
        5,
        9,
        None,
    }
    assert {"about:blank", "https://a.example/%C3%A9%0D%0AWARC-Type:%20revisit"} < {
        row.url for row in records
    }
    assert {row.fields["warc-date"] for row in records} == {"2025-01-02T00:00:00Z"}
    with pytest.raises(FileExistsError):
        warc.write_archives(pages, str(archive_dir))


def test_retried_tasks_write_each_record_exactly_once(spark, tmp_path, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "5"})
    pages = spark.range(0, 60, 1, 3).selectExpr(
        "id as page_id", "'u' as url", "string(id % 40) as html"
    )
    warc.write_archives(fail_first_attempt(pages), str(tmp_path))
    records = warc.resolve_revisits(warc.read_archives(spark, str(tmp_path)), "page_id")
    assert collect_sorted(records, "page_id", "original.page_id") == [
        (page_id, page_id % 40) for page_id in range(60)
    ]


def test_corrupt_response_is_quarantined_and_its_revisit_is_unresolved(spark, tmp_path):
    pages = create_local_df(
        spark, [(1, "u", "twice"), (2, "u", "once"), (3, "u", "twice")], PAGE_SCHEMA
    ).coalesce(1)
    warc.write_archives(pages, str(tmp_path))
    response, (file,) = (
        warc.read_archives(spark, str(tmp_path)).filter("page_id = 1").first(),
        tmp_path.iterdir(),
    )
    content = bytearray(file.read_bytes())
    content[response.offset + 60] ^= 0xFF
    file.write_bytes(content)

    entries = warc.read_archives(spark, str(tmp_path))
    assert collect_sorted(warc.quarantined_gaps(entries)) == [
        (response.file, response.offset, response.length, "corrupt gzip member")
    ]
    assert collect_sorted(
        warc.resolve_revisits(entries, "payload"), "page_id", "original.payload"
    ) == [(2, b"once"), (3, None)]


@pytest.mark.parametrize("pages", [EDGE_CASE_PAGES, []], ids=["odd", "empty"])
def test_query_lists_edge_case_pages(spark, tmp_path, pages):
    create_local_df(spark, pages, PAGE_SCHEMA).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    assert collect_sorted(
        archived_pages(spark, str(tmp_path))
    ) == reference_record_index(pages)


def test_query_lists_sample_pages(spark, sample_dir):
    assert collect_sorted(archived_pages(spark, sample_dir)) == reference_record_index(
        collect_sorted(read_table(spark, sample_dir, "pages"))
    )
