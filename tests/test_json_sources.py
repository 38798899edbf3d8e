"""Tests for parsing feed responses and lookup documents. The malformed JSON and the names used here are synthetic."""

import json
from datetime import UTC, datetime
from pathlib import Path
from random import Random

import pytest

from pledgelake.plans import exports, feed, lookups
from pledgelake.schemas import (
    FEED_KEYS,
    FEED_RESPONSE,
    FEED_ROW,
    MAPPING_DOCUMENT,
    SYNC_REQUEST,
)
from pledgelake.sources.feed_responses import (
    get_invalid_responses,
    land_responses,
    explode_response_rows,
    scan_responses,
)
from pledgelake.sources.tables import create_local_df
from tests.support import make_df, collect_sorted

NUMBER = FEED_KEYS["contract_no"]
SIZE = FEED_KEYS["size"]
NOON = datetime(2025, 12, 1, 12, tzinfo=UTC)


def make_response_body(*rows):
    return f'{{"query_result": {{"data": {{"rows": [{", ".join(rows)}]}}}}}}'


@pytest.fixture
def responses(spark, tmp_path_factory):
    def land_and_scan(*bodies):
        landing_dir = str(tmp_path_factory.mktemp("landing") / "responses")
        rows = [
            {"response_id": i, "fetched_at": NOON, "body": body}
            for i, body in enumerate(bodies)
        ]
        land_responses(make_df(spark, FEED_RESPONSE, rows), landing_dir)
        return scan_responses(spark, landing_dir)

    return land_and_scan


def test_values_preserve_raw_json_text(responses):
    raw_values = [
        "1.50",
        "1e3",
        "-0",
        "12345678.5",
        "123456789012345678901234567890",
        "true",
        '[1,\n "ก"]',
        '{"a": 1.0}',
    ]
    rows_df = explode_response_rows(
        responses(
            make_response_body(
                *(
                    f'{{"{SIZE}": {value} }}'
                    for value in [*raw_values, "null", '" \\u0e01\\n"', '""']
                )
            )
        )
    )
    assert [size for _, size in collect_sorted(rows_df, "position", "size")] == [
        *raw_values,
        None,
        " ก\n",
        "",
    ]


def test_duplicate_keys_keep_last_value_regardless_of_escaping(responses):
    rows_df = explode_response_rows(
        responses(
            make_response_body(
                f'{{"{NUMBER}": "first", {json.dumps(NUMBER)}: "last", "HOLODC": "x"}}'
            )
        )
    )
    assert collect_sorted(rows_df, "contract_no", "holodc") == [("last", None)]


def test_only_complete_well_formed_body_is_valid(responses):
    valid = make_response_body("{}")
    invalid_bodies = [
        f"{valid} trailing",
        valid + valid,
        f"{valid},{valid}",
        f"{valid}]}}",
        f"[{valid}]",
        valid[:-1],
        valid.replace('"', "'"),
        make_response_body('{"a": NaN}'),
        make_response_body('{"a": 01}'),
        make_response_body('{"a": "raw\nbreak"}'),
        make_response_body('{"a": "\x1e"}'),
        make_response_body('{"a": "\\x"}'),
        make_response_body("{}", ""),
        make_response_body("{}", "1"),
        make_response_body("{}", '""'),
        make_response_body("{}", "[]"),
        make_response_body("{}", "null"),
        '{"query_result": 5}',
        "",
        None,
    ]
    scanned_df = responses(*invalid_bodies, f" \n{valid}\r\n")
    assert collect_sorted(get_invalid_responses(scanned_df), "response_id") == [
        (i,) for i in range(len(invalid_bodies))
    ]
    assert collect_sorted(
        explode_response_rows(scanned_df), "response_id", "position"
    ) == [(len(invalid_bodies), 0)]


def plain_sizes(body):
    """Return each row's size using the stdlib parser, keeping numbers as raw text, or None if the body is invalid."""
    try:
        rows = json.loads(body, parse_int=str, parse_float=str)["query_result"]["data"][
            "rows"
        ]
        return [row.get(SIZE) for row in rows] if isinstance(rows, list) else None
    except (ValueError, LookupError, TypeError, AttributeError):
        return None


def test_fuzzed_responses_match_stdlib_parser(responses):
    rng, bodies = Random(6), []
    valid_body = make_response_body(
        f'{{"{SIZE}": -1.50e1, "x": [null, true]}}',
        f'{{"{SIZE}": "a\\n\\u0e01"}}',
        "{}",
    )
    for _ in range(3000):
        start = rng.randrange(len(valid_body) + 1)
        bodies.append(
            valid_body[:start]
            + rng.choice(["", *'{}[]",:\\ \n0.-e/'])
            + valid_body[start + rng.randrange(3) :]
        )
    scanned_df = responses(*bodies)
    assert collect_sorted(scanned_df, "response_id", "rows.size") == list(
        enumerate(map(plain_sizes, bodies))
    )
    assert scanned_df.filter("(fault is null) = (rows is null)").isEmpty()


def test_body_cannot_inject_envelope_fields(responses):
    injections = [
        ',{"end_of_text":1}],"response_id":999,"x":[0',
        ',"response_id":999',
        ',"fetched_micros":1} ',
        ',"x"] ',
    ]
    scanned_df = responses(
        *(make_response_body("{}") + injection for injection in injections)
    )
    intact_timestamp_df = scanned_df.filter(scanned_df.fetched_at == NOON)
    assert collect_sorted(intact_timestamp_df, "response_id", "fault") == [
        (i, "malformed") for i in range(len(injections))
    ]


def test_duplicate_keys_long_numbers_and_deep_nesting_match_stdlib_parser(responses):
    rows = f'[{{"{SIZE}": 1.50, "note": "a \\":"}}, {{}}]'
    data = f'{{"rows": {rows}}}'
    result = f'{{"data": {data}}}'
    bodies = [
        make_response_body(f'{{"{SIZE}": {"9" * 1200}}}'),
        make_response_body(f'{{"deep": {"[" * 1500}{"]" * 1500}}}'),
    ]
    for other in (
        '"pending"',
        "5",
        "null",
        "{}",
        "[]",
        "[1]",
        *map(json.dumps, (rows, data, result)),
        f"[{result}]",
    ):
        for direction in (1, -1):
            bodies += [
                '{"query_result": %s, "query_result": %s}'
                % (other, result)[::direction],
                '{"query_result": {"data": %s, "d\\u0061ta" : %s}}'
                % (other, data)[::direction],
                '{"query_result": {"data": {"rows": %s, "rows": %s}}}'
                % (other, rows)[::direction],
            ]
    assert collect_sorted(responses(*bodies), "response_id", "rows.size") == list(
        enumerate(map(plain_sizes, bodies))
    )


def test_incremental_ingest_and_batch_replay_produce_same_table(
    spark, responses, warehouse
):
    bodies = [
        make_response_body(
            *(f'{{"{NUMBER}": "{key}", "{SIZE}": {size}}}' for key in keys)
        )
        for size, keys in enumerate(["ab", "b c", "cc"])
    ]
    expected = [("a", "0"), ("b", "1"), ("c", "2")]
    for body in bodies:
        feed.ingest_responses(responses(body), warehouse)
    assert (
        collect_sorted(warehouse.read(feed.FEED_CONTRACTS), "contract_no", "size")
        == expected
    )
    counters = feed.ingest_responses(responses(*bodies, "<html>"), warehouse)
    assert (
        collect_sorted(warehouse.read(feed.FEED_CONTRACTS), "contract_no", "size")
        == expected
    )
    assert counters.asDict() == {
        "source_rows": 7,
        "skipped_rows": 1,
        "upserted_rows": 3,
        "duplicate_rows": 3,
    }
    assert collect_sorted(
        warehouse.read(feed.INVALID_RESPONSES), "response_id", "fault"
    ) == [(3, "malformed")]


def test_quarantine_deduplicates_and_retains_invalid_responses(responses, warehouse):
    for bodies in (
        ["<html>"],
        ["<html>", "[]", '{"job": 1}', None, make_response_body("{}") + "]}"],
        [make_response_body()],
    ):
        feed.quarantine_invalid_responses(responses(*bodies), warehouse)
    faults = [
        fault
        for _, fault in collect_sorted(
            warehouse.read(feed.INVALID_RESPONSES), "response_id", "fault"
        )
    ]
    assert faults == [
        "malformed",
        "no_row_list",
        "no_row_list",
        "no_row_list",
        "malformed",
    ]


def test_batch_without_valid_rows_creates_no_feed_table(responses, warehouse):
    feed.ingest_responses(
        responses("<html>", make_response_body(), make_response_body("{}")), warehouse
    )
    assert warehouse.current(feed.FEED_CONTRACTS) is None


def test_rejects_lookback_below_one_day(spark, warehouse):
    with pytest.raises(ValueError, match="at least one day"):
        feed.ingest_rows(make_df(spark, FEED_ROW, []), warehouse, lookback_days=0)


def collect_lookup(spark, kind, *bodies):
    documents_df = create_local_df(
        spark, [(i, kind, body) for i, body in enumerate(bodies)], MAPPING_DOCUMENT
    )
    return collect_sorted(lookups.lookup_from_documents(documents_df, kind))


def test_duplicate_lookup_keys_keep_last_value(spark):
    body = (
        '{"A": {"x": "gone"}, "B": {"x": "1", "\\u0078": null, "y": "2", "y": "3"}, '
        '"C": {"x": "gone"}, "A": {}, "C": {"z": ""}}'
    )
    assert collect_lookup(spark, "palette", body) == [
        ("B", "x", None),
        ("B", "y", "3"),
        ("C", "z", None),
    ]


@pytest.mark.parametrize(
    ("kind", "good", "bad_values"),
    [
        ("palette", '"rare"', ["1", "true", "[]", "{}"]),
        (
            "year_codes",
            "-2147483648",
            ['"2001"', "2001.0", "2e3", "2147483648", "true"],
        ),
    ],
)
def test_skips_invalid_documents(spark, kind, good, bad_values):
    valid_doc = f'{{"A": {{"x": {good}}}}}'
    other_doc = valid_doc.replace("A", "B")
    malformed_docs = [
        "",
        "null",
        "[]",
        '"text"',
        '{"A": null}',
        '{"A": 1}',
        '{"A": []}',
        other_doc[:-1],
        f"{other_doc} x",
        other_doc.replace('"', "'"),
        f'{other_doc},{{"end_of_text":{{}}}}],"x":[0',
        f'{other_doc},"x":1',
    ]
    wrong_type_docs = [
        f'{{"B": {{"x": {good}, "y": {value}}}}}' for value in bad_values
    ]
    assert collect_lookup(
        spark, kind, valid_doc, *malformed_docs, *wrong_type_docs
    ) == [("A", "x", json.loads(good))]
    assert (
        collect_lookup(spark, kind, valid_doc, "{}")
        == collect_lookup(spark, kind, *malformed_docs)
        == []
    )


def test_convert_documents_reports_skipped_documents_and_writes_seed(
    warehouse, tmp_path
):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/palette_1.json").write_text('{"A": {"x,y": "rare"}}')
    (tmp_path / "in/palette_2.json").write_text('{"A": ')
    assert collect_sorted(
        lookups.convert_documents(warehouse, "palette", str(tmp_path / "in"))
    ) == [("A", "x,y", "rare")]
    assert collect_sorted(warehouse.read("reports.skipped_palette_documents")) == [(2,)]
    (seed_file,) = Path(*warehouse.paths("exports.palette_seed")).glob("*.csv")
    assert seed_file.read_text() == 'brand,color,color_segment\nA,"x,y",rare\n'


def test_completion_messages_deduplicate_form_ids(spark, warehouse):
    requests_df = create_local_df(
        spark,
        [(1, NOON, 9), (1, NOON, 3), (1, NOON, 9), (1, NOON, None), (2, NOON, None)],
        SYNC_REQUEST,
    )
    exports.write_completion_messages(requests_df, warehouse)
    part_files = Path(*warehouse.paths(exports.COMPLETION_MESSAGES)).glob("*.json")
    messages = [
        json.loads(line)
        for part_file in part_files
        for line in part_file.read_text().splitlines()
    ]
    assert messages == [{"request_id": 1, "status": "success", "form_ids": [3, 9]}]
