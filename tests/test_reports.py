"""Test reports and persisted secondary job outputs against hand-computed results.

All names and responses in these tests are synthetic.
"""

import csv
import json
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from pledgelake.operators import profiles
from pledgelake.operators.dating import finalize_year
from pledgelake.operators.lookups import join_color_segment
from pledgelake.plans import (
    feed,
    feed_reports,
    legacy,
    loans,
    mart_reports,
    quality,
    reconciliation,
    upkeep,
)
from pledgelake.plans.deliveries import SOURCE
from pledgelake.plans.loan_tracing import link_loans_to_forms
from pledgelake.queries.feed import daily_upsert, feed_key_drift
from pledgelake.schemas import (
    COLOR_PALETTE,
    FEED_CONTRACT,
    FEED_KEYS,
    FEED_ROW,
    LOAN_FORM,
    MAPPING_DOCUMENT,
    PRICING_MART,
    SOURCE_CONTRACT,
    STAMP_COLUMN,
    YEAR_CODE,
)
from pledgelake.sources.warehouse import Table
from tests.odd_inputs import make_valid_contract, write_inputs
from tests.support import make_df, collect_sorted

EDITED_AT = datetime(2025, 6, 1)


def march_timestamp(day, hour=9):
    return datetime(2025, 3, day, hour, tzinfo=UTC)


def make_form(form_id, **overrides):
    """Build a form for an active ten-day loan of 100 on a bag, starting on 1 March."""
    defaults = {
        "transaction_date": march_timestamp(1),
        "duration": 10,
        "received_amount": Decimal(100),
        "type": "Bag",
    }
    return (
        make_valid_contract(form_id, estimate_amount=Decimal(900))
        | defaults
        | overrides
    )


@pytest.fixture
def rows(spark):
    """Return a factory that builds a DataFrame from column names and row tuples. Other columns are null."""

    def build_df(schema, column_names, *records):
        return make_df(
            spark,
            schema,
            [dict(zip(column_names.split(), row, strict=True)) for row in records],
        )

    return build_df


def test_loan_book_counts_only_latest_version_of_each_form(spark):
    forms = [
        *[make_form(1)] * 2,
        *(
            make_form(2),
            make_form(2, updated_at=EDITED_AT, received_amount=Decimal(20), duration=5),
        ),
        *(make_form(3), make_form(3, updated_at=EDITED_AT, status=0)),
        *[make_form(None, received_amount=Decimal(3))] * 2,
    ]
    assert [
        row[1:]
        for row in collect_sorted(loans.loan_book(make_df(spark, LOAN_FORM, forms)))
    ] == [
        (date(2025, 3, 1), 126, 0, 4, 126),
        (date(2025, 3, 6), 0, 20, 3, 106),
        (date(2025, 3, 11), 0, 106, 0, 0),
    ]


def test_double_pledges_order_by_timestamp_and_ignore_duplicate_and_cancelled_forms(
    spark,
):
    forms_by_photo = {
        "same day": [
            make_form(2),
            make_form(1, transaction_date=march_timestamp(1, 15)),
        ],
        "same moment": [make_form(3), make_form(4)],
        "after it fell due": [
            make_form(5),
            make_form(6, transaction_date=march_timestamp(11)),
        ],
        "copied": [make_form(7), make_form(7)],
        "cancelled": [
            make_form(8),
            make_form(8, updated_at=EDITED_AT, status=0),
            make_form(9, transaction_date=march_timestamp(2)),
        ],
        "hot": [
            make_form(
                100 + n,
                transaction_date=march_timestamp(1) + timedelta(n),
                duration=1 if n else 500,
            )
            for n in range(900)
        ],
    }
    forms = [
        row | {"picture_url": photo}
        for photo, photo_forms in forms_by_photo.items()
        for row in photo_forms
    ]
    double_pledges = collect_sorted(
        loans.find_double_pledges(make_df(spark, LOAN_FORM, forms)),
        "form_id",
        "earlier_form_id",
    )
    assert double_pledges == [(1, 2), (4, 3), *((100 + n, 100) for n in range(1, 500))]


def test_loan_collateral_coverage_market_value_and_exposure(spark, rows):
    items = [
        make_valid_contract(
            1,
            contract_num=" A",
            transaction_date=datetime(2025, 1, 1),
            actual_price=100,
        ),
        make_valid_contract(
            2, contract_num="A", transaction_date=datetime(2025, 1, 9), actual_price=300
        ),
        make_valid_contract(
            3, contract_num="B", transaction_date=datetime(2025, 1, 9), actual_price=500
        ),
    ]
    contracts_df = make_df(spark, SOURCE_CONTRACT, items)
    loans_df = rows(
        FEED_CONTRACT,
        "contract_no approved_amount transfer_date brand model",
        ("A", 200.0, date(2025, 1, 8), "chanel", "tote"),
        ("B", 600.0, date(2025, 1, 9), "CHANEL", "TOTE"),
        ("C", 1.0, date(2024, 1, 1), "CHANEL", "TOTE"),
    )
    assert collect_sorted(
        loans.loan_collateral_coverage(loans_df, contracts_df),
        "contract_no",
        "item_value",
        "finding",
    ) == [
        ("A", 400, "covered"),
        ("B", 500, "over"),
        ("C", None, "no_items"),
    ]
    market_values = collect_sorted(
        loans.loan_market_value(loans_df, contracts_df),
        "contract_no",
        "market_price",
        "advance_rate",
    )
    assert market_values == [("A", 100, 2), ("B", 400, 1.5), ("C", None, None)]
    exposure = collect_sorted(
        loans.running_exposure(contracts_df), "form_id", "running_total", "share"
    )
    assert exposure == [(1, 100, 0.25), (2, 400, 0.75), (3, 500, 1)]


def test_borrower_cohort_is_determined_by_first_contract(rows):
    monday = date(2025, 12, 1)
    contracts_df = rows(
        FEED_CONTRACT,
        "contract_no first_name last_name promo_code transfer_date approved_amount",
        ("A", "Ann", "Lee", " vip", monday + timedelta(6), 10.0),
        ("B", "ANN\t", "lee", None, monday + timedelta(6), float("inf")),
        ("C", "Ann", "Lee", "other", monday + timedelta(14), None),
        ("D", "Bo", "Lee", "VIP", monday, 5.0),
        ("E", "Cy", "Lee", " ", monday, 1.0),
        ("F", " ", "Lee", "VIP", monday, 99.0),
    )
    assert collect_sorted(loans.borrower_cohorts(contracts_df)) == [
        (monday, None, 0, 1, 1, 1, 1.0),
        (monday, "VIP", 0, 2, 2, 3, 15.0),
        (monday, "VIP", 2, 2, 1, 1, 0.0),
    ]


def test_loans_link_to_best_matching_forms_without_double_counting(spark):
    attributes = {
        "brand": "CHANEL",
        "size": "m",
        "color": "INK",
        "hardware": "gold",
        "material": "calf",
    }
    contracts = [
        make_valid_contract(1, **attributes, product_year="2020"),
        *[make_valid_contract(2, **attributes, picture_url="x/no-photo.png")] * 2,
        make_valid_contract(3, **attributes, model="FLAP", product_year="2020"),
        make_valid_contract(3, **attributes, model="FLAP", picture_url="3.png"),
    ]
    loan_records = [
        attributes | {"contract_no": "C1", "model": "TOTE"},
        attributes | {"contract_no": "one", "model": " tote", "year": "2020"},
        attributes
        | {"contract_no": "tie", "model": "TOTE", "image_url": "x/no-photo.png"},
        attributes
        | {
            "contract_no": "two rows",
            "model": "FLAP",
            "year": "2020",
            "image_url": "3.png",
        },
        attributes | {"contract_no": "unlike", "model": "TOTE", "size": None},
    ]
    assert collect_sorted(
        link_loans_to_forms(
            make_df(spark, FEED_CONTRACT, loan_records),
            make_df(spark, SOURCE_CONTRACT, contracts),
        )
    ) == [
        ("one", 1, 5, 1),
        ("tie", None, 4, 2),
        ("two rows", 3, 5, 1),
        ("unlike", None, None, 0),
    ]


def test_year_code_audit_uses_only_standalone_stamp_letters(spark, rows):
    years_by_stamp = {
        **{"G Square": "2003", "(g) square": "2003", "A Circle": "1999", "T": "2015"},
        **dict.fromkeys(["SQUARE G", "STAMP Q", "NA", "N/A", "Gold square"], "1980"),
    }
    forms = [
        make_valid_contract(1, brand="HERMES", product_year=year)
        | {STAMP_COLUMN: stamp}
        for stamp, year in years_by_stamp.items()
    ]
    code_rows = [
        ("square_shape", "G", 2003),
        ("circle_shape", "A", 1971),
        ("circle_shape", "B", 1972),
    ]
    codes_df = rows(YEAR_CODE, "shape_type letter year", *code_rows)
    audit_df = upkeep.audit_year_codes(make_df(spark, SOURCE_CONTRACT, forms), codes_df)
    assert collect_sorted(
        audit_df,
        "shape_type",
        "letter",
        "usual_year",
        "dated_forms",
        "unreadable_forms",
        "finding",
    ) == [
        ("circle_shape", "A", 1999, 1, 0, "disputed"),
        ("circle_shape", "B", None, 0, 0, "untested"),
        ("square_shape", "G", 2003, 2, 1, "confirmed"),
        ("square_shape", "S", None, 0, 1, "unreadable"),
        ("without_shape_old", "N", None, 0, 2, "unreadable"),
        ("without_shape_old", "S", None, 0, 1, "unreadable"),
        ("without_shape_old", "T", 2015, 1, 0, "missing"),
    ]


def test_palette_reports(spark, rows):
    colors = ("INK", "ink", " INK", "RUST")
    contracts_df = make_df(
        spark,
        SOURCE_CONTRACT,
        [make_valid_contract(1, color=color) for color in colors],
    )
    palette_df = rows(
        COLOR_PALETTE,
        "brand color color_segment",
        ("CHANEL", "INK", "rare"),
        ("Chanel", "Ink", "usual"),
    )
    new_palette_df = rows(
        COLOR_PALETTE,
        "brand color color_segment",
        ("CHANEL", "INK", "rare"),
        ("CHANEL", "RUST", "usual"),
    )
    conflicts_df = upkeep.lookup_conflicts(
        contracts_df, palette_df, rows(YEAR_CODE, "")
    )
    assert collect_sorted(conflicts_df) == [("color_palette", "CHANEL", "INK", 2, 2, 2)]
    gaps_df = upkeep.palette_gaps(contracts_df, palette_df)
    assert collect_sorted(gaps_df, "color", "trim_would_match") == [
        (" INK", True),
        ("RUST", False),
    ]
    assert collect_sorted(
        upkeep.palette_change_impact(contracts_df, palette_df, new_palette_df)
    ) == [("CHANEL", "Unknown", "usual", 1, 1000)]
    case_sensitive_segments = dict(
        collect_sorted(
            join_color_segment(contracts_df, palette_df, ignore_case=False),
            "color",
            "color_segment",
        )
    )
    assert case_sensitive_segments == {
        "INK": "rare",
        "ink": "Unknown",
        " INK": "Unknown",
        "RUST": "Unknown",
    }


def test_rule_overlaps_and_value_counts(rows):
    contracts_df = rows(
        SOURCE_CONTRACT,
        "condition",
        *zip(["damaged", "damaged", "badly damaged", " ", None]),
    )
    assert collect_sorted(upkeep.rule_overlaps(contracts_df)) == [
        (82, 75, 3, "damaged")
    ]
    expected_counts = [
        (None, 0, 1, 1),
        (" ", 1, 1, 2),
        ("badly damaged", 1, 1, 2),
        ("damaged", 2, 2, 4),
    ]
    assert profiles.value_counts(contracts_df, "condition").collect() == expected_counts
    assert collect_sorted(
        profiles.column_profile(contracts_df.select("condition"))
    ) == [("condition", 1, "string", 4, 1, 1)]


def test_finalize_year_sets_product_year_and_year_letter(rows):
    input_rows = [
        (1, " 2019 ", "A"),
        (2, " ", "b"),
        (3, None, "F 2011"),
        (4, None, "F"),
    ]
    finalized_df = finalize_year(
        rows(SOURCE_CONTRACT, f"form_id product_year {STAMP_COLUMN}", *input_rows)
    )
    assert collect_sorted(finalized_df, "form_id", "product_year", "year_letter") == [
        (1, "2019", "2019"),
        (2, "Unknown", "B"),
        (3, "2011", "2011"),
        (4, "Unknown", "Unknown"),
    ]


def test_mart_reports(rows):
    mart_df = rows(
        PRICING_MART,
        "brand transaction_date product_year estimate_amount condition_score",
        ("A", date(2025, 1, 1), "2025", 100, 90.0),
        ("A", date(2025, 1, 2), "2025", 300, 100.0),
        ("A", date(2025, 2, 1), "2020", 50, 80.0),
        ("B", date(2025, 2, 1), "Unknown", 70, 80.0),
    )
    by_brand_df = mart_reports.price_cube(mart_df).filter("rolled_up in (7, 15)")
    assert collect_sorted(by_brand_df, "brand", "price_total", "median_price") == [
        (None, 520, 85),
        ("A", 450, 100),
        ("B", 70, 70),
    ]
    assert collect_sorted(mart_reports.value_by_age(mart_df)) == [
        ("A", 0, 2, 200, 95, 1),
        ("A", 5, 1, 50, 80, 0.25),
    ]
    drift = dict(
        collect_sorted(mart_reports.segment_drift(mart_df), "feature", "drift")
    )
    assert drift == {"brand": 0.5, **dict.fromkeys(mart_reports.SEGMENTS, 0)}


def test_feed_reports(rows):
    raw_df = rows(
        FEED_ROW,
        "arrival_id pull_id pulled_at contract_no approved_amount transfer_date",
        (1, 1, march_timestamp(3), "A", "1,000", "1/3/2025"),
        (2, 1, march_timestamp(3), "A ", "1000", "2025-03-01"),
        (3, 1, march_timestamp(3), " ", "12 baht", None),
        (4, 2, march_timestamp(4), "A", "1200", "2/3/2025"),
        (5, 2, march_timestamp(4), "B", "70 baht", "4/3/2025"),
    )
    existing_df = rows(
        FEED_CONTRACT,
        "contract_no approved_amount transfer_date",
        ("A", 1200.0, date(2025, 3, 1)),
    )
    assert collect_sorted(feed_reports.pull_counters(raw_df)) == [
        (1, 3, 1, 1, 1),
        (2, 2, 0, 2, 0),
    ]
    changes = collect_sorted(
        feed_reports.merge_changes(raw_df, existing_df),
        "contract_no",
        "action",
        "changed_fields",
        "moved",
    )
    assert changes == [("A", "update", 1, True), ("B", "insert", None, False)]
    columns = ("contract_no", "version", "approved_amount", "to_arrival", "sightings")
    history = collect_sorted(feed_reports.contract_history(raw_df), *columns)
    assert history == [
        ("A", 1, 1000, 4, 2),
        ("A", 2, 1200, None, 1),
        ("B", 1, None, None, 1),
    ]
    assert collect_sorted(feed_reports.arrival_delay_distribution(raw_df)) == [
        (0, 1, 0.5),
        (2, 1, 1.0),
    ]
    assert collect_sorted(feed_reports.parse_failures(raw_df)) == [
        ("approved_amount", "9 baht", 1, "70 baht")
    ]


def test_daily_upsert_writes_counters_and_renamed_key_is_reported_as_drift(
    spark, warehouse, tmp_path
):
    feed_rows = [
        {FEED_KEYS["contract_no"]: "A"},
        {FEED_KEYS["contract_no"]: "A"},
        {"number": "B"},
    ]
    body = json.dumps({"query_result": {"data": {"rows": feed_rows}}})
    data_dir = write_inputs(
        tmp_path / "in",
        feed_responses=[
            {"response_id": 1, "fetched_at": march_timestamp(1), "body": body}
        ],
    )
    daily_upsert(spark, data_dir, warehouse.root)
    counters = warehouse.read(feed.INGEST_COUNTERS).first().asDict()
    assert counters == {
        "source_rows": 3,
        "skipped_rows": 1,
        "upserted_rows": 1,
        "duplicate_rows": 1,
    }
    drift_df = feed_key_drift(spark, data_dir).filter("rows_with_key > 0")
    assert collect_sorted(drift_df, "feed_column", "rows_with_key", "source_rows") == [
        (None, 1, 3),
        ("contract_no", 2, 3),
    ]


def test_source_reports(spark):
    unconfirmed = {"form_id": 2, "actualprice_status": 0, "brand": None}
    overrides = [{}, {}, {"status": 0}, unconfirmed, {"form_id": 3, "actual_price": 0}]
    contracts_df = make_df(
        spark,
        SOURCE_CONTRACT,
        [make_valid_contract(1) | override for override in overrides],
    )
    assert collect_sorted(quality.duplicate_forms(contracts_df)) == [(1, 3, 2, 2)]
    assert collect_sorted(quality.extract_funnel(contracts_df)) == [
        (date(2025, 1, 1), 5, 1, 1, 1, 2)
    ]
    failed_checks = collect_sorted(
        quality.source_report(source=contracts_df).filter("not passed"),
        "check_name",
        "failures",
    )
    assert failed_checks == [("brand_not_null", 1), ("form_id_unique", 1)]
    assert collect_sorted(quality.source_violations(source=contracts_df)) == [
        ("source", "brand_not_null", 2, "C1")
    ]


def test_quarantine_separates_valid_and_invalid_forms(spark, warehouse):
    forms = [
        make_form(1),
        make_form(2),
        make_form(2, model=None),
        make_form(None, actual_price=0),
        make_form(3, status=0),
    ]
    quarantined_df = quality.quarantine_forms(
        make_df(spark, LOAN_FORM, forms), warehouse
    )
    assert collect_sorted(warehouse.read(quality.CLEAN_FORMS), "form_id") == [(1,)]
    assert collect_sorted(quarantined_df, "form_id", "reasons") == [
        (None, "form_id_null,amount_not_positive"),
        (2, "form_id_repeated"),
        (2, "form_id_repeated,model_null"),
    ]


def test_legacy_gold_build_writes_amount_profile(spark, rows, warehouse):
    forms = [
        make_form(1, actual_price=price, estimate_amount=None)
        for price in (None, 0, 0, -5, 7, 7)
    ]
    forms = make_df(spark, LOAN_FORM, [*forms, make_form(2, type="Watch")])
    assert (
        legacy.publish_gold(forms, rows(MAPPING_DOCUMENT, ""), warehouse).count() == 3
    )
    assert (
        collect_sorted(warehouse.read(legacy.BAG_AMOUNTS))
        == collect_sorted(legacy.bag_amount_profile(forms))
        == [(6, 1, 2, 3)]
    )


def test_stamp_audit_writes_unresolved_stamps(spark, warehouse):
    forms = [
        make_form(form_id, brand="HERMES") | {STAMP_COLUMN: stamp}
        for form_id, stamp in enumerate(["A square", "?"])
    ]
    legacy.publish_stamp_audit(make_df(spark, LOAN_FORM, forms), warehouse)
    assert collect_sorted(
        warehouse.read(legacy.STAMP_AUDIT), "form_id", "year_mapping"
    ) == [(0, 1997), (1, None)]
    assert collect_sorted(
        warehouse.read(legacy.UNRESOLVED_STAMPS), "form_id", STAMP_COLUMN
    ) == [(1, "?")]


def test_compare_tables_writes_csv_totals_preview_and_duplicate_keys(rows, warehouse):
    new_df = rows(
        PRICING_MART,
        "form_id brand model",
        (1, "A", "x"),
        (2, "B", "y"),
        (3, "C", "z"),
        (3, "C", "z"),
    )
    warehouse.replace(Table("gold.new"), new_df)
    warehouse.replace(
        Table("gold.old"), new_df.distinct().replace({"A": "a,b", "x": None, "C": "D"})
    )
    expected_differences = [(1, "brand", "A", "a,b"), (1, "model", "x", "")]
    assert (
        collect_sorted(reconciliation.compare_tables(warehouse, "gold.new", "gold.old"))
        == expected_differences
    )
    assert (
        collect_sorted(warehouse.read(reconciliation.FIRST_DIFFERENCES))
        == expected_differences
    )
    assert collect_sorted(warehouse.read(reconciliation.DIFFERENCE_TOTALS)) == [(1, 2)]
    assert collect_sorted(warehouse.read(reconciliation.UNCOMPARED_FORMS)) == [
        (3, 2, "gold.new")
    ]
    part_files = Path(*warehouse.paths(reconciliation.DIFFERENCES_CSV)).glob("*.csv")
    csv_rows = [
        row
        for part_file in part_files
        for row in csv.DictReader(part_file.read_text().splitlines())
    ]
    assert sorted((row["column"], row["old_value"]) for row in csv_rows) == [
        ("brand", "a,b"),
        ("model", ""),
    ]
