"""Test the condition grading and year decoding rules against hand-computed examples."""

import pytest
from pyspark.sql import functions as F

from pledgelake.functions.conditions import (
    condition_segment,
    keyword_score,
    label_score,
    percent_score,
)
from pledgelake.functions.stamps import extract_year, serial_number, serial_year
from pledgelake.functions.years import plate_segment, year_segment
from pledgelake.operators.dating import (
    audit_stamp_year,
    decode_letter_stamp,
    decode_serial_year,
    derive_product_year,
)
from pledgelake.operators.grading import (
    grade_by_keyword,
    grade_by_percent,
    impute_median,
)
from pledgelake.rules import GRADES, Grade
from pledgelake.schemas import INT, SOURCE_CONTRACT, STAMP_COLUMN, YEAR_CODE, schema
from pledgelake.sources.tables import create_local_df
from tests.support import apply_column_function, make_df, collect_sorted

U = "Unknown"
CODE = "legacy code"
PLATE = "metal plate"

# Maps condition text to its expected (keyword score, percentage score).
CONDITION_CASES = {
    "100% New": (100, 100),
    "new": (100, None),
    " new": (None, None),
    "99% Unused": (99, 99),
    "bought 1999": (99, None),
    "95-98% Premium": (97, 97),
    "Like New": (97, None),
    "95 – 98 ％": (None, 97),
    "94-90% Standard": (92, 92),
    "not good": (92, None),
    "89-85% Fair": (87, 87),
    "89-80%": (None, 87),
    "84-80% Aged": (82, 82),
    "79-70% Worn": (75, 75),
    "79-70% (Damaged)": (82, 75),
    "69-60% Restore": (65, 65),
    "59%": (59, 59),
    "45%": (None, 59),
    "150%": (None, 59),
    "90%": (None, None),
    "45%, was 99%": (99, 99),
    "Reconsideration": (59, None),
    "": (None, None),
    None: (None, None),
}

# Maps each stamp to its expected (mart year, serial decoder year, letter decoder year, letter decoder label,
# audit year, audit label).
STAMP_CASES = {
    None: (U, None, U, U, None, None),
    "": (U, None, U, U, None, None),
    "N/A": (U, None, U, U, None, "N"),
    "ไม่ระบุ": (U, None, U, U, None, None),
    "---": (U, None, U, U, None, None),
    "A": ("2001", PLATE, "2022", "A 2022", 2017, "A"),
    "e": (CODE, PLATE, "2026", "E 2026", None, None),
    "Q": (CODE, PLATE, U, "Q", None, "Q"),
    "B Square": ("2019", PLATE, "2019", "B Square", 1998, "B Square"),
    "Square B": (CODE, PLATE, U, U, 1998, "B Square"),
    "Circle B": ("2012", PLATE, U, U, 1972, "B Circle"),
    "(D) circle": ("2013", PLATE, "2013", "D Circle", 1974, "D Circle"),
    "C Sqaure": ("2003", PLATE, "2020", "C Square", 2018, "C"),
    "A in square": ("2018", PLATE, U, "N Square", 1997, "A Square"),
    "Z Square": (CODE, PLATE, U, "Z Square", None, "Z Square"),
    "AX1200": ("2022", PLATE, "2022", "A 2022", 2017, "A"),
    "B12": ("2023", PLATE, "2023", "B 2023", None, None),
    "NR21K": (CODE, PLATE, U, U, None, "N"),
    "2014": ("2014", "2014", "2014", "2014", 2014, None),
    "2014/H": ("2014", PLATE, "2014", "2014", 2014, "H"),
    "2008/[L]": ("2008", PLATE, "2018", "2018", 2008, "L"),
    "X2019Y": ("2019", PLATE, U, U, None, None),
    "(2018-2019)": ("2018", "2018", "2018", "2018", 2018, None),
    "25123456": (U, PLATE, U, U, None, None),
    "No. 25123456": (CODE, "2018", U, U, None, "N"),
    "20123456": ("2012", PLATE, U, U, None, None),
    "holo": (CODE, PLATE, U, U, None, None),
    "Metal Plate": (CODE, PLATE, U, U, None, "M"),
    "ปี2016": ("2016", PLATE, "2016", "2016", 2016, None),
}


@pytest.fixture
def codes(spark):
    code_series = [
        ("without_shape_old", 2001, "ABCD"),
        ("circle_shape", 2010, "ABCD"),
        ("square_shape", 2018, "ABCD"),
    ]
    code_series.append(("without_shape_new", 2022, "ABCDE"))
    rows = [
        (shape, letter, year)
        for shape, start_year, letters in code_series
        for year, letter in enumerate(letters, start_year)
    ]
    return create_local_df(spark, rows, YEAR_CODE)


def make_stamp_contracts(spark, brand, product_year=None):
    return make_df(
        spark,
        SOURCE_CONTRACT,
        [
            {"brand": brand, STAMP_COLUMN: stamp, "product_year": product_year}
            for stamp in STAMP_CASES
        ],
    )


def collect_by_stamp(df, *columns):
    return {
        stamp: tuple(values)
        for stamp, *values in df.select(STAMP_COLUMN, *columns).collect()
    }


def expected_stamps(start, end):
    return {stamp: results[start:end] for stamp, results in STAMP_CASES.items()}


def test_keyword_scores(spark):
    assert apply_column_function(spark, keyword_score, CONDITION_CASES) == [
        keyword for keyword, _ in CONDITION_CASES.values()
    ]


def test_percent_scores(spark):
    scores = apply_column_function(
        spark, lambda text: percent_score(text, F.lit("OTHER")), CONDITION_CASES
    )
    assert scores == [percent for _, percent in CONDITION_CASES.values()]


def test_fixed_brand_score_applies_when_condition_is_null(spark):
    forms_df = make_df(
        spark,
        SOURCE_CONTRACT,
        [{"brand": "Hermes"}, {"brand": " HERMES"}, {"brand": "X", "condition": ""}],
    )
    assert collect_sorted(grade_by_percent(forms_df), "score", "label") == [
        (None, None),
        (None, U),
        (97, GRADES[2].label),
    ]


def test_labels_map_to_scores(spark):
    labels = [*(grade.label for grade in GRADES), U, None]
    assert apply_column_function(spark, label_score, labels) == [
        100,
        99,
        97,
        92,
        87,
        82,
        75,
        65,
        59,
        None,
        None,
    ]


def test_grade_by_keyword_accepts_custom_scale(spark):
    scale = [
        Grade(1, "it's \\ broken", ("damaged", "it's 5%_"), ()),
        Grade(2, "old", ("aged",), ()),
    ]
    forms_df = make_df(
        spark,
        SOURCE_CONTRACT,
        [{"condition": text} for text in ("Damaged", "aged", "IT'S 5%_", "it's 55")],
    )
    grades = collect_sorted(grade_by_keyword(forms_df, scale), "score", "label")
    assert grades == [
        (None, U),
        (1, "it's \\ broken"),
        (1, "it's \\ broken"),
        (2, "old"),
    ]


def test_mart_years(spark, codes):
    assert collect_by_stamp(
        derive_product_year(make_stamp_contracts(spark, "ANY"), codes), "product_year"
    ) == expected_stamps(0, 1)


def test_serial_years(spark):
    assert collect_by_stamp(
        decode_serial_year(make_stamp_contracts(spark, "CHANEL")), "product_year"
    ) == expected_stamps(1, 2)


def test_serial_year_with_substring_matching_disabled(spark):
    stamps = ["2014", "(2018", "(2018-2019)", "No. 25123456"]
    assert apply_column_function(
        spark, lambda stamp: serial_year(stamp, inside_text=False), stamps
    ) == ["2014", "2018", PLATE, PLATE]


def test_letter_stamps_override_existing_product_year(spark, codes):
    decoded_df = decode_letter_stamp(
        make_stamp_contracts(spark, "HERMES", product_year="1950"), codes
    )
    assert collect_by_stamp(
        decoded_df, "product_year", "year_letter"
    ) == expected_stamps(2, 4)


def test_decoders_ignore_other_brands(spark, codes):
    decoded_df = decode_letter_stamp(
        decode_serial_year(make_stamp_contracts(spark, "Chanel")), codes
    )
    assert set(collect_sorted(decoded_df, "product_year", "year_letter")) == {
        (None, None)
    }


def test_audit_years(spark):
    assert collect_by_stamp(
        audit_stamp_year(make_stamp_contracts(spark, "HERMES")),
        "year_mapping",
        "year_letter",
    ) == expected_stamps(4, 6)


def test_bounded_year_extraction_skips_years_adjacent_to_unicode_letters(spark):
    stamps = [
        "ก2016",
        "2016é",
        "\N{MATHEMATICAL BOLD CAPITAL A}2016",
        "👜2016",
        "_2016 2017",
    ]
    assert apply_column_function(
        spark, lambda stamp: extract_year(stamp, bounded=True), stamps
    ) == [None, None, None, "2016", "2017"]


def test_serial_number_requires_exactly_eight_digits(spark):
    assert apply_column_function(
        spark, serial_number, ["1234567", "123456789 x87654321", None]
    ) == [None, "87654321", None]


def test_year_segments(spark):
    years = [
        "2023",
        "2019",
        "2018",
        "21",
        "2024\n",
        "Metal Plate",
        "Unknown",
        " ",
        None,
        "9" * 19,
    ]
    common_segments = ["legacy_code", "unknown", "unknown", "unknown", "encoded"]
    assert apply_column_function(spark, year_segment, years) == [
        "recent",
        "mid",
        "legacy",
        "encoded",
        "encoded",
        *common_segments,
    ]
    lenient_segments = apply_column_function(
        spark, lambda year: year_segment(year, strict=False), years
    )
    assert lenient_segments == [
        "recent",
        "mid",
        "legacy",
        "legacy",
        "recent",
        *common_segments,
    ]


def test_plate_segments(spark):
    serial_brand_segments = apply_column_function(
        spark,
        lambda year: plate_segment(F.lit("CHANEL"), year),
        [PLATE, "Metal Plate", None],
    )
    assert serial_brand_segments == [PLATE, "not metal plate", "not metal plate"]
    assert apply_column_function(
        spark, lambda brand: plate_segment(brand, F.lit(PLATE)), ["chanel", None]
    ) == [U, U]


def test_condition_segments_change_at_thresholds(spark):
    scores = ["82.5", "82.54416876904165", "94.2", "94.21111748929775", None]
    segments = apply_column_function(
        spark, lambda score: condition_segment(score.cast("double")), scores
    )
    assert segments == [
        "Low Condition",
        "Medium Condition",
        "Medium Condition",
        "High Condition",
        U,
    ]


@pytest.mark.parametrize(
    ("scores", "default", "filled"),
    [
        ([82, 87], 92.0, (84.5, "Medium Condition")),
        ([], 92.0, (92.0, "Medium Condition")),
        ([], None, (None, U)),
    ],
)
def test_missing_scores_are_imputed_with_interpolated_median(
    spark, scores, default, filled
):
    graded_df = create_local_df(
        spark, [(score,) for score in [*scores, None]], schema(score=INT)
    )
    assert collect_sorted(
        impute_median(graded_df, default).filter("imputed"),
        "condition_score",
        "condition_segment",
    ) == [filled]
