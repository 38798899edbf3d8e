"""The lender's appraisal rules, defined as constants that functions use as overridable defaults."""

from dataclasses import dataclass
from string import ascii_uppercase

UNKNOWN = "Unknown"
METAL_PLATE = "metal plate"
LEGACY_CODE = "legacy code"


@dataclass(frozen=True)
class Grade:
    """A condition grade and the text that matches it under the keyword and percentage rule sets."""

    score: int
    label: str
    keywords: tuple[str, ...]
    percents: tuple[str, ...]
    whole_texts: tuple[str, ...] = ()


# Condition grades in order of precedence: score, published label, keywords and percentage ranges.
GRADES = (
    Grade(
        100,
        "100% (New) สินค้าใหม่ ไม่เคยผ่านการใช้งาน และออกจากช๊อปไม่เกิน 12 เดือน",
        keywords=("100",),
        percents=("100",),
        whole_texts=("new",),
    ),
    Grade(
        99,
        "99% ไม่ผ่านการใช้งาน (Kept Unused) ไม่ผ่านการใช้งาน แต่อุปกรณ์ไม่ครบเหมือนออกจากช๊อป",
        keywords=("99", "unused"),
        percents=("99",),
    ),
    Grade(
        97,
        "95-98% เหมือนใหม่ (Like New) มีร่องรอยเพียงเล็กน้อยจากการจัดเก็บหรือทดลองใช้งาน",
        keywords=("95-98", "premium", "like new"),
        percents=("95-98",),
    ),
    Grade(
        92,
        "94-90% (Good Condition) ผ่านการใช้งาน มีตำหนิทั่วไป เช่น มุมถลอกหรือรอยขีดเล็กน้อย",
        keywords=("94-90", "standard", "good"),
        percents=("94-90",),
    ),
    Grade(
        87,
        "89-85% (Fair Condition) มีตำหนิชัดเจน เช่น สีซีด มุมถลอก หรือหนังมีรอยชัดเจน",
        keywords=("89-85", "fair"),
        percents=("89-85", "89-80"),
    ),
    Grade(
        82,
        "84-80% (Poor Condition) ทรงเริ่มเปลี่ยน สีซีดจาง หนังเริ่มเสียทรงหรือมีสีเฟดบางส่วน",
        keywords=("84-80", "aged", "poor"),
        percents=("84-80",),
    ),
    Grade(
        75,
        "79-70% (Damaged) ทรงเปลี่ยนชัดเจน สีเฟดชัดเจน มีรอยถลอกหรือขาดชัดเจน",
        keywords=("79-70", "worn", "damaged"),
        percents=("79-70",),
    ),
    Grade(
        65,
        "69-60% (Breakage) สภาพทรุดโทรม มีตำหนิหลายจุด ผ่านการซ่อม/เปลี่ยนทรง/เปลี่ยนอะไหล่ หรือซ่อมสี",
        keywords=("69-60", "restore", "breakage"),
        percents=("69-60",),
    ),
    Grade(
        59,
        "ต่ำกว่า 59% (Reconsideration) สินค้าชำรุด หรือเปลี่ยนสีทั้งใบ/ทำสี ต้องได้รับการพิจารณาโดยเจ้าหน้าที่ผู้มีอำนาจ",
        keywords=("reconsideration", "59"),
        percents=tuple(f"{percent:02d}" for percent in range(60)),
    ),
)

# Per-brand score overrides for the percentage rules, applied regardless of the condition text.
BRAND_SCORES = {"HERMES": 97}

# Fallback score for imputation when no item has a grade.
DEFAULT_SCORE = 92.0

# Condition bands in ascending order, and the inclusive lower bounds of the medium and high bands.
CONDITION_BANDS = ("Low Condition", "Medium Condition", "High Condition")
CONDITION_THRESHOLDS = (82.54416876904165, 94.21111748929775)

# First product years of the "mid" and "recent" segments.
MID_START_YEAR = 2019
RECENT_START_YEAR = 2023

# Placeholders appraisers enter for a missing stamp: not applicable, unspecified, can't remember, don't know, not sure.
MISSING_STAMP_VALUES = ("n/a", "na", "ไม่ระบุ", "จำไม่ได้", "ไม่ทราบ", "ไม่แน่ใจ")

# Stamp values that are published as the year letter when the year is missing.
BARE_YEAR_LETTERS = ("A", "B", "C", "D", "E")

# The brand that is dated by serial number, and the year of each two-digit serial prefix.
SERIAL_BRAND = "CHANEL"
SERIAL_PREFIX_YEARS = {
    "11": 2006,
    "12": 2008,
    "13": 2009,
    "14": 2010,
    "15": 2011,
    "16": 2012,
    "17": 2012,
    "18": 2013,
    "19": 2014,
    "20": 2014,
    "21": 2015,
    "22": 2016,
    "23": 2017,
    "24": 2017,
    "25": 2018,
    "26": 2018,
    "27": 2019,
    "28": 2019,
    "29": 2020,
    "30": 2021,
    "31": 2021,
    "32": 2022,
}

# The brand that is dated by letter stamp, common misspellings of the "SQUARE" stamp shape, and year overrides
# for stamp patterns that are known to contain the wrong year.
LETTER_BRAND = "HERMES"
SQUARE_MISSPELLINGS = ("SQAURE", "SQUAER", "SQURE")
STAMP_YEAR_OVERRIDES = {"2008 ?/ ?L": "2018"}

# Date letter eras for LETTER_BRAND: stamp shape, start year, and one letter per consecutive year.
# The 1945-1970 letters are omitted because they have no shape and are indistinguishable from the modern ones.
LETTER_ERAS = (
    ("Circle", 1971, ascii_uppercase),
    ("Square", 1997, "ABCDEFGHIJKLMNOPQR"),
    ("", 2015, "TXACDYZUBWK"),
)

# Sort columns that select the latest version of a form (descending, nulls last).
EDIT_ORDER_COLUMNS = ("updated_at", "actual_price", "status")
