"""Rules for deriving an item's year of manufacture.

The rule sets differ intentionally and aren't interchangeable: ``derive_product_year`` and ``finalize_year`` are the
pricing mart's brand-agnostic rules, the two decoders are brand-specific and feed the older gold table, and
``audit_stamp_year`` is an independent cross-check for one of those brands.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgelake import rules
from pledgelake.functions import stamps
from pledgelake.functions.choices import first_match
from pledgelake.functions.text import DIGIT, blank_to_null
from pledgelake.operators.columns import fill_unknown
from pledgelake.operators.lookups import join_year_code
from pledgelake.rules import LEGACY_CODE, UNKNOWN
from pledgelake.schemas import STAMP_COLUMN


def classify_stamp(rows: DataFrame, stamp: str = STAMP_COLUMN) -> DataFrame:
    """Add ``normalized_stamp`` and the join keys for the year code lookup, ``shape_type`` and ``letter``."""
    normalized = F.col("normalized_stamp")
    return (
        rows.withColumn("normalized_stamp", stamps.normalize_stamp(stamp))
        .withColumn("letter", stamps.first_letter(normalized))
        .withColumn(
            "shape_type", F.when(F.isnotnull("letter"), stamps.shape_family(normalized))
        )
    )


def derive_product_year(
    rows: DataFrame,
    codes: DataFrame,
    given: str = "product_year",
    stamp: str = STAMP_COLUMN,
) -> DataFrame:
    """Set ``product_year`` from ``given``, falling back to a year in the stamp, then to a lookup of its letter.

    A stamp whose letter maps to no year yields "legacy code"; anything else yields "Unknown". The ``given`` value
    is not validated. Also adds ``shape_type`` and ``letter``.
    """
    normalized = F.col("normalized_stamp")
    is_code = F.isnotnull("letter") & ~normalized.isin(
        [value.upper() for value in rules.MISSING_STAMP_VALUES]
    )
    year = F.coalesce(
        blank_to_null(given),
        stamps.extract_year(normalized),
        F.col("code_year").cast("string"),
        F.when(is_code, LEGACY_CODE).otherwise(UNKNOWN),
    )
    joined_df = join_year_code(classify_stamp(rows, stamp), codes)
    return joined_df.withColumn("product_year", year).drop(
        "normalized_stamp", "code_year"
    )


def finalize_year(rows: DataFrame) -> DataFrame:
    """Resolve ``product_year`` and add ``year_letter``, which differs only where a bare letter encodes the year.

    Intended for raw forms. After ``derive_product_year`` every row has a year, so ``year_letter`` would equal it.
    """
    given = blank_to_null("product_year")
    normalized = stamps.normalize_stamp(STAMP_COLUMN)
    stamp_year = stamps.extract_year(normalized)
    bare_letter = F.when(normalized.isin(*rules.BARE_YEAR_LETTERS), normalized)
    year_cols = {
        "product_year": F.coalesce(given, stamp_year),
        "year_letter": F.coalesce(given, bare_letter, stamp_year),
    }
    return fill_unknown(rows.withColumns(year_cols), *year_cols)


def decode_serial_year(
    rows: DataFrame, brand: str = rules.SERIAL_BRAND, inside_text: bool = True
) -> DataFrame:
    """Fill one brand's missing ``product_year`` from its hologram and serial text."""
    decoded_year = F.when(
        F.col("brand") == brand,
        stamps.serial_year(F.col(STAMP_COLUMN), inside_text=inside_text),
    )
    return rows.withColumn("product_year", F.coalesce("product_year", decoded_year))


def decode_letter_stamp(
    rows: DataFrame, codes: DataFrame, brand: str = rules.LETTER_BRAND
) -> DataFrame:
    """Decode one brand's ``product_year`` and ``year_letter`` from its stamps, overwriting any existing year.

    An explicit year in the stamp takes precedence. Otherwise the date letter is looked up in ``codes``: the letter
    before a shape word, or else the first letter of a code with digits, or a standalone letter. Other brands keep
    their year and get a null ``year_letter``.
    """
    is_brand = F.col("brand") == brand
    stamp = F.col("_stamp")
    stamp_year = F.col("_stated")
    letter = F.col("letter")
    code_year = F.col("code_year").cast("string")
    year_override = first_match(
        (stamp.rlike(pattern), year)
        for pattern, year in rules.STAMP_YEAR_OVERRIDES.items()
    )
    extracted_cols = {
        "_stated": year_override.otherwise(stamps.extract_year(stamp, bounded=True)),
        "_in_square": stamps.extract_shape_letter(stamp, "Square"),
        "_in_circle": stamps.extract_shape_letter(stamp, "Circle"),
        "_unshaped": F.when(
            stamp.rlike(DIGIT) | (F.length(stamp) == 1), stamps.first_letter(stamp)
        ),
    }
    shape_type = F.when(F.isnotnull("_in_square"), "square_shape").when(
        F.isnotnull("_in_circle"), "circle_shape"
    )
    join_keys = {
        "shape_type": shape_type.otherwise("without_shape_new"),
        "letter": F.coalesce("_in_square", "_in_circle", "_unshaped"),
    }
    year_letter = F.coalesce(
        stamp_year,
        F.concat("_in_square", F.lit(" Square")),
        F.concat("_in_circle", F.lit(" Circle")),
        F.concat(letter, F.lit(" "), code_year),
        F.when(stamp == letter, letter).otherwise(UNKNOWN),
    )
    decoded_cols = {
        "product_year": F.when(
            is_brand, F.coalesce(stamp_year, code_year, F.lit(UNKNOWN))
        ).otherwise(F.col("product_year")),
        "year_letter": F.when(is_brand, year_letter),
    }
    normalized_df = rows.withColumn(
        "_stamp", F.when(is_brand, stamps.normalize_stamp(STAMP_COLUMN, repair=True))
    )
    joined_df = join_year_code(
        normalized_df.withColumns(extracted_cols).withColumns(join_keys),
        codes.filter(F.col("year") != 0),
    )
    return joined_df.withColumns(decoded_cols).drop(
        "_stamp", "code_year", *extracted_cols, *join_keys
    )


def audit_stamp_year(rows: DataFrame) -> DataFrame:
    """Add the stamp's ``year_letter`` and its ``year_mapping`` from the era tables. Ambiguous stamps yield null."""
    with_letter_df = rows.withColumn(
        "year_letter", stamps.extract_year_letter(F.col(STAMP_COLUMN))
    )
    return with_letter_df.withColumn(
        "year_mapping", stamps.era_year(F.col(STAMP_COLUMN), F.col("year_letter"))
    )
