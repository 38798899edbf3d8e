"""DuckDB SQL fragments shared across queries."""

from pledgelake.rules import GRADES

PRICED_FILTER = "status = 1 AND actualprice_status = 1 AND actual_price > 0"
PRICED_CONTRACTS = f"SELECT * EXCLUDE (status, actualprice_status) FROM source_contracts WHERE {PRICED_FILTER}"
ACTIVE_BAGS = "SELECT * FROM loan_forms WHERE type = 'Bag' AND status = 1"
CURRENT_LOANS = """
    FROM (
        FROM loan_forms QUALIFY form_id IS NULL OR 1 = row_number() OVER (
            PARTITION BY form_id
            ORDER BY updated_at DESC, actual_price DESC, status DESC, transaction_date DESC, duration DESC,
                received_amount DESC, type DESC, brand DESC, picture_url DESC, year_stamp_holo_dc DESC
        )
    )
    WHERE status = 1 AND transaction_date IS NOT NULL AND duration > 0"""
WHITESPACE_PATTERN = r"[\t-\r\x85\pZ]"


def strip_whitespace(expr: str) -> str:
    """Build SQL that strips leading and trailing Unicode whitespace from ``expr``."""
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def regexp_extract_or_null(expr: str, pattern: str, group: int = 0) -> str:
    """Build SQL that extracts ``group`` from the first regex match, or null if it is missing or empty."""
    return f"nullif(regexp_extract({expr}, '{pattern}', {group}), '')"


def to_utc(timestamp: str) -> str:
    """Build SQL that converts ``timestamp`` to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))"


def normalize_brand_and_model(query: str) -> str:
    """Build SQL that trims and uppercases brand and model, dropping rows where either is null or blank."""
    return f"""
        SELECT * REPLACE (upper(trim(brand, ' ')) AS brand, upper(trim(model, ' ')) AS model)
        FROM ({query}) WHERE trim(brand, ' ') <> '' AND trim(model, ' ') <> ''"""


# Keyword regex for each condition score, in order of precedence.
KEYWORD_PATTERNS = {
    100: "100|^new$",
    99: "99|unused",
    97: "95-98|premium|like new",
    92: "94-90|standard|good",
    87: "89-85|fair",
    82: "84-80|aged|poor",
    75: "79-70|worn|damaged",
    65: "69-60|restore|breakage",
    59: "reconsideration|59",
}
_KEYWORD_CASES = " ".join(
    f"WHEN regexp_matches(lower(condition), '{pattern}') THEN {score}"
    for score, pattern in KEYWORD_PATTERNS.items()
)
KEYWORD_SCORE = f"CASE {_KEYWORD_CASES} END"

_LABEL_CASES = " ".join(
    f"WHEN score = {grade.score} THEN '{grade.label}'" for grade in GRADES
)
GRADE_LABEL = f"CASE {_LABEL_CASES} WHEN condition IS NOT NULL THEN 'Unknown' END"

CONDITION_SEGMENT = """CASE
    WHEN condition_score >= 94.21111748929775 THEN 'High Condition'
    WHEN condition_score >= 82.54416876904165 THEN 'Medium Condition'
    WHEN condition_score IS NOT NULL THEN 'Low Condition'
    ELSE 'Unknown'
END"""
