"""DuckDB SQL equivalents of the queries in ``quality``."""

from pledgelake.queries.build_sql import with_stamp_key
from pledgelake.queries.shared_sql import (
    ACTIVE_BAGS,
    KEYWORD_PATTERNS,
    KEYWORD_SCORE,
    PRICED_FILTER,
    PRICED_CONTRACTS,
)
from pledgelake.schemas import LOAN_FORM, TEXT

_SOURCES = ("source_contracts", "loan_forms")
_VIOLATION_PREDICATES = {
    **{
        f"{column}_not_null": f"{column} IS NULL"
        for column in ("form_id", "brand", "model", "sub_model", "condition")
    },
    "estimate_amount_positive": "estimate_amount <= 0",
}


def _check_queries(table: str) -> list[str]:
    return [
        f"SELECT '{table}', 'not_empty', (count(*) = 0)::BIGINT FROM {table}",
        f"""SELECT '{table}', 'form_id_unique', count(*)
            FROM (SELECT form_id FROM {table} GROUP BY form_id HAVING count(form_id) > 1)""",
        *(
            f"SELECT '{table}', '{name}', count(*) FROM {table} WHERE {predicate}"
            for name, predicate in _VIOLATION_PREDICATES.items()
        ),
    ]


SOURCE_CHECK_REPORT = f"""
    SELECT *, failures = 0 AS passed
    FROM ({" UNION ALL ".join(check for table in _SOURCES for check in _check_queries(table))})
        AS checks(table_name, check_name, failures)"""

SOURCE_CHECK_VIOLATIONS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{name}' AS check_name, form_id, contract_num FROM {table} WHERE {predicate}"
    for table in _SOURCES
    for name, predicate in _VIOLATION_PREDICATES.items()
)

DUPLICATE_FORM_IDS = f"""
    SELECT form_id, count(*) AS row_count, count(DISTINCT forms) AS distinct_rows,
        count(*) FILTER ({PRICED_FILTER}) AS priced_rows
    FROM source_contracts forms GROUP BY form_id HAVING count(form_id) > 1"""

QUARANTINE_BAD_FORMS = """
    SELECT form_id, contract_num, amount, concat_ws(',',
        if(form_id IS NULL, 'form_id_null', NULL), if(id_rows > 1, 'form_id_repeated', NULL),
        if(brand IS NULL, 'brand_null', NULL), if(model IS NULL, 'model_null', NULL),
        if(sub_model IS NULL, 'sub_model_null', NULL), if(condition IS NULL, 'condition_null', NULL),
        if(amount <= 0, 'amount_not_positive', NULL)
    ) AS reasons
    FROM (
        SELECT *, coalesce(actual_price, estimate_amount)::DECIMAL(20, 2) AS amount,
            count(form_id) OVER (PARTITION BY form_id) AS id_rows
        FROM loan_forms WHERE status = 1
    )
    WHERE reasons <> ''"""

EXTRACT_FUNNEL = f"""
    SELECT date_trunc('month', transaction_date)::DATE AS month, count(*) AS source_rows,
        count(*) FILTER (status IS DISTINCT FROM 1) AS inactive,
        count(*) FILTER (status = 1 AND actualprice_status IS DISTINCT FROM 1) AS unconfirmed,
        count(*) FILTER (status = 1 AND actualprice_status = 1 AND coalesce(actual_price, 0) <= 0) AS no_price,
        count(*) FILTER ({PRICED_FILTER}) AS extracted
    FROM source_contracts GROUP BY ALL"""

LOOKUP_KEY_CONFLICTS = f"""
    WITH entries(lookup, key_a, key_b, value) AS (
        SELECT 'color_palette', upper(brand), upper(color), color_segment FROM color_palette
        UNION ALL SELECT 'year_codes', shape_type, letter, year::VARCHAR FROM year_codes
    ),
    uses(lookup, key_a, key_b) AS (
        SELECT 'color_palette', upper(brand), upper(color) FROM ({PRICED_CONTRACTS})
        UNION ALL SELECT 'year_codes', shape_type, letter FROM ({with_stamp_key(PRICED_CONTRACTS)})
    )
    SELECT lookup, key_a, key_b, count(*) AS lookup_rows, count(DISTINCT [value]) AS distinct_values, (
        SELECT count(*) FROM uses
        WHERE uses.lookup = entries.lookup AND uses.key_a = entries.key_a AND uses.key_b = entries.key_b
    ) AS contract_rows
    FROM entries WHERE key_a IS NOT NULL AND key_b IS NOT NULL
    GROUP BY lookup, key_a, key_b HAVING count(*) > 1"""

PALETTE_GAPS = f"""
    WITH palette AS (SELECT upper(brand) AS brand, upper(color) AS color FROM color_palette),
    pairs AS (
        SELECT upper(brand) AS brand, upper(color) AS color, count(*) AS row_count,
            sum(actual_price)::BIGINT AS price_total
        FROM ({PRICED_CONTRACTS} AND brand IS NOT NULL AND color IS NOT NULL) GROUP BY 1, 2
    )
    SELECT pairs.*, EXISTS (
        FROM palette WHERE trim(palette.brand, ' ') = trim(pairs.brand, ' ')
            AND trim(palette.color, ' ') = trim(pairs.color, ' ')
    ) AS trim_would_match
    FROM pairs ANTI JOIN palette USING (brand, color)"""

COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{field.name}' AS column_name, {position} AS position, '{field.dataType.simpleString()}' AS data_type,
        count({field.name}) AS non_null_count, count(*) FILTER ({field.name} IS NULL) AS null_count,
        count(*) FILTER ({f"regexp_full_match({field.name}, ' *')" if field.dataType == TEXT else "false"})
            AS blank_count
    FROM loan_forms""" for position, field in enumerate(LOAN_FORM, 1))

AMOUNT_PROFILE = f"""
    SELECT count(*) AS total_rows, sum(if(amount IS NULL, 1, 0))::BIGINT AS null_count,
        sum(if(amount = 0, 1, 0))::BIGINT AS zero_count, total_rows - null_count - zero_count AS usable_count
    FROM (SELECT coalesce(actual_price, round(estimate_amount)) AS amount FROM ({ACTIVE_BAGS}))"""

CONDITION_VALUE_COUNTS = f"""
    SELECT condition, count(condition) AS value_count, count(*) AS row_count,
        rank() OVER (ORDER BY count(condition)) AS rarity_rank
    FROM ({ACTIVE_BAGS}) GROUP BY condition"""

YEAR_CODE_AUDIT = rf"""
    WITH entered AS (
        SELECT shape_type, letter, count(*) AS forms,
            if([word FOR word IN words IF length(word) = 1] = words[:1], product_year::INTEGER, NULL) AS entered_year
        FROM (
            SELECT *, regexp_extract_all(upper(year_stamp_holo_dc), '[A-Z]+') AS words
            FROM ({with_stamp_key("FROM source_contracts")})
        )
        WHERE upper(trim(brand, ' ')) = 'HERMES' AND letter IS NOT NULL
            AND regexp_matches(product_year, '^ *\d{{4}} *$') AND NOT regexp_matches(year_stamp_holo_dc, '(19|20)\d\d')
        GROUP BY ALL
    ),
    listed AS (
        SELECT shape_type, letter, min(year) AS code_year FROM year_codes
        WHERE shape_type IS NOT NULL AND letter IS NOT NULL GROUP BY ALL
    )
    SELECT shape_type, letter, code_year, any_value(entered_year ORDER BY forms DESC, entered_year) AS usual_year,
        coalesce(sum(forms) FILTER (entered_year IS NOT NULL), 0)::BIGINT AS dated_forms,
        coalesce(sum(forms) FILTER (entered_year = code_year), 0)::BIGINT AS agreeing_forms,
        coalesce(sum(forms) FILTER (entered_year IS NULL), 0)::BIGINT AS unreadable_forms,
        CASE
            WHEN dated_forms = 0 THEN if(count(listed.letter) > 0, 'untested', 'unreadable')
            WHEN code_year IS NULL THEN 'missing'
            ELSE if(code_year = usual_year, 'confirmed', 'disputed')
        END AS finding
    FROM entered FULL JOIN listed USING (shape_type, letter)
    GROUP BY shape_type, letter, code_year"""

_KEYWORD_RULES = ", ".join(
    f"({score}, '{pattern}')" for score, pattern in KEYWORD_PATTERNS.items()
)
CONDITION_RULE_OVERLAPS = f"""
    SELECT score, overruled_score, count(*) AS row_count,
        first(condition ORDER BY length(condition), condition) AS example
    FROM (SELECT condition, {KEYWORD_SCORE} AS score FROM source_contracts)
    JOIN (VALUES {_KEYWORD_RULES}) rules(overruled_score, pattern)
        ON overruled_score <> score AND regexp_matches(lower(condition), pattern)
    GROUP BY ALL"""
