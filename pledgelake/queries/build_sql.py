"""Reference DuckDB SQL for the queries in ``build``."""

from pledgelake.queries.shared_sql import (
    CONDITION_SEGMENT,
    GRADE_LABEL,
    KEYWORD_SCORE,
    PRICED_FILTER,
    PRICED_CONTRACTS,
    regexp_extract_or_null,
    to_utc,
)
from pledgelake.schemas import BRONZE_CONTRACT

_STAMP = "upper(trim(year_stamp_holo_dc, ' '))"
_ENTERED_YEAR = "nullif(trim(product_year, ' '), '')"
_STAMP_YEAR = regexp_extract_or_null(_STAMP, r"(19|20)\d\d")


def with_stamp_key(query: str) -> str:
    """Return SQL that adds the stamp's ``shape_type`` and ``letter`` to ``query``."""
    return f"""
        SELECT *, {regexp_extract_or_null(_STAMP, "[A-Z]")} AS letter, CASE
            WHEN letter IS NULL THEN NULL
            WHEN contains({_STAMP}, 'SQUARE') THEN 'square_shape'
            WHEN contains({_STAMP}, 'CIRCLE') THEN 'circle_shape'
            ELSE if(regexp_matches({_STAMP}, '[0-9]'), 'without_shape_new', 'without_shape_old')
        END AS shape_type
        FROM ({query})"""


def with_product_year(query: str, codes_table: str = "year_codes") -> str:
    """Return SQL that replaces ``product_year`` in ``query`` with its derived value."""
    return f"""
        SELECT forms.* REPLACE (coalesce(
            {_ENTERED_YEAR}, {_STAMP_YEAR}, codes.year::VARCHAR,
            if(forms.letter IS NULL OR {_STAMP} IN ('N/A', 'NA'), 'Unknown', 'legacy code')
        ) AS product_year)
        FROM ({with_stamp_key(query)}) forms
        LEFT JOIN {codes_table} codes ON codes.shape_type = forms.shape_type AND codes.letter = forms.letter"""


def with_color_segment(query: str, palette_table: str = "color_palette") -> str:
    """Return SQL that adds the palette's ``color_segment`` to ``query``."""
    return f"""
        SELECT forms.*, coalesce(palette.color_segment, 'Unknown') AS color_segment
        FROM ({query}) forms
        LEFT JOIN {palette_table} palette
            ON upper(palette.brand) = upper(forms.brand) AND upper(palette.color) = upper(forms.color)"""


def _year_segment(integer_pattern: str) -> str:
    year = (
        f"{regexp_extract_or_null('product_year', f'^{integer_pattern}$', 1)}::BIGINT"
    )
    return f"""CASE
        WHEN {year} IS NOT NULL THEN if({year} < 2019, 'legacy', if({year} < 2023, 'mid', 'recent'))
        WHEN lower(product_year) IN ('metal plate', 'legacy code') THEN 'legacy_code'
        ELSE if(lower(product_year) = 'unknown', 'unknown', 'encoded')
    END"""


_STRICT_SEGMENT = _year_segment(r"(\d{4})")
_LENIENT_SEGMENT = _year_segment(r"[\t-\r ]*([+-]?\d{1,18})[\t-\r ]*")


def _mart_sql(bronze_sql: str) -> str:
    return f"""
        SELECT contract_num, transaction_date::DATE AS transaction_date, form_id, brand, model, sub_model, size,
            color, hardware, material, picture_url, {GRADE_LABEL} AS condition, product_year,
            actual_price::BIGINT AS estimate_amount, color_segment, product_year AS year_letter,
            {_STRICT_SEGMENT} AS product_year_segment, condition_score, {CONDITION_SEGMENT} AS condition_segment
        FROM (
            SELECT *, coalesce(score, median(score) OVER (), 92)::DOUBLE AS condition_score
            FROM (SELECT *, {KEYWORD_SCORE} AS score FROM ({with_product_year(with_color_segment(bronze_sql))}))
        )"""


def _load_succeeds_sql(extract_sql: str) -> str:
    return f"(SELECT count(*) > 0 AND count(form_id) = count(*) FROM ({extract_sql}))"


def _checks_pass_sql(extract_sql: str) -> str:
    """Return a SQL predicate that is true when the extract passes all build checks.

    The mart's features are never null and its amounts are positive, so only the upstream checks can fail.
    """
    return f"""(
        SELECT count(*) > 0 AND count(*) =
            least(count(DISTINCT form_id), count(brand), count(model), count(sub_model), count(condition))
        FROM ({extract_sql}))"""


BRONZE_LOAD = (
    f"SELECT * FROM ({PRICED_CONTRACTS}) WHERE {_load_succeeds_sql(PRICED_CONTRACTS)}"
)
DATABASE_BRONZE_COPY = BRONZE_LOAD

BRONZE_LOAD_JSON = f"""
    SELECT * REPLACE (
        date_trunc('second', transaction_date) AS transaction_date,
        estimate_amount::BIGINT AS estimate_amount,
        actual_price::BIGINT AS actual_price
    ) FROM ({BRONZE_LOAD})"""

PRICING_MART = _mart_sql(PRICED_CONTRACTS)
_PUBLISHED_MART = (
    f"SELECT * FROM ({PRICING_MART}) WHERE {_checks_pass_sql(PRICED_CONTRACTS)}"
)

GATED_BUILD = f"""
    WITH bronze AS ({PRICED_CONTRACTS}), mart AS ({PRICING_MART}),
    counted(step, stage, check_name, failures) AS (
        SELECT 1, 'extract', 'not_empty', (count(*) = 0)::BIGINT FROM bronze
        UNION ALL SELECT 1, 'extract', 'form_id_not_null', count(*) - count(form_id) FROM bronze
        UNION ALL SELECT 2, 'load', 'row_count', 0
        UNION ALL SELECT 3, 'staging', 'form_id_unique', count(*)
            FROM (SELECT form_id FROM bronze GROUP BY form_id HAVING count(form_id) > 1)
        UNION ALL SELECT 3, 'staging', name || '_not_null', value FROM (
            UNPIVOT (SELECT count(*) - count(COLUMNS(['brand', 'model', 'sub_model', 'condition'])) FROM bronze)
            ON COLUMNS(*))
        UNION ALL SELECT 4, 'features', name || '_not_null', value FROM (
            UNPIVOT (
                SELECT count(*) - count(COLUMNS(['product_year', 'estimate_amount', 'color_segment', 'year_letter',
                    'product_year_segment', 'condition_score', 'condition_segment'])) FROM mart
            ) ON COLUMNS(*))
        UNION ALL SELECT 4, 'features', 'estimate_amount_positive', count(*) FROM mart WHERE estimate_amount <= 0
    ),
    reached AS (
        SELECT stage, check_name,
            if(step > (SELECT min(step) FROM counted WHERE failures > 0), NULL, failures) AS failures
        FROM counted
    )
    SELECT *, CASE WHEN failures = 0 THEN 'passed' WHEN failures > 0 THEN 'failed' ELSE 'skipped' END AS outcome,
        if((SELECT max(failures) FROM counted) = 0, (SELECT count(*) FROM mart), 0) AS published_rows
    FROM reached"""

_PRICED_FORMS = f"""
    SELECT {", ".join(BRONZE_CONTRACT.names)}
    FROM (SELECT * REPLACE ({to_utc("transaction_date")} AS transaction_date) FROM loan_forms)
    WHERE form_id IS NOT NULL AND {PRICED_FILTER}"""

GATED_REBUILD = f"""
    SELECT * FROM ({_mart_sql(_PRICED_FORMS)}) WHERE {_checks_pass_sql(_PRICED_FORMS)}
    UNION ALL SELECT * FROM ({_PUBLISHED_MART}) WHERE NOT {_checks_pass_sql(_PRICED_FORMS)}"""

DAILY_BUILD_RESTART = f"""
    SELECT 'bronze' AS table_name, count(*) AS row_count, count(DISTINCT form_id) AS distinct_forms,
        coalesce(sum(actual_price), 0)::BIGINT AS amount_total
    FROM ({BRONZE_LOAD})
    UNION ALL SELECT 'color_palette', count(*), 0, 0 FROM color_palette WHERE {_load_succeeds_sql(PRICED_CONTRACTS)}
    UNION ALL SELECT 'year_codes', count(*), 0, 0 FROM year_codes WHERE {_load_succeeds_sql(PRICED_CONTRACTS)}
    UNION ALL SELECT 'mart', count(*), count(DISTINCT form_id), coalesce(sum(estimate_amount), 0)::BIGINT
    FROM ({_PUBLISHED_MART})"""

_CORRECTED_IDS = (
    "SELECT form_id FROM loan_forms SEMI JOIN sync_requests USING (form_id)"
)
MART_CORRECTION_MERGE = _mart_sql(
    f"""
    SELECT * FROM ({PRICED_CONTRACTS}) ANTI JOIN ({_CORRECTED_IDS}) USING (form_id)
    UNION ALL SELECT * FROM ({_PRICED_FORMS}) SEMI JOIN sync_requests USING (form_id)"""
)

CONDITION_KEYWORD_GRADES = f"""
    SELECT *, {GRADE_LABEL} AS label FROM (SELECT form_id, condition, {KEYWORD_SCORE} AS score FROM source_contracts)"""

COLOR_SEGMENTS = with_color_segment(
    "SELECT form_id, brand, color FROM source_contracts"
)

PRODUCT_YEAR_FROM_STAMP = f"""
    SELECT form_id, year_stamp_holo_dc, shape_type, letter, product_year
    FROM ({with_product_year("FROM source_contracts")})"""

PRODUCT_YEAR_SEGMENTS = f"""
    SELECT *, {_STRICT_SEGMENT} AS strict_segment, {_LENIENT_SEGMENT} AS lenient_segment
    FROM (
        SELECT form_id, coalesce(given, stated, 'Unknown') AS product_year,
            coalesce(given, bare_letter, stated, 'Unknown') AS year_letter
        FROM (
            SELECT form_id, {_ENTERED_YEAR} AS given, {_STAMP_YEAR} AS stated, {regexp_extract_or_null(_STAMP, "^[A-E]$")} AS bare_letter
            FROM source_contracts
        )
    )"""

CONDITION_SCORE_IMPUTED = f"""
    WITH kept AS (
        SELECT form_id, coalesce(actual_price, estimate_amount)::BIGINT AS amount, {KEYWORD_SCORE} AS score
        FROM source_contracts WHERE amount > 0
    )
    SELECT form_id, amount AS estimate_amount, coalesce(score, median_score) AS condition_score,
        score IS NULL AS imputed, median_score, {CONDITION_SEGMENT} AS condition_segment
    FROM (SELECT *, coalesce(median(score) OVER (), 92) AS median_score FROM kept)"""
