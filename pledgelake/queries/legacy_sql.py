"""DuckDB SQL equivalents of the ``legacy`` queries."""

from pledgelake.queries.shared_sql import (
    ACTIVE_BAGS,
    CONDITION_SEGMENT,
    GRADE_LABEL,
    PRICED_FILTER,
    WHITESPACE_PATTERN,
    regexp_extract_or_null,
    to_utc,
)
from pledgelake.schemas import ITEM_COLUMNS, LOAN_FORM, STAMP_COLUMN, TEXT

_BEFORE_WORD = r"(?:^|[^\pL\pN_])"
_AFTER_WORD = r"(?:[^\pL\pN_]|$)"
_YEAR = r"(?:19|20)\d\d"


def _extract_whole_word(text: str, pattern: str) -> str:
    """Build SQL extracting the first match that is not adjacent to a letter, digit or underscore."""
    return regexp_extract_or_null(text, f"{_BEFORE_WORD}({pattern}){_AFTER_WORD}", 1)


def _nullif_columns(null_value: str, *columns: str) -> str:
    return ", ".join(
        f"nullif({column}, '{null_value}') AS {column}" for column in columns
    )


def _latest_mapping_entries(kind: str, value_predicate: str) -> str:
    """Build SQL flattening the latest valid ``kind`` document into ``outer_key``, ``inner_key`` and JSON ``value``."""
    return f"""
        WITH objects AS (
            SELECT document_id, try_cast(body AS JSON) AS body FROM mapping_documents
            WHERE kind = '{kind}' AND json_type(try_cast(body AS JSON)) = 'OBJECT'
        ),
        outer_entries AS (SELECT document_id, entry.* FROM objects, json_each(body) entry),
        inner_entries AS (
            SELECT document_id, outer_entries.key AS outer_key, outer_entries.id AS outer_id, entry.*
            FROM outer_entries, json_each(outer_entries.value) entry
        ),
        newest AS (
            SELECT max(document_id) FROM objects
            WHERE document_id NOT IN (SELECT document_id FROM outer_entries WHERE type <> 'OBJECT')
                AND document_id NOT IN (SELECT document_id FROM inner_entries WHERE NOT (type = 'NULL' OR {value_predicate}))
        )
        SELECT outer_key, key AS inner_key, arg_max_null(value, id) AS value
        FROM inner_entries
        WHERE document_id = (FROM newest)
            AND outer_id IN (SELECT max(id) FROM outer_entries WHERE document_id = (FROM newest) GROUP BY key)
        GROUP BY ALL"""


PALETTE_JSON_TO_LOOKUP = f"""
    SELECT outer_key AS brand, inner_key AS color, nullif(value ->> '$', '') AS color_segment
    FROM ({_latest_mapping_entries("palette", "type = 'VARCHAR'")})"""

YEAR_CODES_JSON_TO_LOOKUP = f"""
    SELECT outer_key AS shape_type, inner_key AS letter, value::INTEGER AS year
    FROM ({_latest_mapping_entries("year_codes", "type LIKE '%BIGINT' AND try_cast(value AS INTEGER) IS NOT NULL")})"""

LEGACY_BRONZE_SNAPSHOT = f"""
    SELECT * REPLACE ({_nullif_columns(r"\N", *(field.name for field in LOAN_FORM if field.dataType == TEXT))})
    FROM ({ACTIVE_BAGS})"""

LEGACY_SILVER_TABLE = f"""
    SELECT {_nullif_columns("", "contract_num")}, form_id, {_nullif_columns("", *ITEM_COLUMNS, "condition", STAMP_COLUMN, "product_year")},
        round(estimate_amount)::BIGINT AS estimate_amount, actual_price
    FROM ({ACTIVE_BAGS})"""

_NORMALIZED_CONDITION = r"regexp_replace(regexp_replace(condition, '[\t-\r ]*[-–][\t-\r ]*', '-', 'g'), '[\t-\r ]*[%％]', '%', 'g')"
PERCENT_SCORE = f"""if(upper(brand) = 'HERMES', 97, [100, 99, 97, 92, 87, 82, 75, 65, 59][list_position([
    regexp_matches({_NORMALIZED_CONDITION}, band || '%')
    FOR band IN ['100', '99', '95-98', '94-90', '89-8[05]', '84-80', '79-70', '69-60', '[0-5][0-9]']
], true)])"""

CONDITION_PERCENT_GRADES = f"""
    SELECT *, {GRADE_LABEL} AS label
    FROM (SELECT form_id, brand, condition, {PERCENT_SCORE} AS score FROM loan_forms)"""

SERIAL_YEAR = rf"""CASE
    WHEN {STAMP_COLUMN} IS NULL
        OR regexp_full_match(lower(trim({STAMP_COLUMN}, ' ')), '-*|n/?a|ไม่ระบุ|จำไม่ได้|ไม่ทราบ|ไม่แน่ใจ') THEN NULL
    WHEN regexp_matches(lower({STAMP_COLUMN}), 'metal[\t-\r ]*plate') THEN 'metal plate'
    ELSE coalesce(
        {regexp_extract_or_null(STAMP_COLUMN, f"^{_YEAR}$")},
        {regexp_extract_or_null(STAMP_COLUMN, rf"\([\t-\r ]*({_YEAR})", 1)},
        if(regexp_matches(lower({STAMP_COLUMN}), 'holo|^[a-z0-9]{{6,9}}$'), NULL, [
            2006, 2008, 2009, 2010, 2011, 2012, 2012, 2013, 2014, 2014, 2015,
            2016, 2017, 2017, 2018, 2018, 2019, 2019, 2020, 2021, 2021, 2022
        ][list_position(range(11, 33), {regexp_extract_or_null(STAMP_COLUMN, r"(\d\d)\d{6}", 1)}::BIGINT)]::VARCHAR),
        'metal plate'
    )
END"""
_WITH_SERIAL_YEAR = f"coalesce(product_year, if(brand = 'CHANEL', {SERIAL_YEAR}, NULL))"

SERIAL_YEAR_DECODE = f"SELECT form_id, brand, {STAMP_COLUMN}, {_WITH_SERIAL_YEAR} AS product_year FROM loan_forms"


def with_letter_year(source_sql: str) -> str:
    """Build SQL adding ``letter_year`` and ``letter_label`` columns decoded from each row's stamp."""
    return rf"""
        WITH mended AS (
            SELECT *, trim(regexp_replace(regexp_replace(translate(upper({STAMP_COLUMN}), '()[]*', '     '),
                'SQAURE|SQUAER|SQURE', 'SQUARE', 'g'), '{WHITESPACE_PATTERN}+', ' ', 'g'), ' ') AS text
            FROM ({source_sql})
        ),
        clues AS (
            SELECT *, if(regexp_matches(text, '2008 */ *L'), '2018', {_extract_whole_word("text", _YEAR)}) AS stated,
                coalesce(
                    {regexp_extract_or_null("text", "([A-Z]) ?SQUARE", 1)} || ' Square',
                    {regexp_extract_or_null("text", "([A-Z]) ?CIRCLE", 1)} || ' Circle'
                ) AS shaped,
                if(regexp_matches(text, '\p{{Nd}}|^.$'), {regexp_extract_or_null("text", "[A-Z]")}, NULL) AS plain
            FROM mended
        )
        SELECT clues.*, coalesce(stated, year::VARCHAR, 'Unknown') AS letter_year,
            coalesce(stated, shaped, plain || ' ' || year, {regexp_extract_or_null("text", "^[A-Z]$")}, 'Unknown') AS letter_label
        FROM clues
        LEFT JOIN ({YEAR_CODES_JSON_TO_LOOKUP}) codes ON year <> 0 AND letter = coalesce(shaped[1], plain)
            AND shape_type = coalesce(lower(shaped[3:]) || '_shape', 'without_shape_new')"""


LETTER_STAMP_DECODE = f"""
    SELECT form_id, {STAMP_COLUMN}, letter_year AS product_year, letter_label AS year_letter
    FROM ({with_letter_year("FROM loan_forms WHERE brand = 'HERMES'")})"""

LEGACY_GOLD = f"""
    WITH usable AS (
        SELECT *, coalesce(actual_price, round(estimate_amount))::BIGINT AS amount, {PERCENT_SCORE} AS score,
            if(brand = 'HERMES', letter_year, coalesce({_WITH_SERIAL_YEAR}, 'Unknown')) AS final_year
        FROM ({with_letter_year(ACTIVE_BAGS)})
        WHERE amount <> 0
    )
    SELECT {_nullif_columns("", "contract_num")}, form_id, {_nullif_columns("", *ITEM_COLUMNS)}, {GRADE_LABEL} AS condition,
        nullif(final_year, '') AS product_year, amount AS estimate_amount,
        coalesce(color_segment, 'Unknown') AS color_segment,
        if(brand = 'HERMES', letter_label, 'Unknown') AS year_letter,
        if(brand = 'CHANEL', if(final_year = 'metal plate', '', 'not ') || 'metal plate', 'Unknown')
            AS product_year_segment,
        condition_score, {CONDITION_SEGMENT} AS condition_segment
    FROM (SELECT *, coalesce(score, median(score) OVER ()) AS condition_score FROM usable)
    LEFT JOIN ({PALETTE_JSON_TO_LOOKUP}) USING (brand, color)"""


def with_era_year(source_sql: str) -> str:
    """Build SQL adding ``era_letter`` and ``era_year`` columns decoded from each row's stamp."""
    shape_split_pattern = r"(?is)^(|.*?[^\pL\pN_])(square|circle)(|[^\pL\pN_].*)$"
    return rf"""
        WITH cut AS (
            SELECT *, regexp_extract({STAMP_COLUMN}, '{shape_split_pattern}', ['before', 'shape', 'after']) AS parts FROM ({source_sql})
        ),
        lettered AS (
            SELECT *, if(
                parts.shape <> '',
                upper(coalesce({_extract_whole_word("reverse(regexp_replace(parts.before, '\\pM', ' ', 'g'))", "[A-Za-z]")},
                    {_extract_whole_word("parts.after", "[A-Za-z]")})) || if(parts.shape ILIKE '_q%', ' Square', ' Circle'),
                {regexp_extract_or_null(STAMP_COLUMN, r"(?:^|\P{Nd})([A-Z])(?:\P{Nd}|$)", 1)}
            ) AS era_letter
            FROM cut
        )
        SELECT *, coalesce({_extract_whole_word(STAMP_COLUMN, _YEAR)}::INTEGER, CASE era_letter[3:]
            WHEN 'Square' THEN 1996 + nullif(strpos('ABCDEFGHIJKLMNOPQR', era_letter[1]), 0)
            WHEN 'Circle' THEN 1971 + ascii(era_letter) - ascii('A')
            ELSE 2014 + nullif(strpos('TXACDYZUBWK', era_letter), 0)
        END)::INTEGER AS era_year
        FROM lettered"""


STAMP_AUDIT = f"""
    SELECT form_id, contract_num, {STAMP_COLUMN}, era_year AS year_mapping, era_letter AS year_letter
    FROM ({with_era_year(f"{ACTIVE_BAGS} AND brand = 'HERMES'")})"""

STAMP_AUDIT_UNRESOLVED = (
    f"SELECT * EXCLUDE (year_mapping) FROM ({STAMP_AUDIT}) WHERE year_mapping IS NULL"
)

STAMP_AUDIT_MISSES = f"""
    SELECT {STAMP_COLUMN}, year_letter, count(*) AS row_count, min(form_id) AS first_form_id
    FROM ({STAMP_AUDIT_UNRESOLVED}) GROUP BY ALL"""

LEGACY_FORMS_MIGRATION = f"""
    WITH latest AS (
        SELECT DISTINCT contract_num, {to_utc("transaction_date")} AS transaction_date, form_id, brand, model, sub_model,
            size, color, hardware, material, picture_url, condition, year_stamp_holo_dc, product_year,
            round(estimate_amount) AS estimate_amount, actual_price, status, actualprice_status
        FROM loan_forms ANTI JOIN source_contracts USING (form_id) WHERE form_id IS NOT NULL
        QUALIFY updated_at IS NOT DISTINCT FROM max(updated_at) OVER (PARTITION BY form_id)
    )
    FROM source_contracts
    UNION ALL SELECT * REPLACE (estimate_amount::INTEGER AS estimate_amount)
    FROM (FROM latest QUALIFY count(*) OVER (PARTITION BY form_id) = 1)
    WHERE (estimate_amount NOT BETWEEN -2147483648 AND 2147483647) IS NOT TRUE
        AND ({PRICED_FILTER} AND (brand || model || sub_model || condition) IS NULL) IS NOT TRUE"""
