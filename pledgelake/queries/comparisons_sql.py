"""DuckDB SQL equivalents of the ``comparisons`` queries."""

from pledgelake.queries.build_sql import PRICING_MART
from pledgelake.queries.legacy_sql import (
    LEGACY_GOLD,
    PALETTE_JSON_TO_LOOKUP,
    PERCENT_SCORE,
    SERIAL_YEAR,
    with_era_year,
    with_letter_year,
)
from pledgelake.queries.shared_sql import (
    KEYWORD_SCORE,
    PRICED_CONTRACTS,
    regexp_extract_or_null,
    strip_whitespace,
    to_utc,
)


def _cell_pairs(new_sql: str, old_sql: str) -> str:
    """Build SQL pairing the new and old string values of each shared column, for form ids unique in both tables."""

    def unpivot_columns(source_sql: str, value_column: str) -> str:
        return f"""
            UNPIVOT (
                SELECT form_id, coalesce({strip_whitespace("COLUMNS(* EXCLUDE (form_id))::VARCHAR")}, '')
                FROM (FROM ({source_sql}) QUALIFY count(form_id) OVER (PARTITION BY form_id) = 1)
            ) ON COLUMNS(* EXCLUDE (form_id)) INTO NAME "column" VALUE {value_column}"""

    return f'FROM ({unpivot_columns(new_sql, "new_value")}) JOIN ({unpivot_columns(old_sql, "old_value")}) USING (form_id, "column")'


_GOLD_CELLS = _cell_pairs(LEGACY_GOLD, PRICING_MART)

GOLD_TABLE_DIFF = f"SELECT * {_GOLD_CELLS} WHERE new_value <> old_value"

GOLD_DIFF_PATTERNS = f"""
    SELECT *,
        row_number() OVER (PARTITION BY "column" ORDER BY changed_cells DESC, new_value, old_value)::INTEGER AS place
    FROM (SELECT "column", new_value, old_value, count(*) AS changed_cells FROM ({GOLD_TABLE_DIFF}) GROUP BY ALL)
    QUALIFY place <= 10"""

GOLD_DIFF_SUMMARY = f"""
    WITH cells AS MATERIALIZED ({_GOLD_CELLS}),
    lines AS (
        SELECT unnest([
            'contract_num', 'brand', 'model', 'sub_model', 'size', 'color', 'hardware', 'material', 'condition',
            'product_year', 'estimate_amount', 'color_segment', 'year_letter', 'product_year_segment',
            'condition_score', 'condition_segment', '(all)'
        ]) AS line
    )
    SELECT line AS "column", count(form_id) AS changed_cells, count(DISTINCT form_id) AS changed_forms,
        (SELECT count(DISTINCT form_id) FROM cells) AS compared_forms
    FROM lines LEFT JOIN (FROM cells WHERE new_value <> old_value) changed ON line IN (changed."column", '(all)')
    GROUP BY line"""

GOLD_COMMON_FORMS = f"""
    SELECT form_id FROM ({LEGACY_GOLD}) WHERE form_id IS NOT NULL INTERSECT SELECT form_id FROM ({PRICING_MART})"""

SOURCE_TABLE_DIFF = f"""
    SELECT * {_cell_pairs(
        f"SELECT * REPLACE (date_trunc('second', {to_utc('transaction_date')}) AS transaction_date) FROM loan_forms",
        '''SELECT * REPLACE (
            date_trunc('second', transaction_date) AS transaction_date,
            estimate_amount::DECIMAL(20, 2) AS estimate_amount
        ) FROM source_contracts''',
    )}
    WHERE new_value <> old_value"""

FORM_KEY_COVERAGE = """
    SELECT form_id, coalesce(in_source, 0) AS source_rows, coalesce(in_wide, 0) AS wide_rows,
        CASE WHEN in_source IS NULL THEN 'wide_only' WHEN in_wide IS NULL THEN 'source_only' ELSE 'both' END
            AS presence,
        source_rows = 1 AND wide_rows = 1 AS comparable
    FROM (SELECT form_id, count(*) AS in_source FROM source_contracts GROUP BY form_id)
    FULL JOIN (SELECT form_id, count(*) AS in_wide FROM loan_forms GROUP BY form_id) USING (form_id)
    WHERE form_id IS NOT NULL"""

GRADER_AGREEMENT = f"""
    SELECT keyword_score, percent_score, count(*) AS row_count,
        count(*) / sum(count(*)) OVER (PARTITION BY keyword_score) AS share
    FROM (
        SELECT coalesce({KEYWORD_SCORE}, 0) AS keyword_score, coalesce({PERCENT_SCORE}, 0) AS percent_score
        FROM loan_forms
    )
    GROUP BY keyword_score, percent_score"""

_ENTERED_YEARS = f"""
    SELECT brand, year_stamp_holo_dc, {regexp_extract_or_null("trim(product_year, ' ')", r"^\d{4}$")}::INTEGER AS entered
    FROM loan_forms WHERE entered IS NOT NULL"""
_DECODERS = {
    "serial": (SERIAL_YEAR, f"{_ENTERED_YEARS} AND brand = 'CHANEL'"),
    "letter": (
        "letter_year",
        with_letter_year(f"{_ENTERED_YEARS} AND brand = 'HERMES'"),
    ),
    "era": ("era_year", with_era_year(f"{_ENTERED_YEARS} AND brand = 'HERMES'")),
}
YEAR_DECODER_AGREEMENT = " UNION ALL ".join(
    f"""
    SELECT '{decoder}' AS decoder, count(*) AS checked, count(gap) AS decoded, count(*) FILTER (gap = 0) AS agreeing,
        median(gap) AS median_gap
    FROM (SELECT abs(try_cast({year_expr} AS BIGINT) - entered) AS gap FROM ({source_sql}))"""
    for decoder, (year_expr, source_sql) in _DECODERS.items()
)


def _min_color_segment(palette_table: str) -> str:
    return f"""coalesce((
        SELECT min(color_segment) FROM {palette_table} palette
        WHERE upper(palette.brand) = upper(forms.brand) AND upper(palette.color) = upper(forms.color)
    ), 'Unknown')"""


PALETTE_CHANGE_IMPACT = f"""
    WITH proposed AS MATERIALIZED ({PALETTE_JSON_TO_LOOKUP})
    SELECT upper(brand) AS brand, old_segment, new_segment, count(*) AS row_count,
        sum(actual_price)::BIGINT AS price_total
    FROM (
        SELECT *, {_min_color_segment("color_palette")} AS old_segment, {_min_color_segment("proposed")} AS new_segment
        FROM ({PRICED_CONTRACTS}) forms
    )
    WHERE old_segment <> new_segment GROUP BY 1, 2, 3"""
