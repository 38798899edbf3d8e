"""DuckDB SQL equivalents of the queries in ``streams``, giving their results after all input is processed."""

from pledgelake.queries.build_sql import (
    PRICING_MART,
    with_color_segment,
    with_product_year,
)
from pledgelake.queries.feed_sql import (
    FEED_ROWS_TYPED,
    LATEST_FEED_ROWS,
    RESPONSE_ROWS,
    RESPONSES,
    upsert_sql,
)
from pledgelake.queries.shared_sql import strip_whitespace, to_utc

STREAM_UPSERT = upsert_sql(LATEST_FEED_ROWS)

STREAM_PRICING_MART = PRICING_MART

_MIN_SEGMENT_LOOKUP = """(
    SELECT upper(brand) AS brand, upper(color) AS color, min(color_segment) AS color_segment
    FROM color_palette GROUP BY 1, 2)"""
_MIN_YEAR_LOOKUP = (
    "(SELECT shape_type, letter, min(year) AS year FROM year_codes GROUP BY ALL)"
)
_FEED_ITEMS = f"""
    SELECT arrival_id, contract_no, brand, color, year AS product_year, holodc AS year_stamp_holo_dc
    FROM ({FEED_ROWS_TYPED})"""

STREAM_FEED_FEATURES = f"""
    SELECT arrival_id, contract_no, brand, color, color_segment, product_year
    FROM ({with_product_year(with_color_segment(_FEED_ITEMS, _MIN_SEGMENT_LOOKUP), _MIN_YEAR_LOOKUP)})"""

STREAM_DAILY_PAYOUTS = f"""
    SELECT transfer_date, contract_type, count(*) AS contracts, count(*) - count(approved_amount) AS missing_amounts,
        coalesce(sum(approved_amount), 0) AS approved_total
    FROM ({LATEST_FEED_ROWS}) GROUP BY ALL"""

STREAM_FEED_HEALTH = f"""
    WITH windowed AS (
        SELECT response_id, is_valid, {to_utc("fetched_at")}::DATE - unnest([0, 1]) AS window_start FROM ({RESPONSES})
    )
    SELECT window_start, count(DISTINCT response_id) AS responses,
        count(*) FILTER (NOT is_valid) AS invalid_responses,
        count(*) FILTER (is_valid AND position IS NULL) AS empty_responses, count(position) AS source_rows,
        count(DISTINCT nullif({strip_whitespace("contract_no")}, '')) AS contracts
    FROM windowed LEFT JOIN ({RESPONSE_ROWS}) USING (response_id) GROUP BY ALL"""

STREAM_LATEST_FORMS = """
    SELECT form_id, updated_at, actual_price, status, count(*) OVER (PARTITION BY form_id) AS sightings
    FROM loan_forms WHERE form_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY form_id ORDER BY updated_at DESC NULLS LAST, actual_price DESC NULLS LAST, status DESC NULLS LAST
    ) = 1"""
