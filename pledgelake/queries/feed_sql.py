"""DuckDB SQL equivalents of the ``feed`` queries.

DuckDB reformats JSON numbers, keeps the first of duplicate keys and accepts NaN, so those cases are tested separately.
"""

from pledgelake.queries.shared_sql import (
    regexp_extract_or_null,
    strip_whitespace,
    to_utc,
)
from pledgelake.schemas import FEED_KEYS

_FIELDS = ", ".join(FEED_KEYS)

RESPONSES = """
    SELECT *, coalesce(
        json_type(row_list) = 'ARRAY'
            AND NOT list_contains([json_type(row) IS NOT DISTINCT FROM 'OBJECT' FOR row IN rows], false),
        false
    ) AS is_valid
    FROM (
        SELECT *, try_cast(body AS JSON) -> '$.query_result.data.rows' AS row_list, row_list -> '$[*]' AS rows
        FROM feed_responses
    )"""

RESPONSE_ROWS = f"""
    SELECT response_id, fetched_at, position::INTEGER AS position,
        {", ".join(f"""row ->> '$."{key}"' AS {name}""" for name, key in FEED_KEYS.items())}
    FROM (
        SELECT response_id, fetched_at, unnest(rows) AS row, unnest(range(len(rows))) AS position
        FROM ({RESPONSES}) WHERE is_valid
    )"""

FEED_RESPONSE_ROWS = f"SELECT * EXCLUDE (fetched_at) FROM ({RESPONSE_ROWS})"

FEED_INVALID_RESPONSES = f"""
    SELECT response_id, fetched_at, if(NOT json_valid(body), 'malformed', 'no_row_list') AS fault,
        range_start, range_end
    FROM ({RESPONSES}) WHERE NOT is_valid"""

FEED_KEY_DRIFT = f"""
    WITH sent AS (SELECT {to_utc("fetched_at")}::DATE AS day, unnest(rows) AS row FROM ({RESPONSES}) WHERE is_valid),
    keyed AS (SELECT day, json_keys(row) AS keys FROM sent),
    expected(feed_column, feed_key) AS (VALUES {", ".join(map(str, FEED_KEYS.items()))}),
    listed AS (SELECT day, unnest(keys) AS feed_key FROM keyed UNION SELECT day, feed_key FROM keyed, expected)
    SELECT day, feed_key, feed_column, count(*) FILTER (feed_key IN keys) AS rows_with_key, count(*) AS source_rows
    FROM listed JOIN keyed USING (day) LEFT JOIN expected USING (feed_key)
    GROUP BY ALL"""


def _stripped_rows(source_sql: str) -> str:
    trimmed_fields = ", ".join(
        f"nullif({strip_whitespace(name)}, '') AS {name}" for name in FEED_KEYS
    )
    return f"SELECT * FROM (SELECT * REPLACE ({trimmed_fields}) FROM ({source_sql})) WHERE contract_no IS NOT NULL"


_DIGITS = r"\d+(_\d+)*"
_AMOUNT_TEXT = strip_whitespace(
    "translate(approved_amount, '๐๑๒๓๔๕๖๗๘๙,', '0123456789')"
)
_NUMBER = regexp_extract_or_null(
    _AMOUNT_TEXT, rf"^[+-]?({_DIGITS}\.?|({_DIGITS})?\.{_DIGITS})([eE][+-]?{_DIGITS})?$"
)
_AMOUNT = (
    f"nullif(nullif(try_cast(replace({_NUMBER}, '_', '') AS DOUBLE), 'inf'), '-inf')"
)
_DATE_TEXT = regexp_extract_or_null(
    "transfer_date", r"^(\d\d?/\d\d?/\d{4}|\d{4}-\d\d?-\d\d?)$"
)
_DATE = f"if(contains(transfer_date, '0000'), NULL, try_strptime({_DATE_TEXT}, ['%d/%m/%Y', '%Y-%m-%d'])::DATE)"


def _typed_rows(source_sql: str) -> str:
    return f"SELECT * REPLACE ({_AMOUNT} AS approved_amount, {_DATE} AS transfer_date) FROM ({_stripped_rows(source_sql)})"


FEED_ROWS_TYPED = f"SELECT arrival_id, {_FIELDS}, pulled_at AS ingested_at FROM ({_typed_rows('FROM feed_rows')})"


def _latest_per_contract(source_sql: str, order_by: str = "arrival_id DESC") -> str:
    return f"""
        SELECT {_FIELDS}, ingested_at FROM ({source_sql})
        QUALIFY row_number() OVER (PARTITION BY contract_no ORDER BY {order_by}) = 1"""


def upsert_sql(source_sql: str) -> str:
    """Build SQL for the feed table after upserting the source rows, which must be unique per contract."""
    return f"""
        WITH winners AS ({source_sql})
        SELECT * FROM winners UNION ALL SELECT * FROM feed_target ANTI JOIN winners USING (contract_no)"""


LATEST_FEED_ROWS = _latest_per_contract(FEED_ROWS_TYPED)

DAILY_UPSERT = upsert_sql(
    _latest_per_contract(
        f"SELECT *, fetched_at AS ingested_at FROM ({_typed_rows(RESPONSE_ROWS)})",
        "response_id DESC, position DESC",
    )
)

FEED_LOOKBACK_UPSERT = upsert_sql(
    _latest_per_contract(
        f"FROM ({FEED_ROWS_TYPED}) WHERE {to_utc('ingested_at')}::DATE - transfer_date IN (0, 1)"
    )
)

FEED_FIRST_LOAD = f"""
    SELECT transfer_date, count(*) AS contracts, sum(approved_amount) AS approved_total,
        min(contract_no) AS first_contract, max(contract_no) AS last_contract
    FROM ({LATEST_FEED_ROWS}) GROUP BY ALL"""

FEED_INGEST_COUNTERS = f"""
    SELECT pull_id, count(*) AS source_rows, count(*) - count(key) AS skipped_rows,
        count(DISTINCT key) AS upserted_rows, count(key) - count(DISTINCT key) AS duplicate_rows
    FROM (SELECT pull_id, nullif({strip_whitespace("contract_no")}, '') AS key FROM feed_rows) GROUP BY ALL"""

_DIFFERENCES = " + ".join(
    f"(new.{name} IS DISTINCT FROM old.{name})::INTEGER" for name in FEED_KEYS
)
FEED_MERGE_CHANGES = f"""
    SELECT contract_no,
        CASE WHEN changed_fields IS NULL THEN 'insert' WHEN changed_fields = 0 THEN 'unchanged' ELSE 'update' END
            AS action,
        changed_fields, old_date, new_date, action = 'update' AND old_date IS DISTINCT FROM new_date AS moved
    FROM (
        SELECT new.contract_no, if(old.contract_no IS NULL, NULL, {_DIFFERENCES}) AS changed_fields,
            old.transfer_date AS old_date, new.transfer_date AS new_date
        FROM ({LATEST_FEED_ROWS}) new LEFT JOIN feed_target old ON old.contract_no = new.contract_no
    )"""

FEED_CONTRACT_HISTORY = f"""
    WITH marked AS (
        SELECT *, row_number() OVER arrivals = 1
            OR approved_amount IS DISTINCT FROM lag(approved_amount) OVER arrivals
            OR transfer_date IS DISTINCT FROM lag(transfer_date) OVER arrivals AS starts
        FROM ({FEED_ROWS_TYPED}) WINDOW arrivals AS (PARTITION BY contract_no ORDER BY arrival_id)
    )
    SELECT contract_no, version, approved_amount, transfer_date, min(arrival_id) AS from_arrival,
        lead(min(arrival_id)) OVER (PARTITION BY contract_no ORDER BY version) AS to_arrival, count(*) AS sightings
    FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY contract_no ORDER BY arrival_id) AS version FROM marked)
    GROUP BY contract_no, version, approved_amount, transfer_date"""

FEED_LATENESS = f"""
    WITH firsts AS (
        SELECT ({to_utc("ingested_at")}::DATE - transfer_date)::INTEGER AS days_late
        FROM ({FEED_ROWS_TYPED}) WHERE transfer_date IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY contract_no ORDER BY arrival_id) = 1
    )
    SELECT days_late, count(*) AS contracts,
        sum(count(*)) OVER (ORDER BY days_late) / sum(count(*)) OVER () AS covered_share
    FROM firsts GROUP BY days_late"""

FEED_PARSE_FAILURES = f"""
    WITH kept AS ({_stripped_rows("FROM feed_rows")})
    SELECT field, regexp_replace(text, '[0-9]+', '9', 'g') AS pattern, count(*) AS row_count,
        arg_min(text, arrival_id) AS example
    FROM (
        SELECT 'approved_amount' AS field, approved_amount AS text, arrival_id FROM kept WHERE {_AMOUNT} IS NULL
        UNION ALL SELECT 'transfer_date', transfer_date, arrival_id FROM kept WHERE {_DATE} IS NULL
    )
    WHERE text IS NOT NULL GROUP BY ALL"""

_FIRST_NAME, _LAST_NAME, _PROMO_CODE = (
    f"nullif(upper({strip_whitespace(name)}), '')"
    for name in ("first_name", "last_name", "promo_code")
)
BORROWER_COHORTS = f"""
    WITH contracts AS (
        SELECT [{_FIRST_NAME}, {_LAST_NAME}] AS borrower, {_PROMO_CODE} AS code, contract_no, transfer_date,
            date_trunc('week', transfer_date)::DATE AS week, approved_amount
        FROM ({upsert_sql(LATEST_FEED_ROWS)}) WHERE list_count(borrower) = 2 AND transfer_date IS NOT NULL
    ),
    followed AS (
        SELECT *, first_value(week) OVER history AS cohort_week, first_value(code) OVER history AS promo_code
        FROM contracts WINDOW history AS (PARTITION BY borrower ORDER BY transfer_date, contract_no)
    )
    SELECT cohort_week, promo_code, ((week - cohort_week) // 7)::INTEGER AS weeks_since, cohort_borrowers,
        count(DISTINCT borrower) AS active_borrowers, count(*) AS contracts,
        coalesce(sum(approved_amount) FILTER (isfinite(approved_amount)), 0) AS approved_total
    FROM (
        SELECT *, count(DISTINCT borrower) OVER (PARTITION BY cohort_week, promo_code) AS cohort_borrowers FROM followed
    )
    GROUP BY ALL"""
