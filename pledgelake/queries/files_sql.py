"""DuckDB SQL equivalents of the ``files`` queries. Queries that read CSV are tested against a plain CSV reader."""

from pledgelake.queries.shared_sql import PRICED_FILTER

SORTED_CONTRACT_EXPORT = "SELECT rank() OVER (ORDER BY form_id NULLS LAST) AS sort_rank, * FROM source_contracts"

REQUESTED_FORM_LOOKUP = """
    SELECT source_contracts.*, requests, last_requested_at
    FROM source_contracts
    JOIN (
        SELECT form_id, count(DISTINCT request_id) AS requests, max(requested_at) AS last_requested_at
        FROM sync_requests GROUP BY form_id
    ) USING (form_id)"""

SYNC_REQUEST_REPORT = f"""
    WITH asked AS (
        SELECT DISTINCT request_id, form_id,
            EXISTS (FROM source_contracts forms WHERE forms.form_id = sync_requests.form_id) AS is_known,
            EXISTS (FROM source_contracts forms WHERE forms.form_id = sync_requests.form_id AND {PRICED_FILTER}) AS is_priced
        FROM sync_requests WHERE form_id IS NOT NULL
    )
    SELECT request_id, count(*) AS requested, count(*) FILTER (is_priced) AS priced,
        count(*) FILTER (is_known AND NOT is_priced) AS held_back, count(*) FILTER (NOT is_known) AS not_found,
        coalesce(list(form_id ORDER BY form_id) FILTER (NOT is_priced), []) AS missing_ids
    FROM asked GROUP BY request_id"""
