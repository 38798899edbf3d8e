"""DuckDB SQL equivalents of the ``items`` queries."""

from pledgelake.queries.shared_sql import (
    CURRENT_LOANS,
    WHITESPACE_PATTERN,
    regexp_extract_or_null,
    normalize_brand_and_model,
    strip_whitespace,
    to_utc,
)
from pledgelake.schemas import ITEM_COLUMNS


def _word_caps(column: str) -> str:
    single_spaced = (
        f"regexp_replace({strip_whitespace(column)}, '{WHITESPACE_PATTERN}+', ' ', 'g')"
    )
    normalized = f"regexp_replace({single_spaced}, ' ?([/.-]) ?', '\\1', 'g')"
    tokens = r"regexp_extract_all(word, '[\p{Lu}\p{Ll}\p{Lt}]+|.')"
    title_cased = (
        f"array_to_string([upper(run[1]) || lower(run[2:]) FOR run IN {tokens}], '')"
    )
    return rf"""
        array_to_string([if(regexp_matches(word, '\p{{Ll}}'), {title_cased}, word) FOR word IN split({normalized}, ' ')], ' ')
        AS {column}"""


WORD_CAPS_CLEANUP = (
    f"SELECT form_id, {', '.join(map(_word_caps, ITEM_COLUMNS))} FROM source_contracts"
)

MODEL_SPELLING_GROUPS = f"""
    WITH RECURSIVE spellings AS MATERIALIZED (
        SELECT brand, model, count(*) AS row_count FROM ({normalize_brand_and_model("FROM source_contracts")}) GROUP BY ALL
    ),
    edits AS MATERIALIZED (
        SELECT brand, longer.model AS one, other.model AS other
        FROM spellings longer JOIN spellings other USING (brand)
        WHERE length(longer.model) - length(other.model) IN (0, 1) AND list_contains([
            longer.model[:place - 1] || longer.model[place + 1:]
                IN (other.model, other.model[:place - 1] || other.model[place + 1:])
            FOR place IN range(1, length(longer.model) + 1)
        ], true)
    ),
    links AS MATERIALIZED (FROM edits UNION SELECT brand, other, one FROM edits),
    chains(brand, model, reached) AS (
        SELECT brand, model, model FROM spellings
        UNION SELECT chains.brand, model, other FROM chains JOIN links ON links.brand = chains.brand AND one = reached
    )
    SELECT own.brand, own.model, own.row_count,
        first(member.model ORDER BY member.row_count DESC, member.model) AS canonical_model, count(*) AS spellings
    FROM spellings own
    JOIN chains ON chains.brand = own.brand AND chains.model = own.model
    JOIN spellings member ON member.brand = own.brand AND member.model = reached
    GROUP BY own.brand, own.model, own.row_count"""


def _item_ids_sql(source_sql: str) -> str:
    return f"""
        WITH RECURSIVE forms AS MATERIALIZED (
            SELECT form_id, if(ends_with(picture_url, 'no-photo.png'), NULL, nullif(picture_url, '')) AS photo,
                nullif(upper(trim(brand, ' ')), '') AS brand,
                {regexp_extract_or_null("year_stamp_holo_dc", r"(?:^|\D)(\d{8})(?:\D|$)", 1)} AS serial
            FROM ({source_sql}) WHERE form_id IS NOT NULL
        ),
        to_first(one, other) AS MATERIALIZED (
            SELECT form_id, min(form_id) OVER (PARTITION BY photo) FROM forms WHERE photo IS NOT NULL
            UNION SELECT form_id, min(form_id) OVER (PARTITION BY brand, serial) FROM forms
                WHERE brand IS NOT NULL AND serial IS NOT NULL
        ),
        links AS MATERIALIZED (FROM to_first UNION SELECT other, one FROM to_first),
        chains(origin, form_id) AS (
            SELECT form_id, form_id FROM forms WHERE form_id NOT IN (SELECT one FROM links WHERE other < one)
            UNION SELECT origin, other FROM chains JOIN links ON one = form_id AND other > origin
        )
        SELECT *, count(*) OVER (PARTITION BY item_id) AS item_forms
        FROM (SELECT form_id, min(origin) AS item_id FROM chains GROUP BY form_id)"""


RETURNING_GOODS = _item_ids_sql("FROM source_contracts")

DOUBLE_PLEDGED_GOODS = f"""
    WITH terms AS MATERIALIZED (
        SELECT form_id, {to_utc("transaction_date")}::DATE AS opened, opened + duration AS due, item_id, transaction_date
        FROM ({CURRENT_LOANS}) JOIN ({_item_ids_sql(CURRENT_LOANS)}) USING (form_id)
    )
    SELECT later.* EXCLUDE (transaction_date), earlier.due AS earlier_due, earlier.form_id AS earlier_form_id
    FROM terms later JOIN terms earlier ON earlier.item_id = later.item_id AND later.opened < earlier.due
        AND (earlier.transaction_date, earlier.form_id) < (later.transaction_date, later.form_id)
    QUALIFY row_number() OVER (PARTITION BY later.form_id ORDER BY earlier.due DESC, earlier.form_id DESC) = 1"""


def _match_fields_sql(*fields: str, photo: str) -> str:
    brand, model, *other_fields = (
        f"nullif(upper({strip_whitespace(name)}), '')"
        for name in ("brand", "model", *fields)
    )
    photo_url = f"if(ends_with({strip_whitespace(photo)}, 'no-photo.png'), NULL, nullif({strip_whitespace(photo)}, ''))"
    return f"{brand} AS brand, {model} AS model, [{', '.join(other_fields)}, {photo_url}] AS fields"


_APPEARANCE_FIELDS = ("size", "color", "hardware", "material")
UNMATCHED_LOAN_LINKS = f"""
    WITH loans AS MATERIALIZED (
        SELECT contract_no, {_match_fields_sql(*_APPEARANCE_FIELDS, "year", "holodc", photo="image_url")}
        FROM feed_target ANTI JOIN source_contracts ON contract_no = trim(contract_num, ' ')
    ),
    forms AS (
        SELECT form_id, {_match_fields_sql(*_APPEARANCE_FIELDS, "product_year", "year_stamp_holo_dc", photo="picture_url")}
        FROM source_contracts WHERE form_id IS NOT NULL
    ),
    best AS (
        SELECT contract_no, form_id, len([n FOR n IN range(1, 8) IF loans.fields[n] = forms.fields[n]]) AS agreeing
        FROM loans JOIN forms USING (brand, model)
        WHERE agreeing >= 4 QUALIFY agreeing = max(agreeing) OVER (PARTITION BY contract_no)
    )
    SELECT contract_no, if(count(DISTINCT form_id) = 1, min(form_id), NULL) AS form_id,
        max(agreeing)::INTEGER AS agreeing_fields, count(DISTINCT form_id) AS best_forms
    FROM loans LEFT JOIN best USING (contract_no) GROUP BY contract_no"""
