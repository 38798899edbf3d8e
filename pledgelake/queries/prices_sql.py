"""DuckDB SQL equivalents of the queries in ``prices``."""

from pledgelake.queries.build_sql import PRICING_MART
from pledgelake.queries.shared_sql import (
    CURRENT_LOANS,
    PRICED_FILTER,
    PRICED_CONTRACTS,
    regexp_extract_or_null,
    normalize_brand_and_model,
    to_utc,
)

DEALS = normalize_brand_and_model(PRICED_CONTRACTS)
DATED_DEALS = f"""
    SELECT *, transaction_date::DATE AS deal_day, date_trunc('month', transaction_date)::DATE AS month
    FROM ({DEALS}) WHERE transaction_date IS NOT NULL"""

SEGMENT_PRICE_CUBE = f"""
    SELECT grouping(brand, color_segment, product_year_segment, condition_segment)::INTEGER AS rolled_up,
        brand, color_segment, product_year_segment, condition_segment,
        count(*) AS row_count, sum(estimate_amount)::BIGINT AS price_total, median(estimate_amount) AS median_price
    FROM ({PRICING_MART})
    GROUP BY CUBE (brand, color_segment, product_year_segment, condition_segment) HAVING count(*) > 0"""

VALUE_BY_AGE = f"""
    WITH aged AS (
        SELECT upper(trim(brand, ' ')) AS brand, estimate_amount, condition_score,
            (year(transaction_date) - {regexp_extract_or_null("product_year", r"^\d{4}$")}::INTEGER)::INTEGER AS age
        FROM ({PRICING_MART})
    )
    SELECT *, median_price / first(median_price) OVER (PARTITION BY brand ORDER BY age) AS retained
    FROM (
        SELECT brand, age, count(*) AS row_count, median(estimate_amount) AS median_price,
            avg(condition_score) AS mean_score
        FROM aged WHERE brand <> '' AND age >= 0 GROUP BY ALL
    )"""

MART_SEGMENT_DRIFT = f"""
    WITH observed AS MATERIALIZED (
        SELECT date_trunc('month', transaction_date)::DATE AS month,
            unnest(['brand', 'color_segment', 'product_year_segment', 'condition_segment']) AS feature,
            unnest([brand, color_segment, product_year_segment, condition_segment]) AS value
        FROM ({PRICING_MART}) WHERE transaction_date IS NOT NULL
    ),
    counted AS (
        SELECT months.feature, months.month, value, count(*) FILTER (observed.month = months.month) AS now,
            count(*) FILTER (observed.month < months.month) AS before
        FROM (SELECT DISTINCT feature, month FROM observed) months
        JOIN observed ON observed.feature = months.feature AND observed.month <= months.month
        GROUP BY ALL
    )
    SELECT feature, month, month_rows, earlier_rows, sum(abs(now / month_rows - before / earlier_rows)) / 2 AS drift
    FROM (
        SELECT *, (sum(now) OVER months)::BIGINT AS month_rows, (sum(before) OVER months)::BIGINT AS earlier_rows
        FROM counted WINDOW months AS (PARTITION BY feature, month)
    )
    WHERE earlier_rows > 0 GROUP BY ALL"""

TOP_MODELS_BY_MONTH = f"""
    WITH monthly AS (
        SELECT month, brand, model, count(*) AS row_count, sum(actual_price)::BIGINT AS price_total,
            median(actual_price) AS median_price
        FROM ({DATED_DEALS}) GROUP BY ALL
    )
    SELECT month, (row_number() OVER (PARTITION BY month ORDER BY price_total DESC, brand, model))::INTEGER AS place,
        brand, model, row_count, price_total, median_price, median_price / earlier_price AS median_ratio
    FROM monthly
    LEFT JOIN (
        SELECT (month + INTERVAL 1 MONTH)::DATE AS month, brand, model, median_price AS earlier_price FROM monthly
    ) USING (month, brand, model)
    QUALIFY place <= 20"""

ESTIMATE_ACCURACY = f"""
    SELECT upper(trim(brand, ' ')) AS brand, date_trunc('month', transaction_date)::DATE AS month,
        count(*) AS row_count, avg(miss / actual_price) AS mean_error,
        median(estimate_amount / actual_price) AS median_ratio,
        count(*) FILTER (10 * miss <= actual_price) AS close_rows
    FROM (
        SELECT *, abs(estimate_amount::BIGINT - actual_price) AS miss FROM ({PRICED_CONTRACTS})
        WHERE estimate_amount > 0 AND transaction_date IS NOT NULL AND trim(brand, ' ') <> ''
    )
    GROUP BY 1, 2"""

PRICE_OUTLIERS = f"""
    SELECT *, if(actual_price > median_price, 'high', 'low') AS side
    FROM (
        SELECT form_id, brand, model, actual_price, median(actual_price) OVER peers AS median_price,
            count(*) OVER peers AS peer_rows
        FROM ({DEALS}) WINDOW peers AS (PARTITION BY brand, model)
    )
    WHERE peer_rows >= 10 AND (actual_price > 3 * median_price OR 3 * actual_price::BIGINT < median_price)"""

TRAILING_COMPARABLES = f"""
    SELECT form_id, brand, model, deal_day, actual_price, count(*) OVER earlier AS comparables,
        min(actual_price) OVER earlier AS low_price, median(actual_price) OVER earlier AS median_price,
        max(actual_price) OVER earlier AS high_price
    FROM ({DATED_DEALS})
    WINDOW earlier AS (
        PARTITION BY brand, model ORDER BY deal_day
        RANGE BETWEEN INTERVAL 90 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
    )"""

LATEST_COMPARABLES = f"""
    WITH forms AS (
        {normalize_brand_and_model("FROM source_contracts WHERE status = 1 AND form_id IS NOT NULL AND transaction_date IS NOT NULL")}
    ),
    waiting AS (SELECT DISTINCT form_id, brand, model, transaction_date FROM forms WHERE ({PRICED_FILTER}) IS NOT TRUE),
    deals AS (
        SELECT brand, model, form_id AS deal_form_id, transaction_date AS deal_date, actual_price AS deal_price
        FROM forms WHERE {PRICED_FILTER}
    )
    SELECT form_id, brand, model, transaction_date, (row_number() OVER (
        PARTITION BY form_id, brand, model, transaction_date ORDER BY deal_date DESC, deal_form_id DESC, deal_price DESC
    ))::INTEGER AS place, deal_form_id, deal_date, deal_price
    FROM waiting JOIN deals USING (brand, model) WHERE deal_date < transaction_date
    QUALIFY place <= 5"""

LOAN_COVER_RECONCILIATION = f"""
    SELECT *, if(isfinite(approved_amount), approved_amount / item_value, NULL) AS loan_to_value, CASE
        WHEN item_rows = 0 THEN 'no_items' WHEN loan_to_value IS NULL THEN 'no_amount'
        WHEN approved_amount > item_value THEN 'over' ELSE 'covered'
    END AS finding
    FROM (
        SELECT contract_no, approved_amount, count(actual_price) AS item_rows, sum(actual_price)::BIGINT AS item_value
        FROM feed_target LEFT JOIN ({PRICED_CONTRACTS}) ON trim(contract_num, ' ') = contract_no GROUP BY ALL
    )"""

LOAN_MARKET_VALUE = f"""
    SELECT contract_no, transfer_date, max(deal_day) AS price_day, arg_max(day_price, deal_day) AS market_price,
        if(isfinite(approved_amount), approved_amount / market_price, NULL) AS advance_rate
    FROM feed_target loans
    LEFT JOIN (
        SELECT brand, model, deal_day, median(actual_price) AS day_price FROM ({DATED_DEALS}) GROUP BY ALL
    ) market
        ON market.brand = upper(trim(loans.brand, ' ')) AND market.model = upper(trim(loans.model, ' '))
        AND deal_day <= transfer_date
    GROUP BY contract_no, transfer_date, approved_amount"""

CONTRACT_RUNNING_EXPOSURE = f"""
    SELECT *,
        (sum(actual_price) OVER (PARTITION BY contract_num ORDER BY transaction_date NULLS LAST))::BIGINT
            AS running_total,
        (sum(actual_price) OVER (PARTITION BY contract_num))::BIGINT AS contract_total,
        actual_price / contract_total AS share
    FROM (
        SELECT trim(contract_num, ' ') AS contract_num, form_id, transaction_date, actual_price
        FROM ({PRICED_CONTRACTS})
    )
    WHERE contract_num <> ''"""

LOAN_BOOK_BY_DAY = f"""
    WITH loans AS (
        SELECT type, received_amount AS amount, {to_utc("transaction_date")}::DATE AS opened, opened + duration AS due
        FROM ({CURRENT_LOANS}) WHERE received_amount > 0
    ),
    days(type, day) AS (SELECT type, opened FROM loans UNION SELECT type, due FROM loans)
    SELECT days.type, day,
        sum(if(opened = day, amount, 0))::DECIMAL(32, 2) AS paid_out,
        sum(if(due = day, amount, 0))::DECIMAL(32, 2) AS fell_due,
        count(*) FILTER (due > day) AS running_loans,
        sum(if(due > day, amount, 0))::DECIMAL(32, 2) AS running_amount
    FROM days JOIN loans ON days.type IS NOT DISTINCT FROM loans.type AND day BETWEEN opened AND due
    GROUP BY ALL"""
