"""DuckDB SQL equivalents of the ``models`` queries. Regressions are tested against direct solutions instead."""

from pledgelake.queries.shared_sql import KEYWORD_SCORE, PRICED_CONTRACTS

CONDITION_BAND_CUTS = f"""
    WITH scores AS MATERIALIZED (SELECT {KEYWORD_SCORE} AS score FROM ({PRICED_CONTRACTS}) WHERE score IS NOT NULL),
    splits AS (
        SELECT low.score AS low_end, medium.score AS medium_end
        FROM (SELECT DISTINCT score FROM scores) low
        JOIN (SELECT DISTINCT score FROM scores) medium ON low.score < medium.score
        WHERE medium.score < (SELECT max(score) FROM scores)
    ),
    bands AS (
        SELECT low_end, medium_end,
            if(score <= low_end, 'Low', if(score <= medium_end, 'Medium', 'High')) || ' Condition' AS band,
            count(*) AS row_count, min(score) AS min_score, max(score) AS max_score, avg(score) AS mean_score,
            var_pop(score) * count(*) AS error
        FROM splits, scores GROUP BY ALL
    ),
    best AS (
        SELECT low_end, medium_end FROM bands GROUP BY low_end, medium_end
        ORDER BY round(sum(error), 6), low_end, medium_end LIMIT 1
    )
    SELECT band, row_count, min_score, max_score, mean_score,
        (mean_score + lead(mean_score) OVER (ORDER BY min_score)) / 2 AS upper_cut
    FROM bands JOIN best USING (low_end, medium_end)"""
