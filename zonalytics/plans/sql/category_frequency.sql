-- The twenty most frequent raw offence texts by row count (ties by text).
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, raw_category) AS INTEGER) AS rank, raw_category, n_rows
FROM (
    SELECT category AS raw_category, count(*) AS n_rows
    FROM incident_records
    WHERE category IS NOT NULL
    GROUP BY category
)
ORDER BY n_rows DESC, raw_category
LIMIT 20
