-- Each distinct raw offence text with its normalised category, tracked flag and row count.
WITH c AS (
    SELECT category AS raw_category,
           upper(trim(category, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS category,
           count(*) AS n_rows
    FROM incident_records
    GROUP BY 1
)
SELECT c.raw_category, c.category, (t.category IS NOT NULL) AS tracked, c.n_rows
FROM c LEFT JOIN (SELECT category FROM offence_catalog WHERE tracked) t ON t.category = c.category
