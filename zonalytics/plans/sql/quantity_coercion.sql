-- Each distinct raw quantity text, the count it stands for and whether it parsed.
WITH q AS (
    SELECT quantity AS raw_quantity,
           trim(quantity, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS t,
           count(*) AS n_rows
    FROM incident_records
    GROUP BY quantity
)
SELECT raw_quantity,
       CASE WHEN ok THEN TRY_CAST(t AS DOUBLE) ELSE 1.0 END AS quantity,
       coalesce(ok, false) AS parsed,
       n_rows
FROM (
    SELECT *, regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(TRY_CAST(t AS DOUBLE)) AS ok
    FROM q
)
