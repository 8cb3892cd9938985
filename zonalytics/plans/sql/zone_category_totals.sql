-- Quantity totals and row counts of kept incident rows per year, folded zone and tracked category.
WITH excl AS (
    SELECT trim(regexp_replace(strip_accents(upper(trim(zone, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)))), '[^\x01-\x7F]', '', 'g'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS zone
    FROM zone_exclusions
),
rows AS (
    SELECT year,
           trim(regexp_replace(strip_accents(upper(trim(zone, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)))), '[^\x01-\x7F]', '', 'g'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS zone,
           upper(trim(category, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS category,
           trim(quantity, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS t
    FROM incident_records
),
kept AS (
    SELECT year, zone, category,
           CASE WHEN regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(t AS DOUBLE))
                THEN TRY_CAST(t AS DOUBLE) ELSE 1.0 END AS quantity
    FROM rows
    WHERE category IN (SELECT category FROM offence_catalog WHERE tracked)
      AND zone IS NOT NULL AND zone <> '' AND zone NOT IN (SELECT zone FROM excl)
)
SELECT CAST(year AS INTEGER) AS year, zone, category, sum(quantity) AS total, count(*) AS n_rows
FROM kept
WHERE year IS NOT NULL
GROUP BY year, zone, category
