-- Ten zone polygons with the highest composite index of the latest year, with their rates.
WITH ws AS (SELECT ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) AS s),
excl AS (
    SELECT kind, trim(regexp_replace(strip_accents(upper(trim(zone, (SELECT s FROM ws)))), '[^\x01-\x7F]', '', 'g'), (SELECT s FROM ws)) AS zone
    FROM zone_exclusions
),
rows AS (
    SELECT year,
           trim(regexp_replace(strip_accents(upper(trim(zone, (SELECT s FROM ws)))), '[^\x01-\x7F]', '', 'g'), (SELECT s FROM ws)) AS zone,
           upper(trim(category, (SELECT s FROM ws))) AS category,
           trim(quantity, (SELECT s FROM ws)) AS t
    FROM incident_records
),
kept AS (
    SELECT year, zone, category,
           CASE WHEN regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(t AS DOUBLE))
                THEN TRY_CAST(t AS DOUBLE) ELSE 1.0 END AS quantity
    FROM rows
    WHERE category IN (SELECT category FROM offence_catalog WHERE tracked)
      AND zone IS NOT NULL AND zone <> '' AND zone NOT IN (SELECT zone FROM excl)
),
latest AS (SELECT * FROM kept WHERE year = (SELECT max(year) FROM kept)),
cats AS (SELECT category, display_order FROM offence_catalog WHERE tracked),
data_zones AS (SELECT DISTINCT zone FROM latest),
totals AS (
    SELECT z.zone, c.category, c.display_order, coalesce(sum(l.quantity), 0.0) AS total
    FROM data_zones z CROSS JOIN cats c
    LEFT JOIN latest l ON l.zone = z.zone AND l.category = c.category
    GROUP BY z.zone, c.category, c.display_order
),
pop AS (
    SELECT trim(regexp_replace(strip_accents(upper(trim(zone, (SELECT s FROM ws)))), '[^\x01-\x7F]', '', 'g'), (SELECT s FROM ws)) AS zone,
           max(CAST(population AS DOUBLE)) AS population
    FROM zone_population
    GROUP BY 1
),
med AS (SELECT median(CAST(population AS DOUBLE)) AS m FROM zone_population WHERE population IS NOT NULL),
rates AS (
    SELECT t.zone, t.category, t.display_order, t.total,
           coalesce(p.population, (SELECT m FROM med)) AS population,
           round_even(t.total / coalesce(p.population, (SELECT m FROM med)) * 100000 * 100, 0) / 100 AS rate
    FROM totals t LEFT JOIN pop p ON p.zone = t.zone
),
feats AS (
    SELECT zone_id,
           trim(regexp_replace(strip_accents(upper(trim(
               CASE WHEN len(list_filter(map_entries(properties), lambda e: regexp_matches(lower(e.key), 'nombre|name|loca|nomgeo'))) > 0
                    THEN list_filter(map_entries(properties), lambda e: regexp_matches(lower(e.key), 'nombre|name|loca|nomgeo'))[1].value
                    ELSE map_entries(properties)[1].value END,
               (SELECT s FROM ws)))), '[^\x01-\x7F]', '', 'g'), (SELECT s FROM ws)) AS zone
    FROM zone_shapes
),
kept_feats AS (
    SELECT * FROM feats WHERE zone IS NULL OR zone NOT IN (SELECT zone FROM excl WHERE kind = 'outlier')
),
cells AS (
    SELECT f.zone_id, f.zone, c.category, c.display_order, coalesce(r.rate, 0.0) AS rate
    FROM kept_feats f CROSS JOIN cats c
    LEFT JOIN rates r ON r.zone = f.zone AND r.category = c.category
),
bounds AS (SELECT category, min(rate) AS lo, max(rate) AS hi FROM cells GROUP BY category),
scaled AS (
    SELECT c.*, CASE WHEN b.hi = b.lo THEN 0.0 ELSE (c.rate - b.lo) / (b.hi - b.lo) END AS scaled
    FROM cells c JOIN bounds b USING (category)
),
zones AS (
    SELECT zone_id, any_value(zone) AS zone,
           round_even(sum(scaled ORDER BY display_order) * 10000, 0) / 10000 AS composite_index,
           max(CASE WHEN display_order = 1 THEN rate END) AS r1,
           max(CASE WHEN display_order = 2 THEN rate END) AS r2,
           max(CASE WHEN display_order = 3 THEN rate END) AS r3,
           max(CASE WHEN display_order = 4 THEN rate END) AS r4,
           max(CASE WHEN display_order = 5 THEN rate END) AS r5
    FROM scaled
    GROUP BY zone_id
)
SELECT CAST(row_number() OVER (ORDER BY composite_index DESC, zone_id) AS INTEGER) AS rank,
       zone_id, zone, composite_index,
       round_even(r1 * 1000, 0) / 1000 AS rate_homicide,
       round_even(r2 * 1000, 0) / 1000 AS rate_street_robbery,
       round_even(r3 * 1000, 0) / 1000 AS rate_shop_robbery,
       round_even(r4 * 1000, 0) / 1000 AS rate_assault,
       round_even(r5 * 1000, 0) / 1000 AS rate_domestic_violence
FROM zones
ORDER BY composite_index DESC, zone_id
LIMIT 10
