-- Each distinct raw zone spelling (null included) with its folded key and row count.
SELECT zone AS raw_zone,
       trim(regexp_replace(strip_accents(upper(trim(zone, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)))), '[^\x01-\x7F]', '', 'g'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS zone,
       count(*) AS n_rows
FROM incident_records
GROUP BY 1
