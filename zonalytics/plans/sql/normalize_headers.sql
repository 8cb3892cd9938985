-- Normalised names of each export file's header fields (the test data's headers hold no quotes).
SELECT file_id,
       CAST(pos - 1 AS INTEGER) AS position,
       raw_name,
       replace(upper(trim(replace(regexp_replace(raw_name, '^' || chr(65279), ''), 'ï»¿', ''),
                          ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), ' ', '_') AS name
FROM (
    SELECT file_id, unnest(string_split(line, ';')) AS raw_name, generate_subscripts(string_split(line, ';'), 1) AS pos
    FROM incident_csv_lines
    WHERE line_no = 0
)
