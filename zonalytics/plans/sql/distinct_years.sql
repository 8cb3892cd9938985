-- Sorted distinct non-null years of the raw incident rows.
SELECT DISTINCT year FROM incident_records WHERE year IS NOT NULL ORDER BY year
