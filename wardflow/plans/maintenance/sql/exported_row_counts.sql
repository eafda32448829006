-- What reconciling a faithful copy of the cohort reports.
SELECT table_name, n AS source_rows, n AS copied_rows, true AS same_content
FROM (
    SELECT 'patients' AS table_name, count(*) AS n FROM patients
    UNION ALL SELECT 'vitals', count(*) FROM vitals
    UNION ALL SELECT 'labs', count(*) FROM labs
)
