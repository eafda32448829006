-- The keys that a table holds more than once, and their number of distinct rows.
SELECT *
FROM (
    SELECT
        'patients' AS table_name,
        patient_id,
        NULL::INTEGER AS hour_from_admission,
        count(*) - 1 AS surplus_rows,
        count(DISTINCT p) AS versions
    FROM ${patients_without_nan} AS p
    GROUP BY patient_id
    UNION ALL
    SELECT 'vitals', patient_id, hour_from_admission, count(*) - 1, count(DISTINCT v)
    FROM ${vitals_without_nan} AS v
    GROUP BY patient_id, hour_from_admission
    UNION ALL
    SELECT 'labs', patient_id, hour_from_admission, count(*) - 1, count(DISTINCT l)
    FROM ${labs_without_nan} AS l
    GROUP BY patient_id, hour_from_admission
)
WHERE surplus_rows > 0
