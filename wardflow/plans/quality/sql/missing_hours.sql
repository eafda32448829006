-- The runs of hours that a stay should have in a series but lacks.
WITH expected AS (
    SELECT patient_id, unnest(range(least(max(los_hours), 72))) AS hour_from_admission
    FROM patients
    WHERE patient_id IS NOT NULL AND los_hours >= 1
    GROUP BY patient_id
),
absent AS (
    SELECT
        *,
        hour_from_admission - row_number() OVER (
            PARTITION BY table_name, patient_id ORDER BY hour_from_admission
        ) AS run
    FROM (SELECT unnest(['vitals', 'labs']) AS table_name, * FROM expected) AS wanted
    ANTI JOIN ${series_keys} AS present USING (table_name, patient_id, hour_from_admission)
)
SELECT
    table_name,
    patient_id,
    min(hour_from_admission)::INTEGER AS from_hour,
    max(hour_from_admission)::INTEGER AS to_hour,
    count(*)::INTEGER AS hours_missing
FROM absent
GROUP BY table_name, patient_id, run
