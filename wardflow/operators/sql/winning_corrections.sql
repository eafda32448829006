-- The latest usable correction of each key.
SELECT *
FROM vitals_corrections
WHERE patient_id IS NOT NULL
    AND hour_from_admission IS NOT NULL
    AND change_type IN ('upsert', 'delete')
QUALIFY row_number() OVER (
    PARTITION BY patient_id, hour_from_admission ORDER BY issued_at DESC, correction_id DESC
) = 1
