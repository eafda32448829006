-- Each series' extent against every length of stay on record for its id.
WITH extents AS (
    SELECT
        table_name,
        patient_id,
        count(*) AS row_count,
        min(hour_from_admission) AS first_hour,
        max(hour_from_admission) AS last_hour
    FROM ${series_keys}
    WHERE patient_id IS NOT NULL
    GROUP BY table_name, patient_id
)
SELECT
    *,
    EXISTS (
        FROM patients AS p
        WHERE p.patient_id = e.patient_id AND p.los_hours IS DISTINCT FROM e.row_count
    ) AS bad_count,
    first_hour IS DISTINCT FROM 0 AS bad_start,
    EXISTS (
        FROM patients AS p
        WHERE p.patient_id = e.patient_id AND coalesce(e.last_hour != p.los_hours::BIGINT - 1, true)
    ) AS bad_end
FROM extents AS e
