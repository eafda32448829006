-- The keys whose rows differ between the delivered and the corrected vitals.
WITH corrected AS ${corrected_vitals},
old_rows AS ${vitals_without_nan},
new_rows AS (
    WITH vitals AS (SELECT * EXCLUDE (correction_id) FROM corrected)
    SELECT * FROM ${vitals_without_nan}
),
changed AS (
    SELECT patient_id, hour_from_admission FROM (FROM old_rows EXCEPT ALL FROM new_rows)
    UNION
    SELECT patient_id, hour_from_admission FROM (FROM new_rows EXCEPT ALL FROM old_rows)
),
sizes AS (
    SELECT
        patient_id,
        hour_from_admission,
        count(*) FILTER (NOT is_new) AS rows_before,
        count(*) FILTER (is_new) AS rows_after
    FROM (SELECT *, false AS is_new FROM old_rows UNION ALL SELECT *, true FROM new_rows)
    GROUP BY ALL
),
differing AS (
    SELECT
        patient_id,
        hour_from_admission,
        list_where(
            [
                'heart_rate', 'respiratory_rate', 'spo2_pct', 'temperature_c', 'systolic_bp',
                'diastolic_bp', 'oxygen_device', 'oxygen_flow', 'mobility_score', 'nurse_alert'
            ],
            [
                bool_or(o.heart_rate IS DISTINCT FROM n.heart_rate),
                bool_or(o.respiratory_rate IS DISTINCT FROM n.respiratory_rate),
                bool_or(o.spo2_pct IS DISTINCT FROM n.spo2_pct),
                bool_or(o.temperature_c IS DISTINCT FROM n.temperature_c),
                bool_or(o.systolic_bp IS DISTINCT FROM n.systolic_bp),
                bool_or(o.diastolic_bp IS DISTINCT FROM n.diastolic_bp),
                bool_or(o.oxygen_device IS DISTINCT FROM n.oxygen_device),
                bool_or(o.oxygen_flow IS DISTINCT FROM n.oxygen_flow),
                bool_or(o.mobility_score IS DISTINCT FROM n.mobility_score),
                bool_or(o.nurse_alert IS DISTINCT FROM n.nurse_alert)
            ]
        ) AS names
    FROM old_rows AS o JOIN new_rows AS n USING (patient_id, hour_from_admission)
    GROUP BY ALL
)
SELECT
    patient_id,
    hour_from_admission,
    if(rows_before = 0, 'added', if(rows_after = 0, 'removed', 'modified')) AS change_kind,
    rows_before,
    rows_after,
    coalesce(names, []) AS changed_columns
FROM changed
JOIN sizes USING (patient_id, hour_from_admission)
LEFT JOIN differing USING (patient_id, hour_from_admission)
