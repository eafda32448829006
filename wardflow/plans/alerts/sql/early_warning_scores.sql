-- Warning points per patient-hour, from the worst valid reading of each sign.
WITH signs AS (
    SELECT
        patient_id,
        hour_from_admission,
        unnest(range(6)) AS sign,
        unnest([
            CASE
                WHEN respiratory_rate NOT BETWEEN 4 AND 80 THEN NULL
                WHEN respiratory_rate <= 8 OR respiratory_rate > 24 THEN 3
                WHEN respiratory_rate > 20 THEN 2
                ELSE (respiratory_rate <= 11)::INTEGER
            END,
            CASE
                WHEN spo2_pct NOT BETWEEN 0 AND 100 THEN NULL
                WHEN spo2_pct <= 91 THEN 3
                WHEN spo2_pct <= 93 THEN 2
                ELSE (spo2_pct <= 95)::INTEGER
            END,
            CASE
                WHEN systolic_bp NOT BETWEEN 40 AND 250 THEN NULL
                WHEN systolic_bp <= 90 OR systolic_bp > 219 THEN 3
                WHEN systolic_bp <= 100 THEN 2
                ELSE (systolic_bp <= 110)::INTEGER
            END,
            CASE
                WHEN heart_rate NOT BETWEEN 20 AND 250 THEN NULL
                WHEN heart_rate <= 40 OR heart_rate > 130 THEN 3
                WHEN heart_rate > 110 THEN 2
                ELSE (heart_rate <= 50 OR heart_rate > 90)::INTEGER
            END,
            CASE
                WHEN temperature_c NOT BETWEEN 30 AND 45 THEN NULL
                WHEN temperature_c <= 35 THEN 3
                WHEN temperature_c > 39 THEN 2
                ELSE (temperature_c <= 36 OR temperature_c > 38)::INTEGER
            END,
            CASE
                WHEN oxygen_device IN ('nasal', 'mask', 'hfnc', 'niv') THEN 2
                WHEN oxygen_device = 'none' THEN 0
            END
        ]) AS sign_points
    FROM ${vitals_without_nan}
    WHERE patient_id IS NOT NULL AND hour_from_admission IS NOT NULL
),
checks AS (
    SELECT patient_id, hour_from_admission AS checked, if(consciousness = 'A', 0, 3) AS check_points
    FROM consciousness_checks
    WHERE consciousness IN ('A', 'C', 'V', 'P', 'U') AND hour_from_admission BETWEEN 0 AND 71
),
worst AS (
    SELECT patient_id, hour_from_admission, sign, max(sign_points) AS most FROM signs GROUP BY ALL
    UNION ALL
    SELECT
        patient_id,
        hour_from_admission,
        6,
        first(check_points ORDER BY checked DESC, check_points DESC)
    FROM (SELECT DISTINCT patient_id, hour_from_admission FROM signs) JOIN checks USING (patient_id)
    WHERE hour_from_admission BETWEEN checked AND checked + 11
    GROUP BY patient_id, hour_from_admission
)
SELECT
    patient_id,
    hour_from_admission,
    coalesce(sum(most), 0)::INTEGER AS points,
    count(most)::INTEGER AS signs_scored,
    CASE
        WHEN points >= 7 THEN 'high'
        WHEN points >= 5 THEN 'medium'
        WHEN max(most) = 3 THEN 'low_medium'
        WHEN signs_scored > 0 THEN 'low'
    END AS risk_band,
    if(event_hour - hour_from_admission BETWEEN 1 AND 12, 1, 0) AS deterioration_next_12h
FROM worst LEFT JOIN ${patient_outcomes} AS outcomes USING (patient_id)
GROUP BY patient_id, hour_from_admission, event_hour
