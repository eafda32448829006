-- Every hour of every stay: the lower median of its valid readings, else the last earlier one,
-- else the cohort's.
WITH bounds(place, name, low, high) AS (
    VALUES
        (1, 'heart_rate', 20, 250), (2, 'respiratory_rate', 4, 80), (3, 'spo2_pct', 0, 100),
        (4, 'temperature_c', 30, 45), (5, 'systolic_bp', 40, 250), (6, 'diastolic_bp', 20, 200),
        (7, 'oxygen_device', 1, 5), (8, 'oxygen_flow', 0, 'inf'::DOUBLE),
        (9, 'mobility_score', 0, 4), (10, 'nurse_alert', 0, 1), (11, 'wbc_count', 0, 100),
        (12, 'lactate', 0, 50), (13, 'creatinine', 0, 50), (14, 'crp_level', 0, 1000),
        (15, 'hemoglobin', 0, 30), (16, 'sepsis_risk_score', 0, 1)
),
series AS (
    SELECT * REPLACE (
        list_position(['none', 'nasal', 'mask', 'hfnc', 'niv'], oxygen_device) AS oxygen_device
    )
    FROM vitals
    UNION ALL BY NAME
    FROM labs
),
readings AS (
    UNPIVOT series ON COLUMNS(* EXCLUDE (patient_id, hour_from_admission))::DOUBLE
    INTO NAME name VALUE reading
),
medians AS (
    SELECT patient_id, hour_from_admission, name, quantile_disc(reading, 0.5) AS observed
    FROM readings JOIN bounds USING (name)
    WHERE isfinite(reading) AND reading BETWEEN low AND high
    GROUP BY ALL
),
hours AS (
    SELECT patient_id, unnest(range(least(max(los_hours), 72)))::INTEGER AS hour_from_admission
    FROM patients
    WHERE patient_id IS NOT NULL AND los_hours IS NOT NULL
    GROUP BY patient_id
),
cells AS (
    SELECT
        patient_id,
        hour_from_admission,
        place,
        if(observed IS NULL, name, NULL) AS filled,
        coalesce(
            observed,
            if(name = 'nurse_alert', 0, NULL),
            last_value(observed IGNORE NULLS)
                OVER (PARTITION BY patient_id, name ORDER BY hour_from_admission),
            quantile_disc(observed, 0.5) OVER (PARTITION BY name)
        ) AS value
    FROM hours CROSS JOIN bounds LEFT JOIN medians USING (patient_id, hour_from_admission, name)
),
listed AS (
    SELECT
        patient_id,
        hour_from_admission,
        list(value ORDER BY place) AS v,
        coalesce(list(filled ORDER BY place) FILTER (filled IS NOT NULL), []) AS filled_columns
    FROM cells
    GROUP BY ALL
)
SELECT
    patient_id,
    hour_from_admission,
    v[1] AS heart_rate,
    v[2] AS respiratory_rate,
    v[3] AS spo2_pct,
    v[4] AS temperature_c,
    v[5] AS systolic_bp,
    v[6] AS diastolic_bp,
    ['none', 'nasal', 'mask', 'hfnc', 'niv'][v[7]::INTEGER] AS oxygen_device,
    if(v[7] = 1, 0, v[8]) AS oxygen_flow,
    v[9]::INTEGER AS mobility_score,
    v[10]::INTEGER AS nurse_alert,
    v[11] AS wbc_count,
    v[12] AS lactate,
    v[13] AS creatinine,
    v[14] AS crp_level,
    v[15] AS hemoglobin,
    v[16] AS sepsis_risk_score,
    filled_columns
FROM listed
