-- Pearson's coefficient for every pair of numeric features, over the rows where both are finite.
WITH names (name) AS (
    SELECT unnest([
        'hour_from_admission', 'heart_rate', 'respiratory_rate', 'spo2_pct', 'temperature_c',
        'systolic_bp', 'diastolic_bp', 'oxygen_flow', 'mobility_score', 'nurse_alert', 'wbc_count',
        'lactate', 'creatinine', 'crp_level', 'hemoglobin', 'sepsis_risk_score', 'age',
        'comorbidity_index', 'deterioration_next_12h'
    ])
),
cells AS MATERIALIZED (
    SELECT row_no, name, value
    FROM (SELECT row_number() OVER () AS row_no, * FROM ${hourly_panel})
    UNPIVOT (value FOR name IN (
        hour_from_admission, heart_rate, respiratory_rate, spo2_pct, temperature_c, systolic_bp,
        diastolic_bp, oxygen_flow, mobility_score, nurse_alert, wbc_count, lactate, creatinine,
        crp_level, hemoglobin, sepsis_risk_score, age, comorbidity_index, deterioration_next_12h
    ))
    WHERE isfinite(value)
),
measured AS (
    SELECT
        a.name AS column_a,
        b.name AS column_b,
        count(*) AS pair_count,
        CASE
            WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
            THEN corr(a.value, b.value)
        END AS correlation
    FROM cells AS a JOIN cells AS b ON a.row_no = b.row_no AND a.name < b.name
    GROUP BY a.name, b.name
)
SELECT a.name AS column_a, b.name AS column_b, coalesce(pair_count, 0) AS pair_count, correlation
FROM names AS a
JOIN names AS b ON a.name < b.name
LEFT JOIN measured ON measured.column_a = a.name AND measured.column_b = b.name
