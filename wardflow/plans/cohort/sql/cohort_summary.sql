-- Descriptive statistics of the finite values of every numeric attribute and measurement.
WITH cells AS (
    SELECT column_name, if(isfinite(value), value, NULL) AS value
    FROM (FROM patients UNION ALL BY NAME FROM vitals UNION ALL BY NAME FROM labs)
    UNPIVOT (value FOR column_name IN (
        age, comorbidity_index, baseline_risk_score, los_hours, heart_rate, respiratory_rate,
        spo2_pct, temperature_c, systolic_bp, diastolic_bp, oxygen_flow, mobility_score, wbc_count,
        lactate, creatinine, crp_level, hemoglobin, sepsis_risk_score
    ))
),
names (table_name, column_name) AS (
    SELECT 'patients', unnest(['age', 'comorbidity_index', 'baseline_risk_score', 'los_hours'])
    UNION ALL
    SELECT 'vitals', unnest([
        'heart_rate', 'respiratory_rate', 'spo2_pct', 'temperature_c', 'systolic_bp',
        'diastolic_bp', 'oxygen_flow', 'mobility_score'
    ])
    UNION ALL
    SELECT 'labs', unnest([
        'wbc_count', 'lactate', 'creatinine', 'crp_level', 'hemoglobin', 'sepsis_risk_score'
    ])
)
SELECT
    table_name,
    column_name,
    count(value) AS value_count,
    avg(value) AS mean_value,
    stddev_samp(value) AS stddev_value,
    min(value) AS min_value,
    quantile_cont(value, 0.25) AS p25,
    quantile_cont(value, 0.5) AS p50,
    quantile_cont(value, 0.75) AS p75,
    max(value) AS max_value
FROM names LEFT JOIN cells USING (column_name)
GROUP BY table_name, column_name
