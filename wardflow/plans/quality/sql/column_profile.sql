-- Each measurement's extremes, and its values outside the typical range.
WITH typical (table_name, column_name, low, high) AS (
    VALUES
        ('patients', 'baseline_risk_score', 0.03, 0.98),
        ('vitals', 'heart_rate', 40, 180),
        ('vitals', 'respiratory_rate', 8, 45),
        ('vitals', 'spo2_pct', 70, 100),
        ('vitals', 'temperature_c', 35.2, 40.5),
        ('vitals', 'systolic_bp', 70, 185),
        ('vitals', 'diastolic_bp', 40, 110),
        ('vitals', 'oxygen_flow', 0, 60),
        ('labs', 'wbc_count', 2, 30),
        ('labs', 'lactate', 0.5, 8),
        ('labs', 'creatinine', 0.4, 4.5),
        ('labs', 'crp_level', 0, 250),
        ('labs', 'hemoglobin', 7, 17),
        ('labs', 'sepsis_risk_score', 0.02, 1)
),
cells AS (
    SELECT column_name, if(isnan(value), NULL, value) AS value
    FROM (FROM patients UNION ALL BY NAME FROM vitals UNION ALL BY NAME FROM labs)
    UNPIVOT (value FOR column_name IN (
        baseline_risk_score, heart_rate, respiratory_rate, spo2_pct, temperature_c, systolic_bp,
        diastolic_bp, oxygen_flow, wbc_count, lactate, creatinine, crp_level, hemoglobin,
        sepsis_risk_score
    ))
)
SELECT
    table_name,
    column_name,
    count(value) AS value_count,
    min(value) AS min_value,
    max(value) AS max_value,
    count(*) FILTER (value < low) AS below_count,
    count(*) FILTER (value > high) AS above_count
FROM typical LEFT JOIN cells USING (column_name)
GROUP BY table_name, column_name
