-- One row per labs row and range that it breaks.
WITH ranges (rule_id, column_name, low, high) AS (
    VALUES
        ('R36', 'hour_from_admission', 0, 71),
        ('R37', 'wbc_count', 0, 100),
        ('R38', 'lactate', 0, 50),
        ('R39', 'creatinine', 0, 50),
        ('R40', 'crp_level', 0, 1000),
        ('R41', 'hemoglobin', 0, 30),
        ('R42', 'sepsis_risk_score', 0, 1)
),
cells AS (
    SELECT patient_id, hour_from_admission, column_name, number_value
    FROM labs UNPIVOT (number_value FOR column_name IN (
        wbc_count, lactate, creatinine, crp_level, hemoglobin, sepsis_risk_score
    ))
    UNION ALL
    SELECT patient_id, hour_from_admission, 'hour_from_admission', hour_from_admission FROM labs
)
SELECT rule_id, patient_id, hour_from_admission, column_name, number_value
FROM cells JOIN ranges USING (column_name)
WHERE NOT isnan(number_value) AND (number_value < low OR number_value > high)
