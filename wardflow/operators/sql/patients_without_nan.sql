-- Patients with NaN as null.
SELECT * REPLACE (if(isnan(baseline_risk_score), NULL, baseline_risk_score) AS baseline_risk_score)
FROM patients
