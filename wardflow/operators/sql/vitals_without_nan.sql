-- Vitals with NaN as null.
SELECT * REPLACE (
    if(isnan(heart_rate), NULL, heart_rate) AS heart_rate,
    if(isnan(respiratory_rate), NULL, respiratory_rate) AS respiratory_rate,
    if(isnan(spo2_pct), NULL, spo2_pct) AS spo2_pct,
    if(isnan(temperature_c), NULL, temperature_c) AS temperature_c,
    if(isnan(systolic_bp), NULL, systolic_bp) AS systolic_bp,
    if(isnan(diastolic_bp), NULL, diastolic_bp) AS diastolic_bp,
    if(isnan(oxygen_flow), NULL, oxygen_flow) AS oxygen_flow
)
FROM vitals
