-- The features as one struct beside the target.
SELECT
    struct_pack(
        hour_from_admission, heart_rate, respiratory_rate, spo2_pct, temperature_c, systolic_bp,
        diastolic_bp, oxygen_device, oxygen_flow, mobility_score, nurse_alert, wbc_count, lactate,
        creatinine, crp_level, hemoglobin, sepsis_risk_score, age, gender, comorbidity_index,
        admission_type
    ) AS features,
    deterioration_next_12h
FROM ${hourly_panel}
