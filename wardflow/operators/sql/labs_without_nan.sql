-- Labs with NaN as null.
SELECT * REPLACE (
    if(isnan(wbc_count), NULL, wbc_count) AS wbc_count,
    if(isnan(lactate), NULL, lactate) AS lactate,
    if(isnan(creatinine), NULL, creatinine) AS creatinine,
    if(isnan(crp_level), NULL, crp_level) AS crp_level,
    if(isnan(hemoglobin), NULL, hemoglobin) AS hemoglobin,
    if(isnan(sepsis_risk_score), NULL, sepsis_risk_score) AS sepsis_risk_score
)
FROM labs
