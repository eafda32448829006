-- One row per vitals row and rule that it breaks.
WITH v AS ${vitals_without_nan},
found AS (
    SELECT 'R20' AS rule_id, *, hour_from_admission::DOUBLE AS number_value, NULL AS text_value
    FROM v WHERE hour_from_admission < 0 OR hour_from_admission > 71
    UNION ALL SELECT 'R21', *, heart_rate, NULL
    FROM v WHERE heart_rate < 20 OR heart_rate > 250
    UNION ALL SELECT 'R22', *, respiratory_rate, NULL
    FROM v WHERE respiratory_rate < 4 OR respiratory_rate > 80
    UNION ALL SELECT 'R23', *, spo2_pct, NULL
    FROM v WHERE spo2_pct < 0 OR spo2_pct > 100
    UNION ALL SELECT 'R24', *, temperature_c, NULL
    FROM v WHERE temperature_c < 30 OR temperature_c > 45
    UNION ALL SELECT 'R25', *, systolic_bp, NULL
    FROM v WHERE systolic_bp < 40 OR systolic_bp > 250
    UNION ALL SELECT 'R26', *, diastolic_bp, NULL
    FROM v WHERE diastolic_bp < 20 OR diastolic_bp > 200
    UNION ALL SELECT 'R27', *, NULL, oxygen_device
    FROM v WHERE coalesce(oxygen_device, '') NOT IN ('none', 'nasal', 'mask', 'hfnc', 'niv')
    UNION ALL SELECT 'R28', *, oxygen_flow, NULL
    FROM v WHERE oxygen_flow IS NULL OR oxygen_flow < 0
    UNION ALL SELECT 'R29', *, oxygen_flow, NULL
    FROM v WHERE oxygen_device = 'none' AND (oxygen_flow IS NULL OR oxygen_flow != 0)
    UNION ALL SELECT 'R30', *, oxygen_flow, NULL
    FROM v WHERE coalesce(oxygen_device, '') != 'none' AND oxygen_flow <= 0
    UNION ALL SELECT 'R31', *, mobility_score, NULL
    FROM v WHERE mobility_score < 0 OR mobility_score > 4
    UNION ALL SELECT 'R32', *, nurse_alert, NULL
    FROM v WHERE nurse_alert IS NULL OR nurse_alert NOT IN (0, 1)
)
SELECT
    rule_id,
    if(rule_id = 'R30', 'soft', 'hard') AS severity,
    patient_id,
    hour_from_admission,
    number_value,
    text_value
FROM found
