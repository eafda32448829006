-- Both series condensed into one row per known stay.
WITH from_vitals AS (
    SELECT
        patient_id,
        count(DISTINCT hour_from_admission) AS vitals_hours,
        count(DISTINCT hour_from_admission) FILTER (nurse_alert = 1) AS alert_hours,
        count(DISTINCT hour_from_admission)
            FILTER (oxygen_device IN ('nasal', 'mask', 'hfnc', 'niv')) AS oxygen_hours,
        median(heart_rate) FILTER (isfinite(heart_rate)) AS median_heart_rate,
        min(spo2_pct) FILTER (isfinite(spo2_pct)) AS min_spo2_pct,
        min(systolic_bp) FILTER (isfinite(systolic_bp)) AS min_systolic_bp
    FROM ${patient_outcomes} AS known
    LEFT JOIN (FROM vitals WHERE hour_from_admission IS NOT NULL) AS v USING (patient_id)
    GROUP BY patient_id
),
from_labs AS (
    SELECT
        patient_id,
        max(lactate) FILTER (isfinite(lactate)) AS max_lactate,
        max(sepsis_risk_score) FILTER (isfinite(sepsis_risk_score)) AS peak_risk,
        first(hour_from_admission ORDER BY sepsis_risk_score DESC, hour_from_admission)
            FILTER (isfinite(sepsis_risk_score)) AS peak_risk_hour,
        first(creatinine ORDER BY hour_from_admission DESC, creatinine DESC)
            FILTER (isfinite(creatinine)) AS last_creatinine
    FROM labs
    WHERE hour_from_admission IS NOT NULL
    GROUP BY patient_id
)
SELECT * FROM from_vitals LEFT JOIN from_labs USING (patient_id)
