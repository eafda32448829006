-- The value, change and six-hour trend of three measures for every hour in both series.
WITH hours AS ${shared_hours},
readings AS (FROM ${hourly_values} AS v SEMI JOIN hours USING (patient_id, hour_from_admission)),
trends AS (
    SELECT
        hours.patient_id,
        hours.hour_from_admission,
        measure,
        max(value) FILTER (past.hour_from_admission = hours.hour_from_admission) AS now,
        now - max(value) FILTER (past.hour_from_admission = hours.hour_from_admission::BIGINT - 1)
            AS change,
        avg(value) AS mean,
        min(value) AS low,
        max(value) AS high,
        CASE
            WHEN count(*) > 1
            THEN regr_slope(value, past.hour_from_admission - hours.hour_from_admission)
        END AS slope
    FROM hours JOIN readings AS past
        ON past.patient_id = hours.patient_id
        AND hours.hour_from_admission::BIGINT - past.hour_from_admission BETWEEN 0 AND 5
    WHERE measure IN ('heart_rate', 'systolic_bp', 'lactate')
    GROUP BY hours.patient_id, hours.hour_from_admission, measure
)
SELECT
    patient_id,
    hour_from_admission,
    h.now AS heart_rate, h.change AS heart_rate_change, h.mean AS heart_rate_mean,
    h.low AS heart_rate_min, h.high AS heart_rate_max, h.slope AS heart_rate_slope,
    s.now AS systolic_bp, s.change AS systolic_bp_change, s.mean AS systolic_bp_mean,
    s.low AS systolic_bp_min, s.high AS systolic_bp_max, s.slope AS systolic_bp_slope,
    l.now AS lactate, l.change AS lactate_change, l.mean AS lactate_mean,
    l.low AS lactate_min, l.high AS lactate_max, l.slope AS lactate_slope
FROM hours
LEFT JOIN (FROM trends WHERE measure = 'heart_rate') AS h USING (patient_id, hour_from_admission)
LEFT JOIN (FROM trends WHERE measure = 'systolic_bp') AS s USING (patient_id, hour_from_admission)
LEFT JOIN (FROM trends WHERE measure = 'lactate') AS l USING (patient_id, hour_from_admission)
