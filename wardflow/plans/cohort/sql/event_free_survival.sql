-- The hourly hazard and the Kaplan-Meier estimate of each admission route.
WITH stays AS (
    SELECT
        admission_type,
        deterioration_event IS NOT DISTINCT FROM 1 AS is_event,
        if(is_event, deterioration_hour, los_hours::BIGINT - 1) AS end_hour
    FROM patients
    WHERE end_hour BETWEEN 0 AND 71
),
hours AS (
    SELECT
        admission_type,
        t::INTEGER AS hour_from_admission,
        count(*) AS at_risk,
        count(*) FILTER (end_hour = t AND is_event) AS event_count,
        count(*) FILTER (end_hour = t AND NOT is_event) AS censored_count,
        event_count / at_risk AS hazard
    FROM stays JOIN range(72) AS clock (t) ON t <= end_hour
    GROUP BY admission_type, t
)
SELECT
    *,
    product(1 - hazard) OVER (PARTITION BY admission_type ORDER BY hour_from_admission) AS survival
FROM hours
