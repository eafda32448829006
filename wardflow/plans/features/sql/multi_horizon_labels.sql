-- Labels at four horizons for every hour in both series.
SELECT
    patient_id,
    hour_from_admission,
    if(ahead BETWEEN 1 AND 1, 1, 0) AS deterioration_next_1h,
    if(ahead BETWEEN 1 AND 6, 1, 0) AS deterioration_next_6h,
    if(ahead BETWEEN 1 AND 12, 1, 0) AS deterioration_next_12h,
    if(ahead BETWEEN 1 AND 24, 1, 0) AS deterioration_next_24h,
    ahead AS hours_to_event,
    ahead IS NULL OR ahead > 0 AS at_risk
FROM (
    SELECT *, event_hour - hour_from_admission AS ahead
    FROM ${shared_hours} AS hours LEFT JOIN ${patient_outcomes} AS outcomes USING (patient_id)
)
