-- Event rate and captured share of events by decile of admission risk.
WITH stays AS (
    SELECT
        *,
        1 + 10 * (rank() OVER (ORDER BY baseline_risk_score DESC) - 1) // count(*) OVER () AS tenth
    FROM ${patients_without_nan}
    WHERE baseline_risk_score BETWEEN 0 AND 1 AND deterioration_event IN (0, 1)
),
deciles AS (
    SELECT
        tenth::INTEGER AS decile,
        count(*) AS stays,
        sum(deterioration_event)::BIGINT AS event_stays,
        avg(baseline_risk_score) AS mean_score,
        avg(deterioration_event) AS event_rate
    FROM stays
    GROUP BY tenth
)
SELECT
    *,
    sum(event_stays) OVER (ORDER BY decile) / nullif(sum(event_stays) OVER (), 0) AS captured_share
FROM deciles
