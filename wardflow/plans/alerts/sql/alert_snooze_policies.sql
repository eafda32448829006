-- What fires under nine policies, found by stepping from each alert to the next.
WITH RECURSIVE policies AS (
    SELECT *, unnest([0, 4, 8]) AS snooze_hours FROM (SELECT unnest([30, 50, 70]) AS threshold_pct)
),
candidates AS MATERIALIZED (
    SELECT DISTINCT policies.*, patient_id, hour_from_admission::BIGINT AS t, positive
    FROM policies JOIN ${scored_rows} AS scored ON score >= threshold_pct / 100
),
fired AS (
    SELECT threshold_pct, snooze_hours, patient_id, min(t) AS t
    FROM candidates
    GROUP BY ALL
    UNION ALL
    SELECT threshold_pct, snooze_hours, patient_id, min(candidates.t)
    FROM fired JOIN candidates USING (threshold_pct, snooze_hours, patient_id)
    WHERE candidates.t > fired.t + snooze_hours
    GROUP BY ALL
)
SELECT
    threshold_pct,
    snooze_hours,
    count(t) AS alerts,
    count(*) FILTER (positive) AS true_alerts,
    count(DISTINCT patient_id) FILTER (positive) AS events_caught,
    events_caught / (SELECT nullif(count(event_hour), 0) FROM ${patient_outcomes}) AS event_recall
FROM policies
LEFT JOIN (FROM fired NATURAL JOIN candidates) AS found USING (threshold_pct, snooze_hours)
GROUP BY threshold_pct, snooze_hours
