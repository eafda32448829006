-- The confusion counts and their ratios at every fifth percent.
SELECT
    pct::INTEGER AS threshold_pct,
    count(*) FILTER (positive AND score >= pct / 100) AS true_alerts,
    count(*) FILTER (NOT positive AND score >= pct / 100) AS false_alerts,
    count(*) FILTER (positive AND score < pct / 100) AS missed,
    count(*) FILTER (NOT positive AND score < pct / 100) AS true_quiet,
    true_alerts / nullif(true_alerts + false_alerts, 0) AS alert_precision,
    true_alerts / nullif(true_alerts + missed, 0) AS recall,
    100 * false_alerts / nullif(count(score), 0) AS false_alerts_per_100h
FROM range(0, 101, 5) AS thresholds (pct) LEFT JOIN ${scored_rows} AS scored ON true
GROUP BY pct
