-- Each measure's mean over patients, by outcome and hour.
SELECT
    measure,
    deteriorated,
    hour_from_admission,
    count(*) AS patient_count,
    avg(value) AS mean_value,
    stddev_samp(value) AS stddev_value
FROM ${hourly_values} AS hours JOIN ${patient_outcomes} AS outcomes USING (patient_id)
WHERE hour_from_admission BETWEEN 0 AND 71
GROUP BY ALL
