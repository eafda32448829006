-- Both outcome rates for every combination of age band, gender and admission route.
SELECT
    grouping(age_band, gender, admission_type)::INTEGER AS rolled_up,
    age_band,
    gender,
    admission_type,
    count(*) AS stays,
    count(*) FILTER (deterioration_event = 1) AS event_stays,
    count(*) FILTER (deterioration_within_12h_from_admission = 1) AS early_stays,
    event_stays / stays AS event_rate,
    early_stays / stays AS early_rate
FROM (SELECT *, floor(age / 10)::BIGINT * 10 AS age_band FROM patients)
GROUP BY CUBE (age_band, gender, admission_type)
HAVING count(*) > 0
