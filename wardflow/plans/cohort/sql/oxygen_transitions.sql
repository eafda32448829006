-- Changes of oxygen device between neighbouring hours.
WITH hours AS (
    SELECT
        patient_id,
        hour_from_admission::BIGINT AS t,
        arg_max(
            oxygen_device, list_position(['none', 'nasal', 'mask', 'hfnc', 'niv'], oxygen_device)
        ) AS device
    FROM vitals
    WHERE oxygen_device IN ('none', 'nasal', 'mask', 'hfnc', 'niv')
    GROUP BY ALL
)
SELECT
    earlier.device AS from_device,
    later.device AS to_device,
    count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY earlier.device) AS from_share,
    count(*) FILTER (event_hour - later.t BETWEEN 1 AND 12) AS before_event
FROM hours AS earlier
JOIN hours AS later ON later.patient_id = earlier.patient_id AND later.t = earlier.t + 1
LEFT JOIN ${patient_outcomes} AS outcomes ON outcomes.patient_id = later.patient_id
GROUP BY earlier.device, later.device
