-- The rows with a device but no flow, each with its device's median positive flow.
WITH usual AS (
    SELECT oxygen_device, median(oxygen_flow) AS flow
    FROM vitals
    WHERE isfinite(oxygen_flow) AND oxygen_flow > 0
    GROUP BY oxygen_device
)
SELECT
    patient_id,
    hour_from_admission,
    oxygen_device AS old_device,
    if(flow IS NULL, 'none', oxygen_device) AS new_device,
    coalesce(flow, 0) AS new_flow
FROM vitals LEFT JOIN usual USING (oxygen_device)
WHERE oxygen_device IN ('nasal', 'mask', 'hfnc', 'niv') AND oxygen_flow = 0
