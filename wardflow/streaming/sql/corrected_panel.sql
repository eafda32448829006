-- The hourly panel built afresh from the corrected vitals.
WITH corrected AS ${corrected_vitals}
SELECT *
FROM (
    WITH vitals AS (SELECT * EXCLUDE (correction_id) FROM corrected)
    SELECT * FROM ${hourly_panel}
)
