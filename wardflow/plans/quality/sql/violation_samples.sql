-- The first offenders of each broken row rule, and the smallest unknown ids.
SELECT
    rule_id,
    row_number() OVER (
        PARTITION BY rule_id
        ORDER BY
            patient_id NULLS LAST,
            hour_from_admission NULLS LAST,
            number_value NULLS LAST,
            text_value NULLS LAST
    )::INTEGER AS sample_no,
    patient_id,
    hour_from_admission,
    number_value,
    text_value
FROM (
    SELECT * FROM ${patient_violations}
    UNION ALL BY NAME SELECT * FROM ${vitals_violations}
    UNION ALL BY NAME SELECT * FROM ${labs_violations}
    UNION ALL BY NAME
    SELECT if(table_name = 'vitals', 'R19', 'R35') AS rule_id, patient_id
    FROM ${patient_coverage}
    WHERE problem = 'orphan'
)
QUALIFY sample_no <= if(rule_id = 'R30', 5, 10)
