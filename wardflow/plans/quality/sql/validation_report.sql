-- The violations and the status of all 51 rules, counted from the detailed audits.
WITH coverage AS ${patient_coverage},
lengths AS ${stay_length_audit},
findings (rule_id, weight) AS (
    SELECT rule_id, 1 FROM ${patient_violations}
    UNION ALL SELECT rule_id, 1 FROM ${vitals_violations}
    UNION ALL SELECT rule_id, 1 FROM ${labs_violations}
    UNION ALL
    SELECT
        CASE table_name WHEN 'patients' THEN 'R02' WHEN 'vitals' THEN 'R18' ELSE 'R34' END,
        surplus_rows
    FROM ${duplicate_keys}
    UNION ALL SELECT 'R43', row_count FROM ${key_alignment}
    UNION ALL
    SELECT if(table_name = 'vitals', 'R19', 'R35'), 1 FROM coverage WHERE problem = 'orphan'
    UNION ALL SELECT if(table_name = 'vitals', 'R44', 'R45'), 1 FROM coverage
    UNION ALL SELECT if(table_name = 'vitals', 'R46', 'R47'), 1 FROM lengths WHERE bad_count
    UNION ALL SELECT if(table_name = 'vitals', 'R48', 'R50'), 1 FROM lengths WHERE bad_start
    UNION ALL SELECT if(table_name = 'vitals', 'R49', 'R51'), 1 FROM lengths WHERE bad_end
),
rules AS (
    SELECT
        printf('R%02d', n) AS rule_id,
        CASE
            WHEN n <= 16 THEN 'patients'
            WHEN n <= 32 OR n IN (44, 46, 48, 49) THEN 'vitals'
            WHEN n = 43 THEN 'both'
            ELSE 'labs'
        END AS table_name
    FROM range(1, 52) AS numbers (n)
),
report AS (
    SELECT
        rule_id,
        table_name,
        coalesce(sum(weight), 0)::BIGINT AS violations,
        if(violations = 0, 'pass', if(rule_id = 'R30', 'warn', 'fail')) AS status,
        if(violations = 0, 'pass', 'fail') AS strict_status
    FROM rules LEFT JOIN findings USING (rule_id)
    GROUP BY rule_id, table_name
)
SELECT
    *,
    rule_id IS NOT DISTINCT FROM min(rule_id) FILTER (status = 'fail') OVER () AS first_failure
FROM report
