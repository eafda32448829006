-- The validation report in one row per mode.
SELECT
    strict_mode,
    NOT bool_or(outcome = 'fail') AS passed,
    min(rule_id) FILTER (outcome = 'fail') AS first_failure,
    count(*) FILTER (outcome = 'fail') AS failed_rules,
    count(*) FILTER (outcome = 'warn') AS warnings
FROM (
    SELECT rule_id, unnest([false, true]) AS strict_mode, unnest([status, strict_status]) AS outcome
    FROM ${validation_report}
)
GROUP BY strict_mode
