-- The violations of the rules that concern vitals alone.
SELECT rule_id, violations, status, (SELECT count(*) FROM vitals) AS rows_seen
FROM ${validation_report}
WHERE rule_id = 'R18' OR rule_id BETWEEN 'R20' AND 'R32'
