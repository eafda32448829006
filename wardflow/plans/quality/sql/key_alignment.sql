-- The keys that only one series has; here nulls equal each other.
SELECT patient_id, hour_from_admission, min(table_name) || '_only' AS side, count(*) AS row_count
FROM ${series_keys}
GROUP BY patient_id, hour_from_admission
HAVING count(DISTINCT table_name) = 1
