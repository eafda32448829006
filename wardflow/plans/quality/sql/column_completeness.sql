-- The null, NaN and empty cells of every column.
WITH missing AS (
    UNPIVOT (
        SELECT 'patients' AS table_name, count(*) AS row_count,
            count(*) - count(nullif(COLUMNS(*)::VARCHAR, ''))
        FROM ${patients_without_nan}
    ) ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE missing_count
    UNION ALL
    UNPIVOT (
        SELECT 'vitals' AS table_name, count(*) AS row_count,
            count(*) - count(nullif(COLUMNS(*)::VARCHAR, ''))
        FROM ${vitals_without_nan}
    ) ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE missing_count
    UNION ALL
    UNPIVOT (
        SELECT 'labs' AS table_name, count(*) AS row_count,
            count(*) - count(nullif(COLUMNS(*)::VARCHAR, ''))
        FROM ${labs_without_nan}
    ) ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE missing_count
)
SELECT
    table_name,
    column_name,
    row_count,
    missing_count,
    missing_count / nullif(row_count, 0) AS missing_share,
    missing_count = 0 AS complete
FROM missing
