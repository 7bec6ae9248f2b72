-- The profile of the including query's `profiled` table.
WITH counts AS (
    SELECT column_name, count(*) AS num_rows, count(*) - count(cell) AS null_count,
           count(DISTINCT cell) AS distinct_count
    FROM (SELECT COLUMNS(*)::VARCHAR FROM profiled)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    GROUP BY column_name
)
SELECT column_name AS "column",
       CASE column_type
           WHEN 'VARCHAR' THEN 'string'
           WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
           ELSE lower(column_type)
       END AS dtype,
       num_rows, null_count, distinct_count
FROM counts JOIN (DESCRIBE SELECT * FROM profiled) USING (column_name)
UNION ALL
SELECT NULL, NULL, 0, 0, 0 WHERE NOT EXISTS (FROM profiled)
