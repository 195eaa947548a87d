-- Row counts and duplicate keys of the merged mentor tables.
WITH staged(table_name, row_key) AS (
    SELECT 'master_relation', id + if(shard = 3, 20000000, 0) FROM master_relation WHERE shard IN (1, 3)
    UNION ALL SELECT 'master_daily_target', NULL FROM master_daily_target WHERE shard IN (1, 3)
), copies AS (
    SELECT table_name, row_key, count(*) AS n FROM staged GROUP BY ALL
), checks AS (
    SELECT table_name, coalesce(sum(n), 0)::BIGINT AS staged_rows, count(row_key) FILTER (n > 1) AS duplicate_keys
    FROM (SELECT unnest(['master_relation', 'master_daily_target']) AS table_name)
    LEFT JOIN copies USING (table_name) GROUP BY table_name
)
SELECT *, max(duplicate_keys) OVER () = 0 AS published FROM checks
