-- The checks on an unprepared merge, and the rows that the live tables have afterwards.
WITH staged(table_name, row_key) AS (
    SELECT 'wealth', id FROM wealth WHERE shard IN (1, 3)
    UNION ALL SELECT 'user_account', username FROM user_account WHERE shard IN (1, 3)
    UNION ALL SELECT 'player_fashion', player_id FROM player_fashion WHERE shard IN (1, 3)
), copies AS (
    SELECT table_name, row_key, count(*) AS n FROM staged GROUP BY ALL
), checks AS (
    SELECT table_name, coalesce(sum(n), 0)::BIGINT AS staged_rows, count(row_key) FILTER (n > 1) AS duplicate_keys
    FROM (SELECT unnest(['wealth', 'user_account', 'player_fashion']) AS table_name)
    LEFT JOIN copies USING (table_name) GROUP BY table_name
)
SELECT *, CASE
    WHEN published THEN staged_rows
    WHEN table_name = 'wealth' THEN (SELECT count(*) FROM wealth WHERE shard = 1)
    WHEN table_name = 'user_account' THEN (SELECT count(*) FROM user_account WHERE shard = 1)
    ELSE (SELECT count(*) FROM player_fashion WHERE shard = 1)
END AS live_rows
FROM (SELECT *, max(duplicate_keys) OVER () = 0 AS published FROM checks)
