-- Row counts and duplicate keys of the prepared merge of servers 1 and 3.
WITH staged(table_name, row_key) AS (
    SELECT 'player', id FROM player WHERE shard IN (1, 3)
    UNION ALL SELECT 'tong', id::VARCHAR FROM tong WHERE shard IN (1, 3)
    UNION ALL SELECT 'letters', id::VARCHAR FROM letters WHERE shard IN (1, 3)
    UNION ALL SELECT 'letters', unnest(['1706702400000', '1706702400001'])
    UNION ALL SELECT 'wealth', shard || '0' || row_number() OVER (PARTITION BY shard) FROM wealth WHERE shard IN (1, 3)
    UNION ALL SELECT 'user_account', shard || ':' || username FROM user_account WHERE shard IN (1, 3)
    UNION ALL SELECT 'master_relation', (id + if(shard = 3, 20000000, 0))::VARCHAR FROM master_relation
              WHERE shard IN (1, 3)
    UNION ALL SELECT 'title_fight', player_id FROM title_fight WHERE shard IN (1, 3) AND NOT starts_with(player_id, 'r')
    UNION ALL SELECT 'player_fashion', player_id FROM player_fashion AS own WHERE shard IN (1, 3)
              AND (player_id IS NULL OR EXISTS (FROM player WHERE shard = own.shard AND id = own.player_id))
), copies AS (
    SELECT table_name, row_key, count(*) AS n FROM staged GROUP BY ALL
), checks AS (
    SELECT table_name, coalesce(sum(n), 0)::BIGINT AS staged_rows, count(row_key) FILTER (n > 1) AS duplicate_keys
    FROM (SELECT unnest([
        'player', 'tong', 'letters', 'wealth', 'user_account', 'master_relation', 'title_fight', 'player_fashion'
    ]) AS table_name)
    LEFT JOIN copies USING (table_name) GROUP BY table_name
)
SELECT *, max(duplicate_keys) OVER () = 0 AS published FROM checks
