-- Keys that occur more than once over all servers.
WITH keys(table_name, key_value, shard) AS (
    SELECT 'player', id, shard FROM player
    UNION ALL SELECT 'tong', id::VARCHAR, shard FROM tong
    UNION ALL SELECT 'letters', id::VARCHAR, shard FROM letters
    UNION ALL SELECT 'money_tree_reward', id, shard FROM money_tree_reward
    UNION ALL SELECT 'wealth', id, shard FROM wealth
    UNION ALL SELECT 'master_relation', id::VARCHAR, shard FROM master_relation
    UNION ALL SELECT 'title_fight', player_id, shard FROM title_fight
    UNION ALL SELECT 'player_fashion', player_id, shard FROM player_fashion
    UNION ALL SELECT 'user_account', username, shard FROM user_account
)
SELECT table_name, key_value, count(*) FILTER (shard = 1) AS primary_rows, count(*) FILTER (shard <> 1) AS other_rows
FROM keys WHERE key_value IS NOT NULL GROUP BY ALL HAVING count(*) > 1
