-- The rows that a backup of server 1 must hold.
SELECT 'minor_rows' AS table_name, count(*) AS row_count FROM minor_rows WHERE shard = 1
UNION ALL SELECT 'player', count(*) FROM player WHERE shard = 1
UNION ALL SELECT 'user_account', count(*) FROM user_account WHERE shard = 1
UNION ALL SELECT 'tong', count(*) FROM tong WHERE shard = 1
UNION ALL SELECT 'letters', count(*) FROM letters WHERE shard = 1
UNION ALL SELECT 'letters_player', count(*) FROM letters_player WHERE shard = 1
UNION ALL SELECT 'money_tree_reward', count(*) FROM money_tree_reward WHERE shard = 1
UNION ALL SELECT 'wealth', count(*) FROM wealth WHERE shard = 1
UNION ALL SELECT 'master_relation', count(*) FROM master_relation WHERE shard = 1
UNION ALL SELECT 'master_daily_target', count(*) FROM master_daily_target WHERE shard = 1
UNION ALL SELECT 'title_fight', count(*) FROM title_fight WHERE shard = 1
UNION ALL SELECT 'player_fashion', count(*) FROM player_fashion WHERE shard = 1
