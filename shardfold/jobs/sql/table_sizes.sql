-- Each server's rows in each table.
SELECT shard, table_name, count(*) AS row_count FROM (
    SELECT shard, table_name FROM minor_rows
    UNION ALL SELECT shard, 'player' FROM player
    UNION ALL SELECT shard, 'user_account' FROM user_account
    UNION ALL SELECT shard, 'tong' FROM tong
    UNION ALL SELECT shard, 'letters' FROM letters
    UNION ALL SELECT shard, 'letters_player' FROM letters_player
    UNION ALL SELECT shard, 'money_tree_reward' FROM money_tree_reward
    UNION ALL SELECT shard, 'wealth' FROM wealth
    UNION ALL SELECT shard, 'master_relation' FROM master_relation
    UNION ALL SELECT shard, 'master_daily_target' FROM master_daily_target
    UNION ALL SELECT shard, 'title_fight' FROM title_fight
    UNION ALL SELECT shard, 'player_fashion' FROM player_fashion
) GROUP BY shard, table_name
