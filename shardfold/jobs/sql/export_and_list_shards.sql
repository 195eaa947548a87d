-- Every server's tables and their sizes.
WITH all_rows(shard, table_name) AS (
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
), counts AS (
    SELECT shard, table_name, count(*) AS row_count FROM all_rows GROUP BY ALL
), full_tables AS (
    SELECT shard, unnest([
        'player', 'user_account', 'tong', 'letters', 'letters_player', 'money_tree_reward', 'wealth',
        'master_relation', 'master_daily_target', 'title_fight', 'player_fashion'
    ]) AS table_name
    FROM (SELECT DISTINCT shard FROM counts)
)
SELECT shard, table_name, coalesce(row_count, 0) AS row_count,
       bool_or(shard = 1) OVER (PARTITION BY table_name) AS in_primary
FROM counts FULL JOIN full_tables USING (shard, table_name)
