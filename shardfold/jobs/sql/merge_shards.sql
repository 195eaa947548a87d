-- Each table's rule and row counts when server 1 absorbs server 3.
WITH all_rows(table_name, shard, player_id) AS (
    SELECT table_name, shard, player_id FROM minor_rows
    UNION ALL SELECT 'player', shard, NULL FROM player
    UNION ALL SELECT 'user_account', shard, NULL FROM user_account
    UNION ALL SELECT 'tong', shard, NULL FROM tong
    UNION ALL SELECT 'letters', shard, NULL FROM letters
    UNION ALL SELECT 'letters_player', shard, player_id FROM letters_player
    UNION ALL SELECT 'money_tree_reward', shard, NULL FROM money_tree_reward
    UNION ALL SELECT 'wealth', shard, NULL FROM wealth
    UNION ALL SELECT 'master_relation', shard, NULL FROM master_relation
    UNION ALL SELECT 'master_daily_target', shard, NULL FROM master_daily_target
    UNION ALL SELECT 'title_fight', shard, player_id FROM title_fight
    UNION ALL SELECT 'player_fashion', shard, NULL FROM player_fashion
), full_tables AS (
    SELECT unnest([
        'player', 'user_account', 'tong', 'letters', 'letters_player', 'money_tree_reward', 'wealth',
        'master_relation', 'master_daily_target', 'title_fight', 'player_fashion'
    ]) AS table_name
), clashing AS (
    SELECT * FROM tong AS own
    WHERE shard IN (1, 3)
      AND EXISTS (FROM tong WHERE shard IN (1, 3) AND shard <> own.shard AND name = own.name)
), counts AS (
    SELECT table_name, count(*) FILTER (shard = 1) AS p, count(*) FILTER (shard = 3) AS s,
           count(*) FILTER (player_id = '' AND (shard = 3 OR table_name NOT IN ('player_newbie', 'guaji'))) AS blanks,
           count(*) FILTER (starts_with(player_id, 'r')) AS robots
    FROM (FROM all_rows WHERE shard IN (1, 3)) FULL JOIN full_tables USING (table_name) GROUP BY table_name
), ruled AS (
    SELECT *, CASE
        WHEN p = 0 AND table_name NOT IN (FROM full_tables) THEN 'skip'
        WHEN table_name = 'sequence' THEN 'keep'
        WHEN table_name = 'money_tree_reward' THEN 'fold'
        WHEN table_name LIKE '%rank%' OR contains(table_name, 'tong_battle')
             OR table_name IN ('sell_item_price', 'arena', 'player_rename') THEN 'reset'
        WHEN table_name IN ('auction_item', 'auction_item_log', 'yunying_time', 'master_relation',
                            'master_daily_target', 'master_graduate_target') THEN 'shift'
        WHEN table_name IN ('player', 'tong') THEN 'rename'
        WHEN table_name = 'title_fight' THEN 'robots'
        WHEN table_name IN ('letters_last_check', 'player_newbie', 'guaji') THEN 'blanks'
        WHEN table_name IN ('letters', 'letters_player') THEN 'mail'
        ELSE 'append'
    END AS rule_name
    FROM counts
)
SELECT table_name, rule_name, p AS primary_rows, s AS secondary_rows, CASE
    WHEN rule_name IN ('skip', 'reset') THEN 0
    WHEN rule_name IN ('keep', 'fold') THEN p
    WHEN rule_name = 'robots' THEN p + s - robots
    WHEN rule_name = 'blanks' THEN p + s - blanks
    WHEN table_name = 'letters' THEN p + s + 2
    WHEN rule_name = 'mail' THEN p + s - blanks + (SELECT count(*) FROM clashing WHERE owner_id IS DISTINCT FROM '')
    ELSE p + s
END AS merged_rows
FROM ruled
