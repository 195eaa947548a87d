-- The original rows of servers 1 and 3, which a rollback must give back.
SELECT 'player' AS table_name, shard, id AS row_key, name FROM player WHERE shard IN (1, 3)
UNION ALL SELECT 'master_relation', shard, id::VARCHAR, NULL FROM master_relation WHERE shard IN (1, 3)
UNION ALL SELECT 'title_fight', shard, player_id, NULL FROM title_fight WHERE shard IN (1, 3)
