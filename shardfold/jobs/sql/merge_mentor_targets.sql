-- The tasks of servers 1 and 3, shifted, each with its original mentor.
WITH tasks AS (
    SELECT 'master_daily_target' AS table_name, shard, rid, target_id, progress, updated_at FROM master_daily_target
    UNION ALL
    SELECT table_name, shard, rid, NULL, NULL, updated_at FROM minor_rows WHERE table_name = 'master_graduate_target'
)
SELECT table_name, t.shard, rid + if(t.shard = 3, 20000000, 0) AS rid, target_id, progress, updated_at, master_id
FROM tasks AS t LEFT JOIN master_relation AS r ON r.shard = t.shard AND r.id = t.rid
WHERE t.shard IN (1, 3)
