-- All daily tasks, each server's relation ids moved into a range of its own.
WITH steps AS (
    SELECT shard, row_number() OVER (ORDER BY shard) AS step
    FROM (SELECT DISTINCT shard FROM master_daily_target WHERE shard <> 1)
)
SELECT rid + coalesce(step, 0) * 20000000 AS rid, target_id, progress, updated_at, shard
FROM master_daily_target LEFT JOIN steps USING (shard)
