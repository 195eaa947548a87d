-- The newest save of each task of servers 1 and 3.
WITH saves AS (
    SELECT rid + if(shard = 3, 20000000, 0) AS rid, target_id, progress, updated_at FROM master_daily_target
    WHERE shard IN (1, 3) AND rid IS NOT NULL AND target_id IS NOT NULL
)
SELECT * FROM saves
QUALIFY row_number() OVER (
    PARTITION BY rid, target_id ORDER BY updated_at DESC NULLS LAST, progress DESC NULLS LAST
) = 1
