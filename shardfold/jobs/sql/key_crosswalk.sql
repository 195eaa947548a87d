-- Old and new counter ids when server 1 absorbs all others.
WITH ids AS (
    SELECT 'master_relation' AS table_name, shard, id FROM master_relation
    UNION
    SELECT table_name, shard, id FROM minor_rows
    WHERE table_name IN ('auction_item', 'auction_item_log', 'yunying_time') AND id IS NOT NULL
), steps AS (
    SELECT shard, row_number() OVER (ORDER BY shard) AS step FROM (SELECT DISTINCT shard FROM ids WHERE shard <> 1)
), moved AS (
    SELECT table_name, shard, id AS old_id, id + coalesce(step, 0) * 20000000 AS new_id
    FROM ids LEFT JOIN steps USING (shard)
)
SELECT *, count(*) OVER (PARTITION BY table_name, new_id) > 1 AS collides FROM moved
