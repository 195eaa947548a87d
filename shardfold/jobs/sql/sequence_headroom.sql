-- How far server 1's counters are from the merged ids.
WITH ids AS (
    SELECT 'master_relation' AS table_name, shard, id FROM master_relation
    UNION
    SELECT table_name, shard, id FROM minor_rows
    WHERE table_name IN ('auction_item', 'auction_item_log', 'yunying_time') AND id IS NOT NULL
), merged AS (
    SELECT table_name, id + if(shard = 3, 20000000, 0) AS id FROM ids WHERE shard IN (1, 3)
), counters AS (
    SELECT payload AS table_name, max(id) AS next_id FROM minor_rows
    WHERE minor_rows.table_name = 'sequence' AND shard = 1 AND id IS NOT NULL
      AND payload IN ('master_relation', 'auction_item', 'auction_item_log', 'yunying_time')
    GROUP BY payload
)
SELECT table_name, next_id, min(id) FILTER (id >= next_id) AS first_taken_id, first_taken_id - next_id AS free_ids,
       greatest(next_id, max(id) + 1) AS safe_next_id
FROM counters LEFT JOIN merged USING (table_name) GROUP BY table_name, next_id
