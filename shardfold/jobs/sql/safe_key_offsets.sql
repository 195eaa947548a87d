-- The least offsets that keep the servers' id ranges apart.
WITH RECURSIVE ids AS (
    SELECT 'master_relation' AS table_name, shard, id FROM master_relation
    UNION ALL
    SELECT table_name, shard, id FROM minor_rows
    WHERE table_name IN ('auction_item', 'auction_item_log', 'yunying_time') AND id IS NOT NULL
), ranges AS (
    SELECT table_name, shard, min(id) AS min_id, max(id) AS max_id,
           row_number() OVER (PARTITION BY table_name ORDER BY shard <> 1, shard) AS turn
    FROM ids GROUP BY table_name, shard
), placed AS (
    SELECT *, 0::HUGEINT AS id_offset FROM ranges WHERE turn = 1
    UNION ALL
    SELECT r.*, if(r.min_id > p.max_id + p.id_offset, 0,
                   ((p.max_id + p.id_offset - r.min_id) // 20000000 + 1) * 20000000)
    FROM placed AS p JOIN ranges AS r ON r.table_name = p.table_name AND r.turn = p.turn + 1
)
SELECT table_name, shard, min_id, max_id, id_offset::BIGINT AS id_offset FROM placed
