-- The letters of servers 1 and 3, and one compensation letter for each.
SELECT shard, * EXCLUDE (shard) FROM letters WHERE shard IN (1, 3)
UNION ALL
SELECT shard, id, 1 AS letter_type, TIMESTAMP '2024-01-31 12:00:00' AS created_at,
       '更名补偿' AS title, '帮派重名，奉上更名凭证一份。' AS content,
       1111 AS item_type, '[{"am":1,"spId":352107}]' AS attach, 0 AS level_limit,
       TIMESTAMP '2024-01-31 12:00:00' AS start_time, TIMESTAMP '2024-02-07 12:00:00' AS end_time,
       '' AS player_ids, 0 AS sender
FROM (VALUES (1, 1706702400000), (3, 1706702400001)) AS sides(shard, id)
