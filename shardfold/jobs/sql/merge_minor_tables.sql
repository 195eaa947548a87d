-- The surviving rows of the packed tables when server 1 absorbs server 3.
SELECT table_name, shard,
       id + if(shard = 3 AND table_name IN ('auction_item', 'auction_item_log', 'yunying_time'), 20000000, 0) AS id,
       rid + if(shard = 3 AND table_name = 'master_graduate_target', 20000000, 0) AS rid,
       player_id, payload, updated_at
FROM minor_rows
WHERE shard IN (1, 3)
  AND table_name IN (SELECT table_name FROM minor_rows WHERE shard = 1)
  AND NOT (table_name LIKE '%rank%' OR contains(table_name, 'tong_battle')
           OR table_name IN ('sell_item_price', 'arena', 'player_rename'))
  AND NOT (table_name = 'sequence' AND shard = 3)
  AND NOT (player_id IS NOT DISTINCT FROM ''
           AND (table_name = 'letters_last_check' OR (shard = 3 AND table_name IN ('player_newbie', 'guaji'))))
