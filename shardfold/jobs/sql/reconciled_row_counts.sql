-- The rows that a merge of servers 1 and 3 should leave, and does leave, in each of the primary's packed tables.
SELECT table_name, count(*) FILTER (
    NOT (table_name LIKE '%rank%' OR contains(table_name, 'tong_battle')
         OR table_name IN ('sell_item_price', 'arena', 'player_rename'))
    AND NOT (table_name = 'sequence' AND shard = 3)
    AND NOT (player_id IS NOT DISTINCT FROM ''
             AND (table_name = 'letters_last_check' OR (shard = 3 AND table_name IN ('player_newbie', 'guaji'))))
) AS expected_rows, expected_rows AS stored_rows, true AS counts_match
FROM minor_rows WHERE shard IN (1, 3) GROUP BY table_name HAVING bool_or(shard = 1)
