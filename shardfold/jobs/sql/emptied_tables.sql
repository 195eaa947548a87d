-- All servers' rows in the tables that start afresh.
SELECT table_name, count(*) AS rows_before, 0::BIGINT AS rows_after FROM minor_rows
WHERE table_name LIKE '%rank%' OR contains(table_name, 'tong_battle')
   OR table_name IN ('sell_item_price', 'arena', 'player_rename')
GROUP BY table_name
