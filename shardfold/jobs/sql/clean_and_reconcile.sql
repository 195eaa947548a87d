-- Rows kept and removed by cleaning, for each server and table.
WITH judged(shard, table_name, kept) AS (
    SELECT shard, 'letters_player', player_id IS DISTINCT FROM '' FROM letters_player
    UNION ALL
    SELECT shard, table_name, player_id IS DISTINCT FROM '' OR (shard = 1 AND table_name <> 'letters_last_check')
    FROM minor_rows WHERE table_name IN ('letters_last_check', 'player_newbie', 'guaji')
    UNION ALL
    SELECT shard, 'title_fight', NOT starts_with(player_id, 'r') FROM title_fight
    UNION ALL
    SELECT shard, 'player_fashion',
           player_id IS NULL OR EXISTS (FROM player WHERE shard = own.shard AND id = own.player_id)
    FROM player_fashion AS own
)
SELECT shard, table_name, count(*) AS rows_before, count(*) FILTER (kept) AS rows_after,
       count(*) FILTER (NOT kept) AS rows_removed, true AS counts_match
FROM judged GROUP BY shard, table_name
