-- The characters, letters and guilds that lose their id to an earlier server, with their new ids.
WITH holders(table_name, shard, old_id, as_number) AS (
    SELECT 'player', shard, id, NULL FROM player
    UNION ALL SELECT 'letters', shard, id::VARCHAR, id FROM letters
    UNION ALL SELECT 'tong', shard, id::VARCHAR, id FROM tong
), mentions(table_name, id) AS (
    SELECT table_name, old_id FROM holders
    UNION ALL SELECT 'letters', letter_id::VARCHAR FROM letters_player
    UNION ALL SELECT 'player', unnest(string_split(player_ids, ',')) FROM letters
    UNION ALL SELECT 'player', unnest([master_id, pupil_id]) FROM master_relation
    UNION ALL SELECT 'player', owner_id FROM tong
    UNION ALL SELECT 'player', player_id FROM letters_player
    UNION ALL SELECT 'player', player_id FROM wealth
    UNION ALL SELECT 'player', player_id FROM player_fashion
    UNION ALL SELECT 'player', player_id FROM title_fight
    UNION ALL SELECT 'player', player_id FROM minor_rows
), tops AS (
    SELECT table_name, coalesce(max(try_cast(id AS BIGINT)), 0) AS top FROM mentions GROUP BY table_name
), losers AS (
    FROM holders QUALIFY row_number() OVER (PARTITION BY table_name, old_id ORDER BY shard <> 1, shard) > 1
)
SELECT table_name, shard, old_id,
       (top + row_number() OVER (PARTITION BY table_name ORDER BY shard, as_number, old_id))::VARCHAR AS new_id
FROM losers JOIN tops USING (table_name)
