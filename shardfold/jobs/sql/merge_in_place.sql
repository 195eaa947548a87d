-- The changes that turn server 1's characters and standings into the merged ones.
WITH players AS (
    SELECT *, count(name) OVER (PARTITION BY name) AS copies,
           coalesce(server_id = 3, false) AND copies > 1 AS renamed,
           if(renamed, name || '_3', name) AS new_name
    FROM player WHERE shard IN (1, 3)
)
SELECT 'player' AS table_name, shard, id AS row_key, if(shard = 3, 'insert', 'update') AS change_kind,
       if(shard = 1, name, NULL) AS old_name, new_name
FROM players WHERE shard = 3 OR renamed
UNION ALL
SELECT 'title_fight', shard, player_id, if(shard = 3, 'insert', 'delete'), NULL, NULL
FROM title_fight WHERE shard = if(starts_with(player_id, 'r'), 1, 3)
