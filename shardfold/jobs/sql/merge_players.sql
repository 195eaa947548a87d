-- The characters of servers 1 and 3, with server 3's duplicate names suffixed.
WITH players AS (
    SELECT *, count(name) OVER (PARTITION BY name) AS copies,
           coalesce(server_id = 3, false) AND copies > 1 AS renamed,
           if(renamed, name || '_3', name) AS new_name
    FROM player WHERE shard IN (1, 3)
)
SELECT shard, id, new_name AS name, server_id, username, level, created_at FROM players
