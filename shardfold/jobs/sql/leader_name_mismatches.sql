-- Guilds whose leader name differs from the leader's own after the merge.
WITH players AS (
    SELECT *, count(name) OVER (PARTITION BY name) AS copies,
           coalesce(server_id = 3, false) AND copies > 1 AS renamed,
           if(renamed, name || '_3', name) AS new_name
    FROM player WHERE shard IN (1, 3)
), guilds AS (
    SELECT shard, id, owner_id, owner_name AS old_owner_name,
           if(shard = 3 AND owner_name IN (SELECT owner_name FROM tong WHERE shard = 1),
              owner_name || '_3', owner_name) AS owner_name
    FROM tong
)
SELECT g.shard, g.id, owner_id, owner_name, new_name AS player_name,
       if(old_owner_name IS DISTINCT FROM name, 'stale', 'merge') AS cause
FROM guilds AS g JOIN players AS p ON p.shard = g.shard AND p.id = g.owner_id
WHERE owner_name IS DISTINCT FROM new_name
