-- The merged guilds' leader names, taken from the leader's own final name wherever the leader exists.
WITH players AS (
    SELECT shard, id, if(server_id = 3 AND count(name) OVER (PARTITION BY name) > 1, name || '_3', name) AS new_name
    FROM player WHERE shard IN (1, 3)
)
SELECT g.shard, g.id, owner_id,
       CASE WHEN p.id IS NOT NULL THEN new_name
            WHEN g.shard = 3 AND owner_name IN (SELECT owner_name FROM tong WHERE shard = 1) THEN owner_name || '_3'
            ELSE owner_name END AS owner_name
FROM tong AS g LEFT JOIN players AS p ON p.shard = g.shard AND p.id = g.owner_id
WHERE g.shard IN (1, 3)
