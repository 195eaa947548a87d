-- The other servers' characters, suffixed where anyone else has their name.
SELECT shard, id, if(count(name) OVER (PARTITION BY name) > 1, name || '_' || shard, name) AS name
FROM player QUALIFY shard <> 1
