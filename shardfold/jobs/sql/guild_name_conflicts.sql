-- The guilds whose name another server has.
SELECT * FROM (
    SELECT shard, id, name, owner_id,
           count(name) OVER (PARTITION BY name) - count(name) OVER (PARTITION BY name, shard) AS rival_guilds
    FROM tong
) WHERE rival_guilds > 0
