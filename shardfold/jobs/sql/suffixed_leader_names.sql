-- The guilds of servers 1 and 3, with clashing leader names suffixed.
SELECT shard, id, name, owner_id,
       if(shard = 3 AND owner_name IN (SELECT owner_name FROM tong WHERE shard = 1),
          owner_name || '_3', owner_name) AS owner_name
FROM tong WHERE shard IN (1, 3)
