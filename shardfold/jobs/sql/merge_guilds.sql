-- The guilds of servers 1 and 3, with clashing names and leader names suffixed.
WITH clashing AS (
    SELECT * FROM tong AS own
    WHERE shard IN (1, 3)
      AND EXISTS (FROM tong WHERE shard IN (1, 3) AND shard <> own.shard AND name = own.name)
), guilds AS (
    SELECT *, (SELECT count(*) FROM clashing WHERE shard = own.shard AND owner_id = own.owner_id) AS clashes
    FROM tong AS own WHERE shard IN (1, 3)
)
SELECT shard, id,
       coalesce(name || repeat('_' || shard, clashes), nullif(repeat('_' || shard, clashes)[2:], '')) AS name,
       owner_id,
       if(shard = 3 AND owner_name IN (SELECT owner_name FROM tong WHERE shard = 1),
          owner_name || '_3', owner_name) AS owner_name,
       notice, created_at
FROM guilds
