-- The guilds of servers 1 and 3 whose name the other has.
WITH clashing AS (
    SELECT * FROM tong AS own
    WHERE shard IN (1, 3)
      AND EXISTS (FROM tong WHERE shard IN (1, 3) AND shard <> own.shard AND name = own.name)
)
SELECT shard, id, name, owner_id, owner_name FROM clashing
