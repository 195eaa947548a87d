-- One delivery for each clashing guild.
WITH clashing AS (
    SELECT * FROM tong AS own
    WHERE shard IN (1, 3)
      AND EXISTS (FROM tong WHERE shard IN (1, 3) AND shard <> own.shard AND name = own.name)
)
SELECT 1 AS step, shard, owner_id AS player_id, if(shard = 1, 1706702400000, 1706702400001) AS letter_id,
       0 AS status, TIMESTAMP '2024-02-29 12:00:00' AS expire
FROM clashing
