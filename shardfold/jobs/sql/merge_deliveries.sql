-- The deliveries of servers 1 and 3 and those of the compensation letters, without blank recipients.
WITH clashing AS (
    SELECT * FROM tong AS own
    WHERE shard IN (1, 3)
      AND EXISTS (FROM tong WHERE shard IN (1, 3) AND shard <> own.shard AND name = own.name)
)
SELECT * FROM (
    SELECT shard, player_id, letter_id, status, expire FROM letters_player WHERE shard IN (1, 3)
    UNION ALL
    SELECT shard, owner_id, if(shard = 1, 1706702400000, 1706702400001), 0, TIMESTAMP '2024-02-29 12:00:00'
    FROM clashing
) WHERE player_id IS DISTINCT FROM ''
