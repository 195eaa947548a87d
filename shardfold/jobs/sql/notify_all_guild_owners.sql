-- One delivery for every guild whose leader is not blank.
SELECT shard, owner_id AS player_id, 1706702400000 + dense_rank() OVER (ORDER BY shard) - 1 AS letter_id,
       0 AS status, TIMESTAMP '2024-02-29 12:00:00' AS expire
FROM tong QUALIFY owner_id IS DISTINCT FROM ''
