-- All gold records under server-prefixed sequential ids.
WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY shard ORDER BY regexp_extract('0' || id, '^[0-9]+')::BIGNUM, id
    ) AS row_position
    FROM wealth
)
SELECT shard, shard || '0' || row_position AS id, player_id, wealth_id, gold, time_id, create_time,
       numbered.id AS old_id
FROM numbered
