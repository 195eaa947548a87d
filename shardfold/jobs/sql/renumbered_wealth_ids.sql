-- The new id of each gold record of servers 1 and 3.
WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY shard ORDER BY regexp_extract('0' || id, '^[0-9]+')::BIGNUM, id
    ) AS row_position
    FROM wealth
)
SELECT shard, shard || '0' || row_position AS id, row_position, numbered.id AS old_id
FROM numbered WHERE shard IN (1, 3)
