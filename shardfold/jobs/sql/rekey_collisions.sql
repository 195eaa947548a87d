-- Gold records that renumbering gives the same id.
WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY shard ORDER BY regexp_extract('0' || id, '^[0-9]+')::BIGNUM, id
    ) AS row_position
    FROM wealth
)
SELECT shard, id AS old_id, shard || '0' || row_position AS new_id, row_position,
       count(*) OVER (PARTITION BY new_id) AS copies
FROM numbered QUALIFY copies > 1
