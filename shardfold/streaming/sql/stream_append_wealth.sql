-- The gold records of servers 1 and 3, with what became of each.
SELECT shard, * EXCLUDE (shard), CASE
    WHEN shard = 1 THEN 'primary'
    WHEN id IN (SELECT id FROM wealth WHERE shard = 1) THEN 'conflict'
    ELSE 'appended'
END AS outcome
FROM wealth WHERE shard IN (1, 3)
