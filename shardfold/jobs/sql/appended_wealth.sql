-- The gold records of servers 1 and 3 together.
SELECT * EXCLUDE (shard) FROM wealth WHERE shard IN (1, 3)
