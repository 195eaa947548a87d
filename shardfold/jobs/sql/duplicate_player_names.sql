-- Names that occur more than once over all servers.
SELECT name, count(*) AS copies, count(*) FILTER (shard = 1) AS primary_copies, count(DISTINCT shard) AS shard_count
FROM player WHERE name IS NOT NULL GROUP BY name HAVING copies > 1
