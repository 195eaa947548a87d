-- The names that several servers have, each with its earliest holder.
SELECT name, count(*) AS copies, count(DISTINCT shard) AS shard_count,
       first(shard ORDER BY created_at NULLS LAST, shard, id) AS first_shard,
       first(id ORDER BY created_at NULLS LAST, shard, id) AS first_id
FROM player WHERE name IS NOT NULL GROUP BY name HAVING shard_count > 1
