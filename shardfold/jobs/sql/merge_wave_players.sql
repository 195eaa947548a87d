-- Names after each server in an odd position has absorbed the next.
WITH numbered AS (
    SELECT shard, (row_number() OVER (ORDER BY shard) - 1) // 2 AS pair FROM (SELECT DISTINCT shard FROM player)
), pairs AS (
    SELECT shard, min(shard) OVER (PARTITION BY pair) AS target_shard,
           nullif(max(shard) OVER (PARTITION BY pair), target_shard) AS absorbed
    FROM numbered
)
SELECT shard, id, target_shard,
       if(server_id = absorbed AND count(name) OVER (PARTITION BY target_shard, name) > 1,
          name || '_' || absorbed, name) AS name
FROM player JOIN pairs USING (shard)
