-- The least-squares line through each server's running count of relations.
WITH days AS (
    SELECT shard, created_at::DATE AS created_on, count(*) AS created FROM master_relation
    WHERE created_at IS NOT NULL GROUP BY ALL
), points AS (
    SELECT shard, created_on - min(created_on) OVER so_far AS x, sum(created) OVER so_far AS y
    FROM days WINDOW so_far AS (PARTITION BY shard ORDER BY created_on)
)
SELECT shard, count(*) AS active_days, if(count(*) > 1, regr_slope(y, x), NULL) AS rows_per_day,
       avg(y) + rows_per_day * (max(x) + 365 - avg(x)) AS forecast_rows, forecast_rows >= 20000000 AS outgrows_offset
FROM points GROUP BY shard
