-- Control totals of the gold records by server and day.
SELECT shard, create_time::DATE AS event_day, count(*) AS row_count, sum(gold)::BIGINT AS gold_sum,
       max(create_time) AS last_time
FROM wealth GROUP BY shard, event_day
