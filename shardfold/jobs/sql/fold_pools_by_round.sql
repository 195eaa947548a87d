-- Server 1's pools, each with server 3's pool of the same id folded in.
WITH pools AS (
    SELECT *, if(isfinite(pool), trunc(pool), 0) AS amount,
           nullif(regexp_extract(info, '(?s)^ *\[ *(.*?) *\] *$', 1), '') AS winners
    FROM money_tree_reward
)
SELECT a.id,
       if(b.amount <> 0, a.amount + b.amount, a.pool) AS pool,
       if(b.amount <> 0, '[' || concat_ws(', ', if(a.amount <> 0, a.winners, NULL), b.winners) || ']', a.info) AS info
FROM pools AS a LEFT JOIN (FROM pools WHERE shard = 3) AS b USING (id)
WHERE a.shard = 1
