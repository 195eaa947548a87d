-- Server 1's pools, with server 3's latest folded into its own latest.
WITH pools AS (
    SELECT *, if(isfinite(pool), trunc(pool), 0) AS amount,
           nullif(regexp_extract(info, '(?s)^ *\[ *(.*?) *\] *$', 1), '') AS winners,
           row_number() OVER (
               PARTITION BY shard ORDER BY regexp_extract('0' || id, '^[0-9]+')::BIGNUM DESC, id DESC
           ) = 1 AS latest
    FROM money_tree_reward
)
SELECT a.id,
       if(b.amount <> 0, a.amount + b.amount, a.pool) AS pool,
       if(b.amount <> 0, '[' || concat_ws(', ', if(a.amount <> 0, a.winners, NULL), b.winners) || ']', a.info) AS info
FROM pools AS a LEFT JOIN (FROM pools WHERE shard = 3 AND latest) AS b USING (latest)
WHERE a.shard = 1
