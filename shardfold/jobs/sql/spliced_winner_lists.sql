-- The winners of both servers for each pool id that they share.
WITH pools AS (
    SELECT *, nullif(regexp_extract(info, '(?s)^ *\[ *(.*?) *\] *$', 1), '') AS winners FROM money_tree_reward
)
SELECT b.shard, id, '[' || concat_ws(', ', a.winners, b.winners) || ']' AS info
FROM pools AS a JOIN pools AS b USING (id) WHERE a.shard = 1 AND b.shard = 3
