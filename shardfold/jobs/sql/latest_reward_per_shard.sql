-- Each server's pool with the numerically greatest id.
SELECT shard, id, pool, info FROM money_tree_reward
QUALIFY row_number() OVER (PARTITION BY shard ORDER BY regexp_extract('0' || id, '^[0-9]+')::BIGNUM DESC, id DESC) = 1
