-- The surviving rows of all servers under the trade and arena policy.
WITH ruled AS (
    SELECT *, CASE
        WHEN table_name = 'arena_log' THEN 'reset'
        WHEN starts_with(table_name, 'arena') OR contains(table_name, 'rank') THEN 'keep'
        WHEN starts_with(table_name, 'auction') THEN 'shift'
        WHEN table_name IN ('guaji', 'money_tree') THEN 'blanks'
    END AS rule_name
    FROM minor_rows
)
SELECT table_name, shard, id + if(rule_name = 'shift' AND shard <> 1, shard::BIGINT * 100000000, 0) AS id,
       rid, player_id, payload, updated_at
FROM ruled
WHERE rule_name = 'shift'
   OR (rule_name = 'keep' AND shard = 1)
   OR (rule_name = 'blanks' AND player_id IS DISTINCT FROM '')
