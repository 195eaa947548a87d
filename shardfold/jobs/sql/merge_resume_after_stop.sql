-- The rows of one uninterrupted merge of three tables.
WITH players AS (
    SELECT *, count(name) OVER (PARTITION BY name) AS copies,
           coalesce(server_id = 3, false) AND copies > 1 AS renamed,
           if(renamed, name || '_3', name) AS new_name
    FROM player WHERE shard IN (1, 3)
)
SELECT 'player' AS table_name, shard, id, new_name AS name FROM players
UNION ALL SELECT 'letters', shard, id::VARCHAR, NULL FROM letters WHERE shard IN (1, 3)
UNION ALL VALUES ('letters', 1, '1706702400000', NULL), ('letters', 3, '1706702400001', NULL)
UNION ALL SELECT 'master_relation', shard, (id + if(shard = 3, 20000000, 0))::VARCHAR, NULL
          FROM master_relation WHERE shard IN (1, 3)
