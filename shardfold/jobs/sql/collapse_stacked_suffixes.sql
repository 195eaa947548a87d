-- Names that end in one suffix several times, and their repaired form.
WITH names AS (
    SELECT 'tong' AS table_name, shard, id::VARCHAR AS id, name AS old_name FROM tong
    UNION ALL SELECT 'player', shard, id, name FROM player
), stacked AS (
    SELECT *, regexp_extract(old_name, '_[0-9]+$') AS suffix,
           regexp_replace(old_name, '(' || suffix || ')+$', suffix) AS new_name
    FROM names WHERE suffix <> '' AND ends_with(old_name, suffix || suffix)
)
SELECT table_name, shard, id, old_name, new_name,
       EXISTS (FROM names WHERE table_name = s.table_name AND shard = s.shard AND old_name = s.new_name) AS taken
FROM stacked AS s
