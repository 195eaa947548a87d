-- Names that several characters hold after the merge.
WITH players AS (
    SELECT *, count(name) OVER (PARTITION BY name) AS copies,
           coalesce(server_id = 3, false) AND copies > 1 AS renamed,
           if(renamed, name || '_3', name) AS new_name
    FROM player WHERE shard IN (1, 3)
)
SELECT new_name AS name, count(*) AS copies, count(*) FILTER (renamed) AS renamed_copies,
       bool_or(renamed) AND NOT bool_and(renamed) AS made_by_suffix
FROM players WHERE new_name IS NOT NULL GROUP BY new_name HAVING count(*) > 1
