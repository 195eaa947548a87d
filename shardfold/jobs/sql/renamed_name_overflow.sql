-- New names of more than 20 characters.
WITH players AS (
    SELECT *, count(name) OVER (PARTITION BY name) AS copies,
           coalesce(server_id = 3, false) AND copies > 1 AS renamed,
           if(renamed, name || '_3', name) AS new_name
    FROM player WHERE shard IN (1, 3)
)
SELECT shard, id, new_name, length(new_name)::INT AS name_length, left(name, 18) || '_3' AS fitted_name
FROM players WHERE renamed AND length(new_name) > 20
