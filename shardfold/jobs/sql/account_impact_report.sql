-- What the merge means for each login.
WITH players AS (
    SELECT *, count(name) OVER (PARTITION BY name) AS copies,
           coalesce(server_id = 3, false) AND copies > 1 AS renamed,
           if(renamed, name || '_3', name) AS new_name
    FROM player WHERE shard IN (1, 3)
), clashing AS (
    SELECT * FROM tong AS own
    WHERE shard IN (1, 3)
      AND EXISTS (FROM tong WHERE shard IN (1, 3) AND shard <> own.shard AND name = own.name)
)
SELECT username, count(*) AS accounts,
       (SELECT count(*) FROM players WHERE username = a.username) AS characters,
       (SELECT count(*) FROM players WHERE username = a.username AND renamed) AS renamed_characters,
       (SELECT count(*) FROM players AS p JOIN clashing AS g ON g.shard = p.shard AND g.owner_id = p.id
        WHERE p.username = a.username) AS clashing_guilds
FROM user_account AS a WHERE shard IN (1, 3) GROUP BY username
