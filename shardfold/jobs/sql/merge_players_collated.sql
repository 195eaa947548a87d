-- Names after the merge when case, accents and trailing spaces are ignored.
WITH players AS (
    SELECT *, count(name) OVER (PARTITION BY rtrim(lower(strip_accents(name)), ' ')) > 1
              AND coalesce(server_id = 3, false) AS renamed
    FROM player WHERE shard IN (1, 3)
)
SELECT shard, id, if(renamed, name || '_3', name) AS name, renamed FROM players
