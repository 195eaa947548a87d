-- Groups of spellings that differ only in case, accents or trailing spaces.
WITH spelled AS (
    SELECT 'user_account' AS table_name, username AS spelling, shard FROM user_account
    UNION ALL SELECT 'player', name, shard FROM player
    UNION ALL SELECT 'tong', name, shard FROM tong
)
SELECT table_name, min(spelling) AS first_spelling, count(DISTINCT spelling) AS spellings,
       count(*) AS row_count, count(DISTINCT shard) AS shard_count
FROM spelled GROUP BY table_name, rtrim(lower(strip_accents(spelling)), ' ') HAVING spellings > 1
