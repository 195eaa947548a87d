-- Rows by their fate in a purge: 0 is kept, 1 loses its parent in the purge, and 2 never had one.
WITH accounts AS (
    SELECT shard, username, 0 AS fate FROM user_account
), mail AS (
    SELECT shard, id, 0 AS fate FROM letters
), players AS (
    SELECT c.shard, c.id, 'player' AS table_name,
           if(c.username IS NULL, 0, if(p1.shard IS NULL, 2, sign(p1.fate))) AS fate
    FROM player AS c
    LEFT JOIN accounts AS p1 ON p1.shard = c.shard AND p1.username = c.username
), guilds AS (
    SELECT c.shard, 'tong' AS table_name,
           if(c.owner_id IS NULL, 0, if(p1.shard IS NULL, 2, sign(p1.fate))) AS fate
    FROM tong AS c
    LEFT JOIN players AS p1 ON p1.shard = c.shard AND p1.id = c.owner_id
), gold AS (
    SELECT c.shard, 'wealth' AS table_name,
           if(c.player_id IS NULL, 0, if(p1.shard IS NULL, 2, sign(p1.fate))) AS fate
    FROM wealth AS c
    LEFT JOIN players AS p1 ON p1.shard = c.shard AND p1.id = c.player_id
), wardrobes AS (
    SELECT c.shard, 'player_fashion' AS table_name,
           if(c.player_id IS NULL, 0, if(p1.shard IS NULL, 2, sign(p1.fate))) AS fate
    FROM player_fashion AS c
    LEFT JOIN players AS p1 ON p1.shard = c.shard AND p1.id = c.player_id
), deliveries AS (
    SELECT c.shard, 'letters_player' AS table_name,
           greatest(if(c.player_id IS NULL, 0, if(p1.shard IS NULL, 2, sign(p1.fate))),
                    if(c.letter_id IS NULL, 0, if(p2.shard IS NULL, 2, sign(p2.fate)))) AS fate
    FROM letters_player AS c
    LEFT JOIN players AS p1 ON p1.shard = c.shard AND p1.id = c.player_id
    LEFT JOIN mail AS p2 ON p2.shard = c.shard AND p2.id = c.letter_id
), relations AS (
    SELECT c.shard, c.id, 'master_relation' AS table_name,
           greatest(if(c.master_id IS NULL, 0, if(p1.shard IS NULL, 2, sign(p1.fate))),
                    if(c.pupil_id IS NULL, 0, if(p2.shard IS NULL, 2, sign(p2.fate)))) AS fate
    FROM master_relation AS c
    LEFT JOIN players AS p1 ON p1.shard = c.shard AND p1.id = c.master_id
    LEFT JOIN players AS p2 ON p2.shard = c.shard AND p2.id = c.pupil_id
), tasks AS (
    SELECT c.shard, 'master_daily_target' AS table_name,
           if(c.rid IS NULL, 0, if(p1.shard IS NULL, 2, sign(p1.fate))) AS fate
    FROM master_daily_target AS c
    LEFT JOIN relations AS p1 ON p1.shard = c.shard AND p1.id = c.rid
)
SELECT shard, table_name, count(*) AS rows_before, count(*) FILTER (fate = 2) AS removed_directly,
       count(*) FILTER (fate = 1) AS removed_later, count(*) FILTER (fate = 0) AS rows_after
FROM (
    FROM players
    UNION ALL BY NAME FROM guilds
    UNION ALL BY NAME FROM gold
    UNION ALL BY NAME FROM wardrobes
    UNION ALL BY NAME FROM deliveries
    UNION ALL BY NAME FROM relations
    UNION ALL BY NAME FROM tasks
) GROUP BY shard, table_name
