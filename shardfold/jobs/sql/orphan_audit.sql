-- For each foreign key and server, the rows by where their parent is.
WITH children(shard, child_column, parent, link) AS (
    SELECT shard, 'wealth.player_id', 'player', player_id FROM wealth
    UNION ALL SELECT shard, 'letters_player.player_id', 'player', player_id FROM letters_player
    UNION ALL SELECT shard, 'player_fashion.player_id', 'player', player_id FROM player_fashion
    UNION ALL SELECT shard, 'tong.owner_id', 'player', owner_id FROM tong
    UNION ALL SELECT shard, 'master_relation.master_id', 'player', master_id FROM master_relation
    UNION ALL SELECT shard, 'master_relation.pupil_id', 'player', pupil_id FROM master_relation
    UNION ALL SELECT shard, 'letters_player.letter_id', 'letters', letter_id::VARCHAR FROM letters_player
    UNION ALL SELECT shard, 'master_daily_target.rid', 'master_relation', rid::VARCHAR FROM master_daily_target
    UNION ALL SELECT shard, 'player.username', 'user_account', username FROM player
), parents(shard, parent, link) AS (
    SELECT shard, 'player', id FROM player
    UNION ALL SELECT shard, 'letters', id::VARCHAR FROM letters
    UNION ALL SELECT shard, 'master_relation', id::VARCHAR FROM master_relation
    UNION ALL SELECT shard, 'user_account', username FROM user_account
), located AS (
    SELECT *, EXISTS (FROM parents WHERE parent = c.parent AND link = c.link AND shard = c.shard) AS at_home,
           EXISTS (FROM parents WHERE parent = c.parent AND link = c.link) AS anywhere
    FROM children AS c
)
SELECT shard, child_column, count(*) FILTER (link IS NULL) AS null_rows, count(*) FILTER (at_home) AS matched_rows,
       count(*) FILTER (anywhere AND NOT at_home) AS foreign_rows, count(link) FILTER (NOT anywhere) AS missing_rows
FROM located GROUP BY shard, child_column
