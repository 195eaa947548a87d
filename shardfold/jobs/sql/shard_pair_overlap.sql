-- The size and the shared names of every two servers.
WITH sizes AS (SELECT shard, count(*) AS players FROM player GROUP BY shard)
SELECT low.shard AS low_shard, high.shard AS high_shard, low.players + high.players AS players,
       (SELECT count(name) FROM (
           SELECT name FROM player WHERE shard = low.shard
           INTERSECT SELECT name FROM player WHERE shard = high.shard
       )) AS shared_player_names,
       (SELECT count(name) FROM (
           SELECT name FROM tong WHERE shard = low.shard
           INTERSECT SELECT name FROM tong WHERE shard = high.shard
       )) AS shared_guild_names,
       (SELECT count(username) FROM (
           SELECT username FROM user_account WHERE shard = low.shard
           INTERSECT SELECT username FROM user_account WHERE shard = high.shard
       )) AS shared_usernames
FROM sizes AS low JOIN sizes AS high ON low.shard < high.shard
