-- The logins of servers 1 and 3, with their server.
SELECT username, shard AS server_id, channel, created_at, shard FROM user_account WHERE shard IN (1, 3)
