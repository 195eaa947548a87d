-- All logins, keyed by username and server.
SELECT username, shard AS server_id, channel, created_at FROM user_account
