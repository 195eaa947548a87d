-- The usernames that servers 1 and 3 both have.
SELECT username, count(*) AS copies FROM user_account WHERE shard IN (1, 3) GROUP BY username HAVING copies > 1
