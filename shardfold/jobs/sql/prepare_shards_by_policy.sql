-- All servers' tagged logins, their owned gold records under new ids, and their wardrobes as they are.
SELECT 'user' AS table_name, shard, username AS row_key, NULL::VARCHAR AS old_id, shard AS server_id FROM user_account
UNION ALL
SELECT 'wealth', shard, shard || '0' || row_number() OVER (
           PARTITION BY shard ORDER BY regexp_extract('0' || id, '^[0-9]+')::BIGNUM, id
       ), id, NULL
FROM wealth WHERE EXISTS (FROM player WHERE shard = wealth.shard AND id = wealth.player_id)
UNION ALL
SELECT 'player_fashion', shard, player_id, NULL, NULL FROM player_fashion
