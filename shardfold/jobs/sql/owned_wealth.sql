-- The gold records whose player is on their own server.
SELECT * FROM wealth AS own
WHERE player_id IS NULL OR EXISTS (FROM player WHERE shard = own.shard AND id = own.player_id)
