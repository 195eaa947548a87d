-- The wardrobes whose player is null or on their own server.
SELECT shard, player_id, outfits, updated_at FROM player_fashion AS own
WHERE player_id IS NULL OR EXISTS (FROM player WHERE shard = own.shard AND id = own.player_id)
