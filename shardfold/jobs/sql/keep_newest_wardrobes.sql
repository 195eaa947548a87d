-- Each player's newest wardrobe on each server, and all wardrobes without a player.
SELECT shard, player_id, outfits, updated_at FROM player_fashion
QUALIFY player_id IS NULL OR row_number() OVER (
    PARTITION BY shard, player_id ORDER BY updated_at DESC NULLS LAST, outfits DESC NULLS LAST
) = 1
