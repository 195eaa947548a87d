-- Every delivery with the first thing that is wrong with it.
SELECT shard, player_id, letter_id, status, expire, CASE
    WHEN player_id = '' THEN 'blank'
    WHEN player_id IS NOT NULL AND NOT EXISTS (FROM player WHERE shard = d.shard AND id = d.player_id) THEN 'no_player'
    WHEN letter_id IS NOT NULL AND NOT EXISTS (FROM letters WHERE shard = d.shard AND id = d.letter_id) THEN 'no_letter'
    ELSE 'kept'
END AS route
FROM letters_player AS d
