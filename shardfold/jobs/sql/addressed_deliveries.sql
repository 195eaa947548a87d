-- The deliveries whose recipient is neither empty nor spaces.
SELECT * FROM letters_player WHERE rtrim(player_id, ' ') IS DISTINCT FROM ''
