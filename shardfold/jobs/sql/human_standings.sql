-- The standings whose id starts with no form of the letter r.
SELECT * FROM title_fight WHERE NOT starts_with(lower(strip_accents(player_id)), 'r')
