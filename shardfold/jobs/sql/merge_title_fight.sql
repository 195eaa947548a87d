-- All standings but the robots'.
SELECT shard, player_id, level, fight, wins, losses FROM title_fight WHERE NOT starts_with(player_id, 'r')
