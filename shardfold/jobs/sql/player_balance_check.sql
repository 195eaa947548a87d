-- Each character's gold and deliveries on its own server and over all servers.
SELECT *, gold_before <> gold_after OR deliveries_before <> deliveries_after AS changed FROM (
    SELECT shard, id,
           (SELECT coalesce(sum(gold), 0)::BIGINT FROM wealth
            WHERE player_id = p.id AND shard = p.shard) AS gold_before,
           (SELECT coalesce(sum(gold), 0)::BIGINT FROM wealth WHERE player_id = p.id) AS gold_after,
           (SELECT count(*) FROM letters_player WHERE player_id = p.id AND shard = p.shard) AS deliveries_before,
           (SELECT count(*) FROM letters_player WHERE player_id = p.id) AS deliveries_after
    FROM player AS p
)
