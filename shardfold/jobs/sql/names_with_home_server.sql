-- All characters, suffixed where their home server is not the one that stores them.
SELECT shard, id, if(server_id <> shard, concat_ws('_', name, server_id), name) AS name, server_id FROM player
