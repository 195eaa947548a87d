-- All guilds, suffixed where another server has their name.
SELECT shard, id,
       if(EXISTS (FROM tong WHERE name = own.name AND shard <> own.shard), name || '_' || shard, name) AS name,
       owner_id, owner_name, notice, created_at
FROM tong AS own
