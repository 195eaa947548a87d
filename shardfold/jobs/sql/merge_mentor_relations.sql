-- The relations of servers 1 and 3, with server 3's ids shifted.
SELECT shard, id + if(shard = 3, 20000000, 0) AS id, master_id, pupil_id, stage, created_at
FROM master_relation WHERE shard IN (1, 3)
