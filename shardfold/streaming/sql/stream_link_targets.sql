-- The tasks that have a relation on their own server.
SELECT t.shard, rid, target_id, progress, updated_at, master_id, pupil_id
FROM master_daily_target AS t JOIN master_relation AS r ON r.shard = t.shard AND r.id = t.rid
