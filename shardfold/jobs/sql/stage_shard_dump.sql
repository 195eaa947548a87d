-- All letters, which must come through the dump unchanged.
SELECT shard, * EXCLUDE (shard) FROM letters
