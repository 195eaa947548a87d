-- Server 1's id counters.
SELECT payload AS counted_table, id AS next_id FROM minor_rows WHERE table_name = 'sequence' AND shard = 1
