"""The game's merge jobs and reports.

Each job takes `(spark, source)`, where `source` is a directory of tables unioned across shards, and
returns a DataFrame. Jobs that write tables accept a `target`, which defaults to a new directory in the
shared workspace. Most accept a `merge` that specifies the participating shards. The `sql` directory
contains independent DuckDB reference implementations of many jobs, which the tests use to verify results.
"""
