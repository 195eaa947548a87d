"""Streaming migrations that run while the servers are online.

Each `build_*_writer` function returns an unstarted stream writer that watches an inbox folder for
Parquet files and updates tables in a live database. Set a trigger and start it, or pass it to
`run_available_now`. Each `stream_*` job replays stored tables through one of these writers,
restarting between batches, and returns the final state.

No stream uses a watermark, because a migration must never drop late-arriving rows.
"""
