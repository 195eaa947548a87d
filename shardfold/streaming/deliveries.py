"""Streaming validation and routing of mail deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shardfold.functions.text import is_blank
from shardfold.game import SCHEMAS
from shardfold.jobs.tables import read_tables, move_shard_column_first
from shardfold.merge import SHARD, TABLE
from shardfold.operators.lookup import attach
from shardfold.operators.orphans import is_orphan, parent_lookup
from shardfold.sources.quarantine import KEPT
from shardfold.sources.releases import LiveDatabase, Release
from shardfold.sources.workspace import new_scratch_folder
from shardfold.streaming.inbox import read_inbox, replay, create_replay_target
from shardfold.streaming.sink import QUARANTINE, exactly_once_writer
from shardfold.streaming.standing import narrowed_for, prepare_static_keys

DELIVERIES = "letters_player"
ROUTE = "route"


def build_deliveries_writer(
    inbox: str, live_db: LiveDatabase, players_df: DataFrame, letters_df: DataFrame
) -> DataStreamWriter:
    """Build a writer that appends valid deliveries to `letters_player` and quarantines the rest.

    The `route` column records why a delivery was quarantined.
    """
    stream_df = read_inbox(live_db.spark, inbox, SCHEMAS[DELIVERIES])
    live_db.ensure(
        {
            DELIVERIES: stream_df.schema,
            QUARANTINE: stream_df.withColumn(ROUTE, F.lit(KEPT)).schema,
        }
    )
    parents = {
        "player_id": prepare_static_keys(players_df, [SHARD, "id"]),
        "letter_id": prepare_static_keys(letters_df, [SHARD, "id"]),
    }
    route = (
        F.when(is_blank("player_id"), "blank")
        .when(is_orphan("player_id", "found_player_id"), "no_player")
        .when(is_orphan("letter_id", "found_letter_id"), "no_letter")
        .otherwise(KEPT)
    )
    destination = F.when(F.col(ROUTE) == KEPT, DELIVERIES).otherwise(QUARANTINE)

    def process_batch(batch_df: DataFrame, release: Release) -> Release:
        lookups = [
            parent_lookup(
                narrowed_for(batch_df, parent, {SHARD: SHARD, "id": column}),
                "id",
                column,
                f"found_{column}",
            )
            for column, parent in parents.items()
        ]
        routed_df = attach(batch_df, *lookups).select(
            *batch_df.columns, route.alias(ROUTE)
        )
        return release.appending(
            live_db.stage_packed(routed_df.withColumn(TABLE, destination))
        )

    return exactly_once_writer(stream_df, live_db, process_batch)


def stream_route_deliveries(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Stream all servers' deliveries, validate their player and letter IDs, and return each with its `route`."""
    tables = read_tables(spark, source, [DELIVERIES, "player", "letters"])
    inbox = new_scratch_folder(spark, "inbox")
    live_db = create_replay_target(spark, target)
    replay(
        build_deliveries_writer(inbox, live_db, tables["player"], tables["letters"]),
        {inbox: tables[DELIVERIES]},
    )
    release = live_db.current()
    return move_shard_column_first(
        release.read(DELIVERIES)
        .withColumn(ROUTE, F.lit(KEPT))
        .unionByName(release.read(QUARANTINE))
    )
