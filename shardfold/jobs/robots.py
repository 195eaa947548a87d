"""Robot detection from gameplay statistics, since the id prefix doesn't identify every robot."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardfold.functions.text import has_prefix
from shardfold.game import FLEET_MERGE, ROBOT_PREFIX
from shardfold.jobs.tables import read_table
from shardfold.merge import SHARD, Merge
from shardfold.runtime import estimate_partitions

# Sentinel for null features. It is below the signed log of any 64-bit value, so a tree can split it off.
_MISSING_FEATURE_VALUE = -100.0


def learn_robot_rows(
    spark: SparkSession, source: str, *, merge: Merge = FLEET_MERGE
) -> DataFrame:
    """Train a random forest on the primary's standings, and predict a robot probability for the other servers' rows.

    Labels come from the id prefix, which is not a feature. If the training data lacks a class, every score is 0.5.
    """
    standings_df = merge.select(read_table(spark, source, "title_fight")).select(
        SHARD,
        "player_id",
        has_prefix("player_id", ROBOT_PREFIX).alias("is_robot"),
        _build_feature_vector().alias("features"),
    )
    training_df = standings_df.filter(merge.from_primary()).withColumn(
        "label", F.col("is_robot").cast("double")
    )
    scoring_df = standings_df.filter(~merge.from_primary())
    if training_df.select("label").distinct().count() < 2:
        return scoring_df.select(
            SHARD, "player_id", "is_robot", F.lit(0.5).alias("robot_score")
        )
    # Repartition because the primary's rows may be in few files. Sorting makes each tree's sample stable on retry.
    repartitioned_df = training_df.repartition(
        estimate_partitions(training_df), "player_id"
    ).sortWithinPartitions("player_id")
    model = RandomForestClassifier(numTrees=30, maxDepth=5, seed=1).fit(
        repartitioned_df
    )
    score = F.least(vector_to_array(F.col("probability"))[1], F.lit(1.0))
    return model.transform(scoring_df).select(
        SHARD, "player_id", "is_robot", score.alias("robot_score")
    )


def _build_feature_vector() -> Column:
    log_level, log_fight, log_wins, log_losses = (
        F.signum(name) * F.log1p(F.abs(F.col(name).cast("double")))
        for name in ("level", "fight", "wins", "losses")
    )
    # Combat power is roughly quadratic in level. Trees split on one feature at a time, so add
    # the residual from that curve and the win/loss ratio as derived features.
    features = (
        log_level,
        log_fight,
        log_wins,
        log_losses,
        log_fight - 2 * log_level,
        log_wins - log_losses,
    )
    return array_to_vector(
        F.array(
            *(
                F.coalesce(feature, F.lit(_MISSING_FEATURE_VALUE))
                for feature in features
            )
        )
    )
