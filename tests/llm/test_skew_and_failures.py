"""Tests for data skew (a third of the rows in one group), lost shuffle output and task retries."""

from __future__ import annotations

from datetime import UTC, datetime

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardfold.llm.exact_dedup import group_exact_duplicates
from shardfold.llm.simhash import group_near_copies
from shardfold.llm.token_shards import write_token_shards
from shardfold.llm.tokens import default_tokenizer_path
from shardfold.llm.warc import write_archives
from shardfold.llm.workers import arrow_uri, repartition_files, task_file
from tests.support import to_multiset

NUM_ROWS = 12_000


@pytest.fixture(scope="module")
def skewed(spark) -> DataFrame:
    """Return documents where a third share the same text, with auto-broadcast joins and AQE coalescing disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session.range(NUM_ROWS, numPartitions=8).selectExpr(
        "id AS doc_id", "md5(string(id * sign(id % 3))) AS text"
    )


@pytest.mark.parametrize(
    "group",
    [lambda docs: group_exact_duplicates([docs]), group_near_copies],
    ids=["exact", "near"],
)
def test_skewed_group_is_balanced_across_tasks_and_recovers_from_lost_shuffle_output(
    skewed, group
):
    grouped_df = group(skewed).select(
        "doc_id", "group_size", "kept", F.spark_partition_id().alias("task")
    )
    rows = sorted(grouped_df.collect())
    expected = {
        (1, True): 2 * NUM_ROWS // 3,
        (NUM_ROWS // 3, True): 1,
        (NUM_ROWS // 3, False): NUM_ROWS // 3 - 1,
    }
    assert to_multiset((row.group_size, row.kept) for row in rows) == expected
    assert max(to_multiset(row.task for row in rows).values()) < NUM_ROWS / 5

    spark_env = skewed.sparkSession._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark_env.mapOutputTracker()
    for shuffle_id in sorted(
        map(int, tracker.shuffleStatuses().keys().mkString(",").split(","))
    )[-3:]:
        tracker.unregisterMapOutput(
            shuffle_id, 0, spark_env.blockManager().blockManagerId()
        )
    assert sorted(grouped_df.collect()) == rows


def test_duplicate_rows_are_balanced_across_token_shards(skewed, tmp_path):
    duplicates_df = skewed.withColumn(
        "doc_id", F.when(F.col("doc_id") % 3 > 0, F.col("doc_id"))
    )
    manifest = write_token_shards(
        duplicates_df, str(tmp_path), default_tokenizer_path(), end_id=0
    ).manifest.collect()
    assert (
        max(shard.tokens for shard in manifest)
        < sum(shard.tokens for shard in manifest) / 4
    )


def test_revisits_of_one_page_are_balanced_across_archives(skewed, tmp_path):
    pages_df = skewed.selectExpr("doc_id AS page_id", "'u' AS url", "text AS html")
    sizes = [
        archive.bytes
        for archive in write_archives(
            pages_df, str(tmp_path), datetime.now(UTC)
        ).collect()
    ]
    assert max(sizes) < sum(sizes) / 5


@pytest.mark.parametrize(("files_per_core", "most"), [(0, 0), (2, 1), (200, 9)])
def test_files_are_balanced_across_partitions(spark, files_per_core, most):
    num_files = files_per_core * spark.sparkContext.defaultParallelism
    files_df = spark.range(num_files).selectExpr("concat('part-', id) AS file")
    partition_sizes = to_multiset(
        repartition_files(files_df, "file").select(F.spark_partition_id())
    )
    assert (
        partition_sizes.total() == num_files
        and max(partition_sizes.values(), default=0) <= most
    )


def test_task_file_commits_only_on_success_and_overwrites_on_retry(tmp_path):
    with pytest.raises(OSError), task_file(tmp_path.as_uri(), "part") as stream:
        stream.write(b"half")
        raise OSError("the executor went down")
    assert not (tmp_path / "part").exists()
    for _ in range(2):
        with task_file(tmp_path.as_uri(), "part") as stream:
            stream.write(b"whole")
    assert [path.read_bytes() for path in tmp_path.glob("[!_]*")] == [b"whole"]


def test_arrow_uri_converts_object_store_paths():
    assert arrow_uri("s3a://bucket/web pages/100%") == "s3://bucket/web%20pages/100%25"
    assert arrow_uri("hdfs://host:8020/s3a:/pages") == "hdfs://host:8020/s3a:/pages"
