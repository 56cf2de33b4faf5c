from pyspark.sql import functions as F

from grantscope.llm import joins
from tests.support.results import to_multiset, rows


def test_skewed_group_is_fully_joined_and_spread_across_all_partitions(splitting_spark):
    session = splitting_spark.newSession()
    for name, value in (
        ("grantscope.rowsPerTask", "20"),
        ("sql.autoBroadcastJoinThreshold", "-1"),
    ):
        session.conf.set(f"spark.{name}", value)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    members = session.range(3000).selectExpr(
        "id", "if(id < 2000, NULL, id % 100) AS name"
    )
    joined = joins.join_groups(
        members, members.groupBy("name").agg(F.count("*").alias("size")), ["name"]
    )
    actual = joined.withColumn("task", F.spark_partition_id()).toArrow()
    assert to_multiset(actual, "size") == {(2000,): 2000, (10,): 1000}
    assert (
        len(
            {
                partition_id
                for size, partition_id in to_multiset(actual, "size", "task")
                if size == 2000
            }
        )
        == 8
    )


def test_bloom_filter_has_no_false_negatives_even_when_saturated(spark, monkeypatch):
    all_keys = spark.range(5000).selectExpr("int(id) AS id")
    inserted_keys = spark.range(0, 5000, 10)
    assert 500 <= joins.BloomFilter(inserted_keys, "id").passed(all_keys).count() < 750
    monkeypatch.setattr(joins, "_MAX_SIEVE_WORDS", 3)
    bloom_filter = joins.BloomFilter(inserted_keys, "id")
    assert rows(bloom_filter.passed(all_keys)) >= rows(inserted_keys)
    assert rows(
        bloom_filter.passed(all_keys).union(bloom_filter.rejected(all_keys))
    ) == rows(all_keys)
