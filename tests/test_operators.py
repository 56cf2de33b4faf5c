"""Test the generic operators against plain Python reference results, with and without hot keys."""

from collections import Counter, defaultdict
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from grantscope.operators.changes import apply_changes, compute_diff
from grantscope.operators.joins import (
    FILTER_WORDS_SETTING,
    fan_out,
    semi_join,
    anti_join,
    flag_matches,
    null_safe_join,
    bloom_semi_join,
)
from grantscope.operators.ordering import add_row_positions, in_sequence, top_n_per_key
from grantscope.operators.sets import group_equal_sets, compute_union_sizes
from grantscope.operators.skew import find_hot_keys
from grantscope.session import materialize_with_counts
from tests.support.results import to_multiset, create_df, rows, count_spark_jobs


def generate_skewed_pairs(rng, size, num_values):
    """Generate random (key, value) pairs, about half of which have key 0."""
    return [
        (rng.choice([0, rng.randrange(40)]), rng.randrange(num_values))
        for _ in range(size)
    ]


def test_joins_are_null_safe(spark):
    left_df = create_df(
        spark, [("a", None), ("a", "x"), ("b", None)], "k string, n string"
    )
    right_df = create_df(spark, [("a", None), ("a", None)], "k string, n string")
    assert to_multiset(null_safe_join(left_df, right_df, ["k", "n"])) == {
        ("a", None): 2
    }
    assert rows(semi_join(left_df, right_df, ["k", "n"])) == {("a", None)}
    assert rows(anti_join(left_df, right_df, ["k", "n"])) == {("a", "x"), ("b", None)}
    assert rows(flag_matches(left_df, right_df, ["k", "n"], "hit")) == {
        ("a", None, True),
        ("a", "x", False),
        ("b", None, False),
    }


def test_fan_out_yields_every_pair_once(either_spark):
    left = generate_skewed_pairs(Random(1), 80, 50)
    right = generate_skewed_pairs(Random(2), 60, 50)
    joined_df = fan_out(
        create_df(either_spark, left, "k int, a int"),
        create_df(either_spark, right, "k int, b int"),
        ["k"],
    )
    assert to_multiset(joined_df) == Counter(
        (k, a, b) for k, a in left for right_key, b in right if k == right_key
    )


def test_fan_out_distributes_hot_key_across_partitions(splitting_spark):
    df = splitting_spark.range(300).selectExpr("id DIV 300 AS k", "id")
    joined_df = fan_out(df, df.withColumnRenamed("id", "other"), ["k"])
    partition_sizes = to_multiset(joined_df.select(F.spark_partition_id()))
    assert partition_sizes.total() == 300 * 300
    assert max(partition_sizes.values()) < partition_sizes.total() / 3


def test_fan_out_is_lazy(splitting_spark):
    df = splitting_spark.range(300).selectExpr("id DIV 300 AS k", "id")
    assert (
        count_spark_jobs(
            splitting_spark,
            lambda: fan_out(df, df.withColumnRenamed("id", "other"), ["k"]),
        )
        == 0
    )


def test_fan_out_reuses_key_counts_and_broadcast_for_both_sides(either_spark):
    df = either_spark.range(300).selectExpr("id % 7 AS k", "id")
    assert (
        count_spark_jobs(
            either_spark, fan_out(df, df.selectExpr("k", "-id AS other"), ["k"]).collect
        )
        <= 5
    )


@pytest.mark.parametrize(("words", "most"), [(2**21, 2001), (500, 2500), (1, 50_000)])
def test_bloom_semi_join_has_no_false_negatives_and_preserves_partitioning(
    spark, words, most
):
    session = spark.newSession()
    session.conf.set(FILTER_WORDS_SETTING, words)
    df = session.range(50_000).selectExpr(
        "id", "nullif(id % 3, 0) AS k", "spark_partition_id() AS home"
    )
    keys_df = df.filter("id % 25 = 0").selectExpr("int(id) AS id", "k")
    filtered_df = bloom_semi_join(df, keys_df.union(keys_df), ["id", "k"])
    counts = to_multiset(
        filtered_df.selectExpr(
            "id % 25 = 0 AS is_wanted", "home = spark_partition_id() AS stayed"
        )
    )
    assert (
        counts[True, True] == 2000
        and counts[True, True] + counts[False, True] == counts.total() <= most
    )


def test_materialize_with_counts_counts_rows_in_single_job(spark):
    df = spark.range(9)
    assert count_spark_jobs(spark, lambda: materialize_with_counts(df, "true")) == 1
    for number in (0, 5):
        materialized_df, *counts = materialize_with_counts(
            df, "id < 4", "true", number=number
        )
        assert materialized_df.count() == 9 and counts == [4, 9]
        for empty_df in (
            df.filter("false"),
            df.filter("id < 0").groupBy(F.expr("id % 2")).count(),
        ):
            assert materialize_with_counts(empty_df, "true", number=number)[1] == 0


def test_model_transform_works_after_materialize_with_counts(spark):
    df = spark.range(8).select(
        array_to_vector(F.array("id")).alias("features"), F.expr("int(id > 3) AS label")
    )
    train_df, _ = materialize_with_counts(df, "true")
    assert (
        len(
            to_multiset(
                LogisticRegression(maxIter=1)
                .fit(train_df)
                .transform(train_df)
                .select("label", "prediction")
            )
        )
        >= 2
    )


def test_add_row_positions_handles_sort_values_with_common_prefix(either_spark):
    df = either_spark.range(200).selectExpr(
        "id % 50 = 0 AS k", "'same prefix ' || (1000 + id) AS t", "id"
    )
    expected = {
        (n, n // 50 + 1, 4) if n % 50 == 0 else (n, n - n // 50, 196)
        for n in range(200)
    }
    assert (
        rows(add_row_positions(df, ["k"], ["t"]), "id", "position", "length")
        == expected
    )


def test_fan_out_keeps_all_rows_when_hot_keys_exceed_broadcast_limit(
    splitting_spark, monkeypatch
):
    monkeypatch.setattr("grantscope.operators.skew.MAX_HOT_KEYS", 2)
    df = splitting_spark.range(60).selectExpr("id DIV 10 AS k", "id")
    assert find_hot_keys(df, ["k"]).count() == 2
    assert (
        fan_out(df, df.withColumnRenamed("id", "other"), ["k"]).count() == 6 * 10 * 10
    )


def test_in_sequence_is_continuous_across_bucket_boundaries(either_spark):
    data = sorted(set(generate_skewed_pairs(Random(3), 150, 100)))
    df = create_df(either_spark, data, "k int, t int")
    result_df = in_sequence(
        df, ["k"], ["t"], hot=find_hot_keys(df, ["k"]), stretch=F.expr("t DIV 7")
    )
    expected = set()
    for key in {k for k, _ in data}:
        times = [t for k, t in data if k == key]
        expected |= {
            (key, t, n + 1, len(times), (times[n - 1],) if n else None)
            for n, t in enumerate(times)
        }
    assert rows(result_df) == expected


@pytest.mark.parametrize("count", [3, 1500])
def test_top_n_per_key(spark, count):
    top_df = top_n_per_key(
        spark.range(6000).selectExpr("id % 2 AS k", "id"), ["k"], ["id"], count
    )
    assert rows(top_df) == {(n % 2, n, n // 2 + 1) for n in range(2 * count)}


def test_union_sizes_are_exact(either_spark):
    key_owners = generate_skewed_pairs(Random(4), 90, 25)
    key_items = generate_skewed_pairs(Random(5), 100, 60)
    unions = defaultdict(set)
    for key, owner in key_owners:
        for item in (item for item_key, item in key_items if item_key == key):
            unions[owner].add(item)
    bitmap_rows = [(key, item // 4 or None, 1 << item % 4) for key, item in key_items]
    sizes_df = compute_union_sizes(
        create_df(either_spark, key_owners, "k int, owner int"),
        create_df(either_spark, bitmap_rows, "k int, word int, bits int"),
        on=["k"],
        owner=["owner"],
        sizes={"total": 0b1111, "odd": 0b1010},
    )
    assert rows(sizes_df) == {
        (owner, len(items), sum(item % 2 for item in items))
        for owner, items in unions.items()
    }


def test_group_equal_sets_distinguishes_nulls_and_column_boundaries(spark):
    items = {
        "a": ("x", None),
        "b": (None, "x"),
        "c": ("x", ""),
        "d": ("", "x"),
        "e": ("x", None),
    }
    df = create_df(
        spark,
        [(1, owner, *item) for owner, item in items.items()],
        "g int, o string, p string, q string",
    )
    assert dict(
        rows(group_equal_sets(df, ["g"], "o", ["p", "q"]), "o", "leader")
    ) == dict(zip("abcde", "abcda"))


_TABLES = st.lists(
    st.tuples(st.sampled_from(["a", "b", None]), st.sampled_from([True, False, None])),
    max_size=8,
)


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(wanted=_TABLES, current=_TABLES)
def test_applying_diff_reaches_desired_state_and_is_idempotent(spark, wanted, current):
    keys = ["name", "flag"]
    desired_df, current_df = (
        create_df(spark, values, "name string, flag boolean")
        for values in (wanted, current)
    )
    changes_df = compute_diff(desired_df, current_df, keys)
    assert rows(changes_df) == {
        (*row, "remove", 1) for row in set(current) - set(wanted)
    } | {(*row, "add", 2) for row in set(wanted) - set(current)}
    applied_df = apply_changes(current_df, changes_df, keys)
    assert rows(applied_df) == {(*row, row not in current) for row in wanted}
    assert rows(apply_changes(applied_df, changes_df, keys), *keys) == set(wanted)


def test_apply_changes_gives_same_result_after_partial_apply(spark):
    initial_df = create_df(
        spark, [("kept",), ("removed",), ("renewed",)], "name string"
    )
    changes_df = create_df(
        spark,
        [("removed", 1), ("renewed", 1), ("renewed", 2), ("added", 2)],
        "name string, phase int",
    )
    partially_applied_df = apply_changes(
        initial_df, changes_df.filter("phase = 1"), ["name"]
    )
    for df in (initial_df, partially_applied_df):
        assert rows(apply_changes(df, changes_df, ["name"]), "name") == {
            ("kept",),
            ("renewed",),
            ("added",),
        }
