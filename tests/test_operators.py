"""Tests for the general-purpose DataFrame operators."""

from __future__ import annotations

from random import Random
from statistics import mean, stdev
from unittest.mock import Mock

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from metrogauge.operators import ordering, reshape, skew, staging, timeseries
from metrogauge.operators.balancing import balance_estimates
from metrogauge.operators.clustering import with_clusters
from metrogauge.operators.regression import cross_products
from metrogauge.operators.standardize import with_zscores
from tests.tables import create_df, collect_sorted_rows


def create_skewed_df(spark, num_rows: int = 3000):
    """Create a skewed DataFrame in which about a third of the rows have key 0."""
    return spark.range(num_rows).selectExpr("id", "if(id % 3 = 0, 0, id % 500) as key")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(strained_spark, how):
    left = create_skewed_df(strained_spark)
    right = strained_spark.range(600).selectExpr("int(id % 300) as key", "id as other")
    assert collect_sorted_rows(
        skew.skew_safe_join(left, right, "key", how)
    ) == collect_sorted_rows(left.join(right, "key", how))


def test_many_to_many_salted_join_matches_plain_join(strained_spark):
    left = create_skewed_df(strained_spark, 300)
    right = create_skewed_df(strained_spark, 150).toDF("other", "key")
    joined_df = skew.skew_safe_join(left, right, "key", many_to_many=True)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left.join(right, "key")
    )


def test_salting_splits_hot_key_into_task_sized_buckets(strained_spark):
    df = create_skewed_df(strained_spark)
    salted_df = skew.HotKeys.by_rows(df, ["key"]).scatter(df, "salt")
    bucket_counts_df = salted_df.groupBy("key", "salt").count()
    assert bucket_counts_df.agg(F.max("count")).first()[0] < 3000 / 4


def test_high_fanout_join_key_is_spread_across_partitions(strained_spark):
    df = strained_spark.range(4000).selectExpr("id", "if(id < 300, 0, id) as key")
    joined_df = skew.skew_safe_join(
        df, df.toDF("other", "key"), "key", many_to_many=True
    )
    row_counts = [
        count
        for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(row_counts) == 300 * 300 + 3700
    assert max(row_counts) < 0.6 * sum(row_counts)


def test_broadcast_depends_on_measured_bytes(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1MB")
    narrow_df = session.range(1000)
    assert skew.fits_in_broadcast(narrow_df)
    assert not skew.fits_in_broadcast(
        narrow_df.selectExpr("array(struct(repeat('x', 2000))) as wide")
    )


def test_staging_writes_to_checkpoint_dir(spark):
    staged_df = staging.stage_to_parquet(spark.range(3))
    assert all(
        staging.get_checkpoint_dir(spark).split(":")[-1] in path
        for path in staged_df.inputFiles()
    )
    assert collect_sorted_rows(staged_df) == [(0,), (1,), (2,)]


@pytest.mark.parametrize("in_use", [None, "hdfs://name/elsewhere/1"])
def test_cluster_always_uses_configured_checkpoint_dir(in_use):
    mock_spark = Mock(**{"sparkContext.master": "yarn"})
    mock_spark.sparkContext.getCheckpointDir.return_value = in_use
    mock_spark.conf.get.return_value = "hdfs:///shared"
    assert staging.get_checkpoint_dir(mock_spark) == "hdfs:///shared"
    mock_spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_without_checkpoint_dir_raises():
    mock_spark = Mock(**{"sparkContext.master": "yarn", "conf.get.return_value": None})
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        staging.get_checkpoint_dir(mock_spark)


def test_row_numbers_are_consecutive_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "11")
    numbered_df = ordering.with_row_number(
        create_skewed_df(session), [F.desc("key"), "id"]
    )
    rows = numbered_df.collect()
    assert numbered_df.rdd.getNumPartitions() == 11
    assert [row.position for row in rows] == list(range(1, 3001))
    assert rows == sorted(rows, key=lambda row: (-row.key, row.id))


@pytest.mark.parametrize(
    ("ties", "expected"), [("first", [1, 2, 2, 4]), ("mean", [1, 2.5, 2.5, 4])]
)
def test_equal_values_share_a_rank(spark, ties, expected):
    df = create_df(spark, "x int", [(9,), (7,), (None,), (7,), (1,)])
    ranked_rows = collect_sorted_rows(ordering.with_ranks(df, F.col("x"), "rank", ties))
    assert [rank for _, rank in ranked_rows] == [*expected, None]


class TestPivots:
    COLUMNS = {"a": "A", "b": "B"}

    @pytest.fixture
    def long(self, spark):
        rows = [
            ("k", "A", None, 1),
            ("k", "A", 2, 2),
            ("k", "A", 3, 3),
            ("k", "A", None, 4),
        ]
        rows += [(None, "A", 9, 5), ("other", "C", 9, 6)]
        return create_df(spark, "key string, label string, value int, place int", rows)

    def test_sum(self, long):
        wide_df = reshape.pivot_sum(long, ["key"], "label", self.COLUMNS, "value")
        assert collect_sorted_rows(wide_df) == [("k", 5, 0)]

    def test_first_skips_nulls(self, long):
        wide_df = reshape.pivot_first(
            long, ["key"], "label", self.COLUMNS, "value", "place"
        )
        assert collect_sorted_rows(wide_df) == [("k", 2, None)]

    def test_last_keeps_nulls(self, long):
        wide_df = reshape.pivot_last(
            long, ["key"], "label", self.COLUMNS, "value", ["place"]
        )
        assert collect_sorted_rows(wide_df) == [("k", None, None)]

    def test_strict_raises_on_duplicate_cell(self, long):
        single_row_df = long.filter("place = 2")
        wide_df = reshape.pivot_strict(
            single_row_df, ["key"], "label", self.COLUMNS, "value"
        )
        assert collect_sorted_rows(wide_df) == [("k", 2, None)]
        with pytest.raises(SparkRuntimeException, match="repeated cell"):
            reshape.pivot_strict(
                long, ["key"], "label", self.COLUMNS, "value"
            ).collect()


def test_union_by_name_with_defaults_fills_missing_columns(spark):
    first_df = create_df(spark, "a int, `b.c` int", [(1, 2)])
    second_df = create_df(spark, "`b.c` int", [(3,)])
    filled_df = reshape.with_defaults(
        reshape.union_by_name([first_df, second_df]), {"a": F.lit(0), "new": F.lit(0)}
    )
    assert collect_sorted_rows(
        reshape.project(filled_df, {"b.c": "b", "a": "a", "new": "new"})
    ) == [
        (2, 1, 0),
        (3, 0, 0),
    ]


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([1.0, 2.0, 3.0, None], [-1.0, 0.0, 1.0, None]),
        ([0.1, 0.1, 0.1], [None] * 3),
        ([5.0], [None]),
        ([], []),
    ],
)
def test_zscores_of_small_tables(spark, values, expected):
    scored_df = with_zscores(
        create_df(spark, "x double", [(x,) for x in values]), {"z": "x"}
    )
    assert [z for _, z in collect_sorted_rows(scored_df)] == expected


def test_zscores_are_standardized_and_independent_of_partitioning(spark):
    rng = Random(1)
    df = create_df(spark, "x double", [(rng.gauss(1e4, 1e-3),) for _ in range(400)])
    first, second = (
        collect_sorted_rows(with_zscores(df.repartition(n), {"z": "x"})) for n in (2, 7)
    )
    assert first == second
    assert mean(z for _, z in first) == pytest.approx(0, abs=1e-8)
    assert stdev(z for _, z in first) == pytest.approx(1)


class TestCarryForward:
    @pytest.fixture
    def trend(self, spark):
        rates = [(2022, 0.05), (2018, None), (2020, -0.04), (2021, 0.04)]
        return create_df(spark, "year int, trend double", rates)

    def carried(self, spark, trend, year, **options):
        df = create_df(spark, "vintage int, x double", [(year, 9.5)])
        return tuple(
            timeseries.carry_forward(df, trend, "x", "vintage", **options).first()
        )[1:]

    def test_includes_start_year_and_truncates_once(self, spark, trend):
        assert self.carried(spark, trend, 2021) == (10.0, 2022)

    def test_ignores_null_rates_and_missing_years(self, spark, trend):
        assert self.carried(spark, trend, 2018, whole=False) == (
            9.5 * 0.96 * 1.04 * 1.05,
            2022,
        )

    def test_start_year_can_be_excluded(self, spark, trend):
        options = {"include_start": False, "whole": False}
        assert self.carried(spark, trend, 2021, **options) == (9.5 * 1.05, 2022)

    def test_exempt_and_newer_rows_are_not_truncated(self, spark, trend):
        assert self.carried(spark, trend, 2021, exempt=F.lit(True)) == (9.5, 2021)
        assert self.carried(spark, trend, 2023) == (9.5, 2023)

    def test_trend_without_year_column_raises(self, spark, trend):
        with pytest.raises(ValueError, match="no 'year' column"):
            self.carried(spark, trend.drop("year"), 2021)


def test_balancing_allocates_residual_proportionally_and_increases_unknown_totals(
    spark,
):
    rows = [
        # Cells 1 and 2 share a row residual of 30, and a column total caps cell 2 at 5.
        (1, 40, "row", False, 100, 70),
        (2, 20, "row", False, 100, 70),
        (2, 20, "column", False, 15, 10),
        # Cell 3 is the sum of a known 50 and cell 4, and has no upper bound.
        (3, 45, "nested", True, None, 50),
        (4, 9, "nested", False, None, 50),
        (5, 7, "roomy", False, 100, 0),
        (6, 7, "overfull", False, 10, 11),
        # Cells 7 and 8 mirror cells 3 and 4, but a known total caps the unknown total at 54.
        (7, 45, "capped", True, None, 50),
        (7, 45, "cap", False, 60, 6),
        (8, 9, "capped", False, None, 50),
    ]
    role_schema = (
        "margin string, is_total boolean, known_total bigint, known_parts bigint"
    )
    flat_df = create_df(spark, f"cell bigint, estimate bigint, {role_schema}", rows)
    roles_agg = F.collect_list(F.struct(*flat_df.columns[2:])).alias("roles")
    assert collect_sorted_rows(
        balance_estimates(flat_df.groupBy("cell", "estimate").agg(roles_agg)).drop(
            "estimate"
        )
    ) == [
        (1, 0, 20, True),
        (2, 0, 5, True),
        (3, 50, 59, True),
        (4, 0, 9, True),
        (5, 0, 7, True),
        (6, 0, 0, False),
        (7, 50, 54, True),
        (8, 0, 4, True),
    ]


def test_regression_recovers_slopes_despite_group_offsets(spark):
    df = spark.range(200).selectExpr(
        "id % 4 as batch",
        "sin(id) + batch as a",
        "cos(3 * id) as b",
        "2 * a - b + 9 * batch as y",
    )
    assert cross_products(df, ["a", "b"], "y", ["batch"]).ridge(1e-9) == {
        "a": 2,
        "b": -1,
    }
    assert cross_products(df.limit(0), ["a", "b"], "y").ridge(1.0) == {"a": 0, "b": 0}
    collinear_df = df.withColumn("b", F.expr("3 * a + 1"))
    assert cross_products(collinear_df, ["a", "b"], "y", []).standardized() is None


@pytest.mark.parametrize("distinct", [1, 3, 5])
def test_assigns_one_cluster_per_distinct_point_up_to_k(spark, distinct):
    points_df = spark.range(40).selectExpr(
        "id", f"pow(10, least(id, {distinct - 1})) as x"
    )
    clustered_df = with_clusters(points_df, "id", ["x"], 5)
    clusters = collect_sorted_rows(
        clustered_df.select("cluster", "distance").distinct()
    )
    assert clusters == [(cluster_id, 0.0) for cluster_id in range(distinct)]


def test_hot_keys_are_salted_when_counted_in_many_partitions(strained_spark):
    session = strained_spark.newSession()
    session.conf.set(skew.MIN_HOT_ROWS_SETTING, "50")
    session.conf.set("spark.sql.shuffle.partitions", "23")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(3000).selectExpr("id", "if(id % 3 = 0, -1 - id % 2, id) as key")
    salted_df = skew.HotKeys.by_rows(df, ["key"]).scatter(df, "salt")
    assert (
        salted_df.groupBy("key", "salt").count().agg({"count": "max"}).first()[0] < 150
    )
