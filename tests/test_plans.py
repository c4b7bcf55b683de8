"""Test that physical plans scale to large, skewed input."""

import re

import pytest
from pyspark.sql import functions as F

from gainsmith.operators.joins import skew_safe_join
from gainsmith.operators.running import (
    GROUP_ROWS_SETTING,
    WindowFrame,
    window_max,
    window_sum,
    apply_per_group,
)
from gainsmith.plans.catalog import discover_queries
from gainsmith.workspace import get_task_count
from tests.made_up import stated, make_trade, write_data_folder

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def final_plan(capsys):
    def get_final_plan(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


@pytest.mark.parametrize(
    "name",
    [
        "attribute_gains",
        "conservation_check",
        "fifo_lot_gains",
        "long_term_full_residual_matches",
        "loss_sales_rebought",
        "match_coverage",
        "off_market_trades",
        "sample_gains_for_review",
        "suggest_symbol_matches",
        "tax_by_period",
        "tax_by_scenario",
        "tax_whole_year",
    ],
)
def test_scans_tradebook_once_using_native_operators(
    spark, settings, data_root, final_plan, name
):
    with settings(NO_BROADCAST):
        plan = final_plan(discover_queries()[name](spark, f"{data_root}/sf0.001"))
    assert len(re.findall(r"FileScan parquet \[[^\]]*trade_type", plan)) == 1
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition|Broadcast", plan)


def test_matching_pushes_down_sell_filter_and_prunes_columns(
    spark, settings, awkward_dir, final_plan
):
    with settings({"spark.sql.maxMetadataStringLength": "1000"}):
        plan = final_plan(discover_queries()["attribute_gains"](spark, awkward_dir))
    assert "EqualTo(trade_type,sell)" in plan and "received_at" not in plan


def test_lot_matching_prunes_order_id_and_deduplicates_before_shuffle(
    spark, settings, awkward_dir, final_plan
):
    with settings({"spark.sql.maxMetadataStringLength": "1000"}):
        plan = final_plan(discover_queries()["fifo_tax_comparison"](spark, awkward_dir))
    assert "order_id" not in plan and re.search(
        r"WindowGroupLimit \[trade_id.* Partial", plan
    )


@pytest.mark.parametrize("name", ["top_gains_and_losses", "sample_gains_for_review"])
def test_rank_limits_apply_before_shuffle(spark, awkward_dir, final_plan, name):
    assert re.search(
        "WindowGroupLimit .* Partial",
        final_plan(discover_queries()[name](spark, awkward_dir)),
    )


def test_match_fan_out_is_balanced_across_partitions(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path,
        tradebook=[make_trade("A", "sell", "2024-06-03", 1, 100)],
        short_term_statement=[stated("A", 1, 1, 30)] * 3000,
        long_term_statement=[stated("A", 1, 1, 70)] * 2000,
    )
    gains_df = discover_queries()["attribute_gains"](spark, data_dir)
    partition_sizes = [
        count for _, count in gains_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 6_003_000 and max(
        partition_sizes
    ) <= 1.01 * 6_000_000 / get_task_count(spark)


def test_split_and_unsplit_groups_read_only_their_own_rows(
    spark, settings, records_read
):
    df = spark.range(9000).selectExpr("if(id < 3000, 0, id) AS key")
    with settings({GROUP_ROWS_SETTING: "100"}):
        result_df = apply_per_group(df, ["key"], lambda df, _: df)
    assert records_read(result_df.collect) == 9000


def test_join_between_aggregations_splits_skewed_key(spark, settings, final_plan):
    df = spark.range(0, 90_000, numPartitions=9).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    skew_conf = {
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    }
    with settings(NO_BROADCAST | skew_conf):
        joined_df = skew_safe_join(df, df.groupBy("key").count(), ["key"])
        plan = final_plan(
            joined_df.groupBy("key")
            .agg(F.max("value"), F.max("count").alias("n"))
            .filter("n > 1")
        )
    assert "skew=true" in plan


def test_default_threshold_splits_only_straggler_groups(spark):
    df = spark.range(3).selectExpr("id AS key")
    sizing_df = spark.range(4_000_000).selectExpr(
        "if(id < 2000000, 0, if(id < 2500000, 1, id)) AS key"
    )

    def add_split_flag(df, groups):
        return df.withColumn("is_split", F.lit(groups.blocks > 0))

    assert dict(apply_per_group(df, ["key"], add_split_flag, sizing_df).collect()) == {
        0: True,
        1: False,
        2: False,
    }


def test_skewed_group_is_split_across_tasks(spark, settings):
    df = spark.range(60_000).selectExpr("if(id < 20000, NULL, id) AS key", "id")

    def add_window_columns(df, groups):
        aggregates = {
            "place": window_sum(F.lit(1)),
            "left": window_sum(F.lit(1), WindowFrame.LATER),
            "top": window_max(F.col("id"), WindowFrame.ALL),
        }
        return (
            groups.ordered(df, "id")
            .with_totals(**aggregates)
            .rows.withColumn("task", F.spark_partition_id())
        )

    with settings({GROUP_ROWS_SETTING: "2500"}):
        hot_key_rows = [
            row
            for row in apply_per_group(df, ["key"], add_window_columns).collect()
            if row.key is None
        ]
    assert all(
        (row.place, row.left or 0, row.top) == (row.id + 1, 19_999 - row.id, 19_999)
        for row in hot_key_rows
    )
    partition_ids = [row.task for row in hot_key_rows]
    assert (
        len(partition_ids) == 20_000
        and max(map(partition_ids.count, set(partition_ids))) < 5000
    )
