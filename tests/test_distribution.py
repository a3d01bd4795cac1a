"""Tests for operators that mitigate data skew and avoid single-task bottlenecks."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id

from versekin.operators.catalog import resolve_display_names
from versekin.operators.ordering import number_rows, number_within, top_k
from versekin.operators.sampling import draw_sample
from versekin.operators.shuffles import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    fan_out_join,
    spread,
    filter_by_ids,
)
from versekin.sources.tables import write_table

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def get_executed_plan(df, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out.partition("== Initial Plan ==")[0]


def test_skew_join_splits_hot_key_between_two_aggregations(spark, configure, capsys):
    configure(NO_BROADCAST)
    configure({"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k"})
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"})
    songs_df = spark.range(100).selectExpr(
        "id AS song_id", "'A' AS artist", "string(id) AS song"
    )
    requests_df = spark.range(40000).selectExpr(
        "id", "'A - ' || if(id > 99, 0, id) AS display_name"
    )
    totals_df = (
        resolve_display_names(requests_df, songs_df)
        .groupBy("display_name")
        .agg(F.sum("id"))
    )
    assert "skew=true" in get_executed_plan(totals_df, capsys)


def test_join_key_skewed_on_both_sides_is_partitioned_by_output_size(spark):
    left_df = spark.range(300).selectExpr("id AS request", "greatest(id, 290) AS key")
    right_df = spark.range(300).selectExpr("id AS entry", "greatest(id, 290) AS key")
    output_sizes_df = left_df.groupBy("key").agg(
        (F.count("*") * F.count("*")).alias("n_rows")
    )
    joined_df = fan_out_join(
        left_df, right_df, "key", output_sizes_df, rows_per_task=4000
    )
    actual = joined_df.withColumn("task", spark_partition_id()).toPandas()
    assert (
        len(actual) == len(actual.drop_duplicates(["request", "entry"])) == 291**2 + 9
    )
    assert actual.task.value_counts(normalize=True).max() < 0.25


def test_top_k_applies_group_limit_before_shuffle(spark, capsys):
    df = spark.range(100).withColumn("key", col("id") % 2)
    plan = get_executed_plan(top_k(df, ["key"], ["id"], 3), capsys)
    assert re.search(r"Exchange.*WindowGroupLimit[^\n]*Partial", plan, re.DOTALL)


@pytest.mark.parametrize(
    "size, broadcast", [(5, True), (MAX_BROADCAST_ROWS + 1, False)]
)
def test_only_small_tables_are_broadcast(spark, configure, capsys, size, broadcast):
    configure(NO_BROADCAST)
    joined_df = spark.range(9).join(broadcast_if_small(spark.range(5), size), "id")
    assert ("BroadcastHashJoin" in get_executed_plan(joined_df, capsys)) == broadcast


@pytest.mark.parametrize("count, pushed_down", [(20, True), (2000, False)])
def test_small_id_filter_is_pushed_down_to_scan(
    spark, tmp_path, capsys, count, pushed_down
):
    filtered_df = filter_by_ids(
        write_table(spark.range(5000), str(tmp_path), "t"), spark.range(count), count
    )
    assert (
        "PushedFilters: [In(id" in get_executed_plan(filtered_df, capsys)
    ) == pushed_down
    assert filtered_df.count() == count


def test_scan_with_enough_partitions_is_not_repartitioned(spark):
    partitioned_df = spark.range(99, numPartitions=50)
    single_partition_df = spark.range(99, numPartitions=1)
    assert spread(partitioned_df, "id") is partitioned_df
    assert (
        spread(single_partition_df, "id").rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )


def test_row_numbers_are_consecutive_across_partitions_and_within_skewed_groups(
    spark, configure
):
    configure(NO_COALESCING)
    df = spark.range(300).selectExpr("id", "greatest(id div 50, 3) AS key")
    numbered_df = number_rows(df, [desc("id")], "n")
    assert numbered_df.rdd.getNumPartitions() > 1
    assert [row.n for row in numbered_df.orderBy("id").collect()] == list(
        range(300, 0, -1)
    )
    numbered_by_key = number_within(df, ["key"], ["id"], "n").orderBy("id").collect()
    assert [row.n for row in numbered_by_key] == [
        *range(1, 201),
        *range(1, 51),
        *range(1, 51),
    ]


@pytest.mark.parametrize(
    "size, seed", [(1, 42), (7, 1), (10000, 42), (19999, 3), (25000, 42)]
)
def test_sample_selects_rows_with_lowest_hashes(spark, size, seed):
    sample_df = draw_sample(spark.range(20000), "id", size, seed)
    ids_by_hash = sorted(
        range(20000), key=lambda i: hashlib.md5(f"{seed}:{i}".encode()).hexdigest()
    )
    assert sorted(row.id for row in sample_df.collect()) == sorted(ids_by_hash[:size])
