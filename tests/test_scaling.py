"""Scalability tests for scan pruning, shuffle counts and data skew."""

import re
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from blotter.operators.joins import lookup_join
from blotter.operators.latest import deduplicate_by_key
from blotter.operators.merge import MergeRules, build_source_assignments, merge, upsert
from blotter.operators.partitions import repartition_for_write
from blotter.operators.sequences import collapse_runs
from blotter.plans import step_queries as steps
from blotter.quality import queries as quality
from blotter.reports import queries as reports
from blotter.scratch import (
    materialise,
    materialise_measured,
    persisted,
    get_scratch_root,
)
from blotter.settings import BROADCAST_BYTES, overridden
from tests.helpers import NO_COALESCING, get_physical_plan

ROWS = 90_000
NO_BROADCAST_CONF = {
    BROADCAST_BYTES: "1000",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def count_plan_nodes(df, node_name):
    return len(
        re.findall(rf"^\(\d+\) {node_name}\b", get_physical_plan(df), re.MULTILINE)
    )


def get_max_partition_rows(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.fixture
def skewed(spark):
    """Yield a skewed DataFrame in which every third row has key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    with overridden(spark, NO_COALESCING | NO_BROADCAST_CONF):
        yield spark.range(0, ROWS, 1, 8).select(
            key.alias("key"), F.col("id").alias("value")
        )


def test_borough_report_prunes_columns_and_pushes_down_filter(spark, sample_archive):
    plan = get_physical_plan(steps.borough_report(spark, sample_archive))
    assert "ReadSchema: struct<lsoa_name:string,last_outcome_category:string>" in plan
    assert "Not(EqualTo(last_outcome_category,null))" in plan


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (steps.cleansed_feed, 0),
        (quality.layer_reconciliation, 1),
        (quality.header_drift_check, 1),
        (quality.cut_damage_audit, 1),
        (quality.resent_file_detection, 2),
        (quality.bronze_column_profile, 2),
        (reports.crime_borough_crosstab, 1),
        (reports.approx_revision_wait_quantiles, 2),
        (reports.borough_monthly_trend, 3),
        (reports.top_streets_per_borough, 3),
    ],
)
def test_plan_has_one_scan_expected_shuffles_and_no_udfs(
    spark, sample_archive, query, shuffles
):
    result_df = query(spark, sample_archive)
    assert count_plan_nodes(result_df, "Scan parquet") == 1
    assert count_plan_nodes(result_df, "Exchange") == shuffles
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop", get_physical_plan(result_df)
    )


def test_lookup_join_broadcasts_only_below_size_threshold(spark, skewed):
    df = skewed.where("key > 0")
    small_lookup_df = spark.range(10).select(
        F.col("id").alias("key"), F.lit("x").alias("text")
    )
    large_lookup_df = small_lookup_df.withColumn("text", F.repeat("text", 200))
    assert count_plan_nodes(lookup_join(df, small_lookup_df, ["key"]), "Exchange") == 0
    assert (
        count_plan_nodes(lookup_join(df, large_lookup_df, ["key"]), "BroadcastExchange")
        == 0
    )


def test_upsert_avoids_skew_from_hot_target_key_and_null_keys(spark, skewed):
    key = F.when(F.col("id") < 100, F.col("id"))
    source_df = spark.range(0, ROWS // 2, 1, 8).select(
        key.alias("key"), F.lit(-1).alias("value")
    )
    assignments = build_source_assignments(["key", "value"])
    merged_df = upsert(skewed, source_df, MergeRules(["key"], assignments, assignments))
    assert merged_df.where("key = 0 AND value = -1").count() == ROWS // 3
    assert get_max_partition_rows(merged_df) < ROWS / 6


def test_small_merge_shuffles_only_changed_rows(spark, skewed):
    target_df = skewed.withColumns(
        {"part": F.lit("may"), "task": F.spark_partition_id()}
    )
    source_df = spark.sql("SELECT 1L AS key, 'june' AS part")
    merged_df = merge(
        target_df,
        source_df,
        MergeRules(["key"], build_source_assignments(["part"])),
        "part",
    ).rows
    counts_df = (
        merged_df.where("_action = 'kept'")
        .groupBy("task", F.spark_partition_id())
        .count()
    )
    assert (
        sorted(row["count"] for row in counts_df.collect())
        == [ROWS // 8 - 1] + [ROWS // 8] * 7
    )


def test_repartition_for_write_bounds_tasks_per_partition(spark, skewed):
    with overridden(spark, {"spark.sql.shuffle.partitions": "40"}):
        shuffled_df = skewed.withColumn("part", F.lit("may")).repartition("value")
        tasks = (
            repartition_for_write(shuffled_df, "part")
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert 4 <= len(tasks) <= 8 and sum(task["count"] for task in tasks) == ROWS


def test_deduplicates_within_partitions_before_shuffle(skewed):
    deduplicated_df = deduplicate_by_key(skewed, ["key"])
    assert re.search(r"row_number\(\), 1, Partial", get_physical_plan(deduplicated_df))
    assert deduplicated_df.count() == ROWS - ROWS // 3 + 1


def test_collapse_runs_distributes_hot_key_across_tasks(skewed):
    runs_df = collapse_runs(
        skewed.withColumn("step", F.col("value")), "key", ["step"], "value"
    )
    assert runs_df.agg(F.max("position")).first()[0] == ROWS // 3
    assert get_max_partition_rows(runs_df) < ROWS / 6


def test_task_retries_do_not_affect_rows_or_metrics(spark, warehouse):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("This failure is made up for the test")

    df = spark.range(0, ROWS, 1, 3).mapInArrow(fail_on_first_attempt, "id long")
    table = warehouse.table("silver", "numbers")
    assert table.create(df).table_rows == table.read().distinct().count() == ROWS
    materialised_df, metrics = materialise_measured(df, rows=F.count("*"))
    assert metrics["rows"] == materialised_df.count() == table.read().count() == ROWS


def test_materialise_uses_shared_checkpoint_dir(spark):
    materialise(spark.range(3))
    assert (
        spark.conf.get("spark.checkpoint.dir") in spark.sparkContext.getCheckpointDir()
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_only_outermost_persisted_block_unpersists(spark):
    df = spark.range(3)
    with persisted(df):
        with persisted(df):
            pass
        assert df.storageLevel.useMemory
    assert not df.storageLevel.useMemory
