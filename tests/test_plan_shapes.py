"""Test the physical plan properties that queries need to scale to large data."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from lapledger.catalog import named_queries
from lapledger.operators.graphs import count_neighbours
from lapledger.operators.groups import with_group_totals
from tests.builders import lap, make_reading, weekend
from tests.costs import count_rows_read, collect_stage_metrics

LAZY_QUERIES = [
    name
    for name, query in named_queries().items()
    if query.__module__.startswith("lapledger.plans.")
]


@pytest.fixture(scope="module")
def large_spark(spark):
    """Return a session with automatic broadcast joins disabled, so every table is planned as if it were large."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def plan_of(large_spark, small_dir, capsys):
    def explain(query_name):
        named_queries()[query_name](large_spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_plan_has_no_bottleneck_operators(plan_of, name):
    assert not re.findall(
        "Cartesian|NestedLoop|BroadcastExchange|SinglePartition|EvalPython",
        plan_of(name),
    )


def test_with_group_totals_splits_skewed_key_across_tasks(large_spark):
    large_spark.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    large_spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    df = large_spark.range(0, 60_000, numPartitions=8).selectExpr(
        "IF(id % 3 > 0, 0, id) AS key", "hash(id) AS value"
    )
    totals_df = with_group_totals(df, ["key"], F.sum("value").alias("total"))
    assert (
        totals_df.withColumn("task", spark_partition_id())
        .toPandas()
        .query("key == 0")["task"]
        .nunique()
        >= 4
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("driver_championship")
    assert "EqualTo(session_code,R)" in plan
    assert "GreaterThan(race_round,0)" in plan
    assert "headshot_url" not in plan


@pytest.mark.parametrize(
    "name",
    ["lap_telemetry_summary", "gear_usage", "full_throttle_runs", "minisector_speeds"],
)
def test_samples_are_partially_aggregated_before_shuffle(plan_of, name):
    plan = plan_of(name)
    assert "partial_collect_set" in plan
    assert not re.search(r"hashpartitioning\([^)]*session_time_us", plan)
    assert "pos_x" not in plan


@pytest.fixture
def many_samples(make_raw):
    """Build two races, one in a held-out season, with 10,000 samples each and one sample per time slice."""
    channels = {"speed": 100.0, "rpm": 9000.0, "n_gear": 3}
    return make_raw(
        race_schedule=[weekend(1, season_year=2022), weekend(2)],
        laps=[lap(101, "1", 1)],
        weather_samples=[make_reading(101, "", 0)],
        car_samples=[
            make_reading(race, "1", 600 * n, **channels)
            for race in (101, 102)
            for n in range(10_000)
        ],
    )


def test_telemetry_run_with_reports_scans_samples_at_most_twice(spark, many_samples):
    assert (
        count_rows_read(
            spark,
            lambda: named_queries()["telemetry_run"](spark, many_samples.data_dir),
        )
        < 2.1 * 20_000
    )


def test_gear_model_shuffles_each_sample_once(spark, many_samples):
    stages = collect_stage_metrics(
        spark, lambda: named_queries()["gear_model"](spark, many_samples.data_dir)
    )
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 1.1 * 20_000


def test_count_neighbours_splits_large_overlapping_groups_across_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    candidates_df = session.range(1500).selectExpr(
        "id AS member", "explode(sequence(0, 11)) AS meeting"
    )
    members_df = candidates_df.where("meeting = 11 OR getbit(member, meeting) = 1")
    counts = []
    stages = collect_stage_metrics(
        session,
        lambda: counts.extend(
            count_neighbours(members_df, ["meeting"], "member").collect()
        ),
    )
    assert sorted(counts) == [(member, 1499) for member in range(1500)]
    assert max(stages, key=lambda stage: stage.shuffleWriteRecords()).numTasks() >= 8
