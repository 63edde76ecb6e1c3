"""Driving metrics from car telemetry: lap summaries, minisector speeds, gear usage and full-throttle runs."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    floor,
    least,
    lit,
    try_divide,
    when,
)

from lapledger.domain import CAR_KEY, ENTRY_KEY, LAP_KEY, QUALIFYING, SAMPLE_KEY
from lapledger.functions.numbers import finite
from lapledger.functions.racing import (
    FULL_THROTTLE,
    MAX_SPEED,
    MAX_THROTTLE,
    valid_gear,
)
from lapledger.functions.times import SECOND_US, minute_start
from lapledger.operators.groups import with_group_totals
from lapledger.operators.sequences import find_runs, with_previous_row
from lapledger.plans.feeds import (
    CHANNELS,
    LAP_BOUNDS,
    SAMPLE_SLICE_US,
    deduplicate_laps,
    in_session,
    join_samples_to_laps,
)
from lapledger.plans.lap_timing import get_best_laps
from lapledger.sources.tables import RawTables

# Maximum gap between samples that still counts as continuous telemetry.
MAX_SAMPLE_GAP_US = 10 * SECOND_US

MINISECTORS = 10


def summarise_laps(laps: DataFrame, samples: DataFrame) -> DataFrame:
    """Compute telemetry means and maxima per lap, keeping laps that have no samples."""
    lap_intervals = deduplicate_laps(laps, *LAP_BOUNDS)
    lap_stats = (
        join_samples_to_laps(samples, lap_intervals, *CHANNELS)
        .groupBy(LAP_KEY)
        .agg(
            count("*").alias("samples"),
            avg(finite("speed")).alias("mean_speed"),
            F.max(finite("speed")).alias("top_speed"),
            avg(finite("rpm")).alias("mean_rpm"),
            avg(finite("throttle")).alias("mean_throttle"),
            F.max("n_gear").alias("top_gear"),
        )
    )
    return (
        lap_intervals.select(LAP_KEY)
        .join(lap_stats, LAP_KEY, "left")
        .fillna({"samples": 0})
    )


def summarise_minutes(samples: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate telemetry per car and minute, including any ``extra_aggs``. Samples must already be deduplicated."""
    return samples.groupBy(
        *CAR_KEY, minute_start("sampled_at").alias("minute_start")
    ).agg(
        count("*").alias("samples"),
        count_if("brake").alias("braking_samples"),
        avg(finite("speed")).alias("mean_speed"),
        F.max(finite("speed")).alias("top_speed"),
        F.max(finite("rpm")).alias("top_rpm"),
        avg(finite("throttle")).alias("mean_throttle"),
        *extra_aggs,
    )


def compare_minisectors(laps: DataFrame, samples: DataFrame) -> DataFrame:
    """Compare each car's mean speed per minisector on its best qualifying lap with that minisector's fastest car."""
    is_in_range = col("speed").between(0, MAX_SPEED) & col("relative_distance").between(
        0, 1
    )
    best_laps = get_best_laps(laps.filter(in_session(QUALIFYING)), *LAP_BOUNDS)
    minisector = least(
        floor(MINISECTORS * col("relative_distance")) + 1, lit(MINISECTORS)
    )
    minisector_stats = (
        join_samples_to_laps(
            samples.filter(in_session(QUALIFYING) & is_in_range),
            best_laps,
            "speed",
            "relative_distance",
        )
        .groupBy(*ENTRY_KEY, minisector.cast("int").alias("minisector"))
        .agg(count("*").alias("samples"), avg("speed").alias("mean_speed"))
    )
    with_best_speed = with_group_totals(
        minisector_stats,
        ["weekend_id", "minisector"],
        F.max("mean_speed").alias("best_speed"),
    )
    speed_ratio = try_divide("mean_speed", "best_speed")
    return with_best_speed.select(
        *minisector_stats.columns, "best_speed", speed_ratio.alias("speed_ratio")
    )


def compute_time_in_gears(samples: DataFrame) -> DataFrame:
    """Compute the sample count, time in gear (until the next sample) and outgoing shifts per car and gear."""
    gear_samples = samples.select(*SAMPLE_KEY, valid_gear("n_gear").alias("n_gear"))
    time_delta_us = col("session_time_us") - col("previous.session_time_us")
    gear_delta = col("n_gear") - col("previous_n_gear")
    previous_gear = when(time_delta_us <= MAX_SAMPLE_GAP_US, col("previous.n_gear"))
    transitions = (
        with_previous_row(gear_samples, CAR_KEY, "session_time_us", SAMPLE_SLICE_US)
        .groupBy(*CAR_KEY, "n_gear", previous_gear.alias("previous_n_gear"))
        .agg(count("*").alias("steps"), F.sum(time_delta_us).alias("elapsed_us"))
    )
    # Attribute each transition's sample to the current gear, and its elapsed time and shift to the previous gear.
    is_current_gear = col("arrives")
    gear_stats = (
        transitions.withColumn("arrives", explode(lit([True, False])))
        .groupBy(
            *CAR_KEY,
            when(is_current_gear, col("n_gear"))
            .otherwise(col("previous_n_gear"))
            .alias("n_gear"),
        )
        .agg(
            F.sum(when(is_current_gear, col("steps")).otherwise(0)).alias("samples"),
            F.sum(when(~is_current_gear, col("elapsed_us")).otherwise(0)).alias(
                "time_us"
            ),
            F.sum(
                when(~is_current_gear & (gear_delta > 0), col("steps")).otherwise(0)
            ).alias("upshifts"),
            F.sum(
                when(~is_current_gear & (gear_delta < 0), col("steps")).otherwise(0)
            ).alias("downshifts"),
        )
        .filter(col("n_gear").isNotNull())
    )
    time_share = try_divide(
        "time_us", F.sum("time_us").over(Window.partitionBy(CAR_KEY))
    )
    return gear_stats.select(
        *CAR_KEY,
        "n_gear",
        "samples",
        "time_us",
        time_share.alias("time_share"),
        "upshifts",
        "downshifts",
    )


def find_full_throttle_runs(samples: DataFrame) -> DataFrame:
    """Find runs of at least two consecutive full-throttle samples in continuous telemetry."""
    runs = find_runs(
        samples,
        CAR_KEY,
        "session_time_us",
        col("throttle").between(FULL_THROTTLE, MAX_THROTTLE),
        max_step=MAX_SAMPLE_GAP_US,
        at_ends=col("speed"),
        peak_of=finite("speed"),
        slice_width=SAMPLE_SLICE_US,
    )
    return runs.filter(col("rows") >= 2).withColumnsRenamed(
        {
            "start": "start_us",
            "end": "end_us",
            "rows": "samples",
            "first": "entry_speed",
            "last": "exit_speed",
            "peak": "top_speed",
        }
    )


def lap_telemetry_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return speed, RPM, throttle and gear statistics for each lap."""
    raw = RawTables(spark, data_dir)
    return summarise_laps(raw.laps, raw.car_samples)


def minisector_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each car's qualifying speed per minisector, compared with the fastest car."""
    raw = RawTables(spark, data_dir)
    return compare_minisectors(raw.laps, raw.car_samples)


def gear_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gear usage statistics per car and session."""
    return compute_time_in_gears(RawTables(spark, data_dir).car_samples)


def full_throttle_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each full-throttle run with its entry, exit and top speeds."""
    return find_full_throttle_runs(RawTables(spark, data_dir).car_samples)
