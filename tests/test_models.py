"""Tests for model performance on the held-out season and handling of dirty or missing input."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from lapledger.catalog import render_sql
from lapledger.models.gears import gear_model, predict_gears
from lapledger.models.lap_times import lap_time_model, predict_lap_times
from lapledger.models.podiums import podium_model, predict_podiums
from lapledger.models.styles import FEATURES, assign_styles, driving_style_clusters
from lapledger.plans.feeds import race_entries
from lapledger.sources.tables import RawTables
from tests.builders import SECOND_US, car, make_df, lap, make_reading, result, weekend
from tests.compare import assert_matches_sql, assert_rows, collect_rows


def read_model_report(spark, model_result, output_dir):
    model_result.save(output_dir)
    return spark.read.parquet(f"{output_dir}/report").first()


def get_race_entries(raw):
    columns = ("driver_ref", "team_ref", "grid_position", "finish_position")
    return race_entries(raw.session_results, raw.race_schedule, *columns)


def test_lap_time_model_beats_baseline(spark, large_dir, output):
    report = read_model_report(
        spark, predict_lap_times(RawTables(spark, large_dir)), output
    )
    assert report.held_out_rows > 3000
    assert report.median_error_us <= 0.9 * report.baseline_median_error_us


def test_podium_model_beats_baseline(spark, large_dir, output):
    report = read_model_report(
        spark, predict_podiums(get_race_entries(RawTables(spark, large_dir))), output
    )
    assert report.held_out_rows > 300
    assert report.mean_squared_error <= 0.9 * report.baseline_mean_squared_error


def test_gear_model_meets_accuracy_threshold(spark, sample_dir, output):
    raw = RawTables(spark, sample_dir)
    assert (
        read_model_report(
            spark, predict_gears(raw.car_samples, raw.race_schedule), output
        ).accuracy
        >= 0.9
    )


@pytest.mark.parametrize(
    ("query", "sql_name", "learned", "is_sound"),
    [
        (
            lap_time_model,
            "held_out_laps",
            ["predicted_us"],
            "predicted_us BETWEEN 1 AND 1e18",
        ),
        (
            podium_model,
            "held_out_cars",
            ["podium_probability"],
            "podium_probability BETWEEN 0 AND 1",
        ),
        (driving_style_clusters, "race_drives", ["style"], "style BETWEEN 0 AND 3"),
        (
            gear_model,
            "held_out_samples",
            ["predicted_gear", "filled_gear"],
            "predicted_gear BETWEEN 1 AND 8 AND filled_gear = IF(was_filled, predicted_gear, n_gear)",
        ),
    ],
)
def test_every_eligible_row_in_dirty_data_gets_valid_prediction(
    spark, rough_dir, query, sql_name, learned, is_sound
):
    predictions_df = query(spark, rough_dir)
    assert_matches_sql(
        predictions_df.where(is_sound).drop(*learned), render_sql(sql_name), rough_dir
    )


def test_podium_model_has_no_leakage_from_current_or_future_results(spark, sample_dir):
    entries_df = get_race_entries(RawTables(spark, sample_dir))
    race = (
        entries_df.where("season_year = 2023 AND month(event_date) >= 6")
        .orderBy("event_date")
        .first()
    )
    perturbed_position = when(col("event_date") >= race.event_date, "1").otherwise(
        col("finish_position")
    )
    original_df, perturbed_df = (
        predict_podiums(df)
        .predictions.where(col("weekend_id") == race.weekend_id)
        .drop("podium")
        for df in (
            entries_df,
            entries_df.withColumn("finish_position", perturbed_position),
        )
    )
    assert_rows(perturbed_df, collect_rows(original_df), tolerance=1e-6)


def test_lap_time_model_has_no_leakage_from_held_out_timings(spark, sample_dir):
    raw = RawTables(spark, sample_dir)
    original_predictions = collect_rows(
        predict_lap_times(raw).predictions.drop("lap_time_us")
    )
    scale_factor = when(col("season_year") >= 2023, 3).otherwise(1)
    scaled_columns = {
        name: col(name) * scale_factor
        for name in raw.laps.columns
        if name.endswith("_us")
    }
    raw.laps = (
        raw.laps.join(raw.race_schedule, "weekend_id")
        .withColumns(scaled_columns)
        .select(raw.laps.columns)
    )
    assert original_predictions
    assert_rows(
        predict_lap_times(raw).predictions.drop("lap_time_us"), original_predictions
    )


def test_models_use_fallback_without_training_seasons(spark, make_raw):
    data_dir = make_raw(
        race_schedule=[weekend(1)],
        session_results=[
            result(101, "1", 1, grid_position=math.nan),
            car(101, "1", "Q", q1_us=90 * SECOND_US, q2_us=0),
        ],
        laps=[lap(101, "1", 1)],
        car_samples=[
            make_reading(101, "1", 1, speed=400.0, rpm=9000.0),
            make_reading(101, "1", 2, speed=1e-300, rpm=1.0, n_gear=3),
        ],
    ).data_dir
    assert_rows(
        lap_time_model(spark, data_dir).select("predicted_us"), [(90.0 * SECOND_US,)]
    )
    assert_rows(
        podium_model(spark, data_dir).select("podium", "podium_probability"),
        [(True, 0.2)],
    )
    assert_rows(
        gear_model(spark, data_dir).select("predicted_gear", "filled_gear"),
        [(8, 8), (1, 3)],
    )


def test_driving_style_clusters_are_compact(spark, large_dir):
    drives_pdf = driving_style_clusters(spark, large_dir).toPandas()
    scaled_features = drives_pdf[list(FEATURES)] / drives_pdf[list(FEATURES)].std(
        ddof=0
    )
    centroids = scaled_features.groupby(drives_pdf["style"]).mean().to_numpy()
    squared_distances = ((scaled_features.to_numpy()[:, None] - centroids) ** 2).sum(
        axis=2
    )
    assert len(centroids) == 4
    assert (squared_distances.argmin(axis=1) == drives_pdf["style"]).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(drives_pdf)), drives_pdf["style"]].sum()
        <= 0.6 * scaled_features.size
    )


@pytest.mark.parametrize(
    ("revs", "styles"), [([], 0), ([9000.0] * 3, 1), ([9000.0, 9000.0, 12000.0], 2)]
)
def test_small_input_gets_one_cluster_per_distinct_feature_vector(spark, revs, styles):
    schema = ", ".join(f"{name} double" for name in FEATURES)
    drives_df = make_df(spark, schema, [(70.0, 0.5, 0.1, rpm) for rpm in revs])
    assert len(set(collect_rows(assign_styles(drives_df).select("style")))) == styles
