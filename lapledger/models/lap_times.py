"""Race lap time prediction, using a linear model of each lap's slowdown relative to qualifying."""

import math

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    coalesce,
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
)

from lapledger.domain import ENTRY_KEY, QUALIFYING, RACE
from lapledger.functions.numbers import positive
from lapledger.functions.racing import COMPOUNDS, known_compound
from lapledger.models.holdout import (
    FIRST_HELD_OUT_SEASON,
    PredictionResult,
    feature_vector,
    split_by_season,
)
from lapledger.operators.groups import with_group_totals
from lapledger.operators.joins import lookup_join
from lapledger.plans.calendar import filter_scheduled_races
from lapledger.plans.feeds import (
    deduplicate_laps,
    in_session,
    is_clean_lap,
    get_session_entries,
    with_weather,
)
from lapledger.plans.qualifying import SEGMENT_TIMES
from lapledger.sources.tables import RawTables
from lapledger.workspace import materialize, new_work_folder

# One floor per fit, as a fraction of lap time. Smaller residuals get equal weight. The last is normal lap time noise.
_RESIDUAL_FLOORS = (0.05, 0.003, 0.003)


def predict_lap_times(
    raw: RawTables, first_holdout_season: int = FIRST_HELD_OUT_SEASON
) -> PredictionResult:
    """Predict clean lap times in the holdout set. The baseline scales qualifying by the median training slowdown."""
    laps = materialize(_get_eligible_laps(raw))
    train_df, holdout_df = split_by_season(laps, first_holdout_season)
    start_offset = col("lap_end_us") - col("lap_number") * col("lap_time_us").cast(
        "double"
    )
    median_slowdown, median_offset = train_df.agg(
        percentile_approx("slowdown", 0.5), percentile_approx(start_offset, 0.5)
    ).first()
    baseline = col("quali_us") * math.exp(median_slowdown or 0)
    if median_slowdown is None:
        predictions = holdout_df.withColumn("predicted_us", baseline)
    else:
        # The actual lap end time would leak the target, so look up weather at the estimated end time.
        estimated_end = ((median_offset or 0) + col("lap_number") * baseline).try_cast(
            "bigint"
        )
        laps = with_weather(
            laps.withColumn("lap_end_us", estimated_end),
            raw.weather_samples,
            "rainfall",
        )
        train_df, holdout_df = split_by_season(
            materialize(laps).withColumn("features", _build_features()),
            first_holdout_season,
        )
        model = _fit_median_regression(train_df, median_slowdown)
        predicted_us = col("quali_us") * exp("prediction")
        predictions = model.transform(holdout_df).withColumn(
            "predicted_us", predicted_us
        )
    return PredictionResult(
        predictions.select(
            *ENTRY_KEY, "lap_number", "quali_us", "lap_time_us", "predicted_us"
        ),
        (
            _median_absolute_error(col("predicted_us")).alias("median_error_us"),
            _median_absolute_error(baseline).alias("baseline_median_error_us"),
        ),
    )


def _fit_median_regression(
    train_df: DataFrame, median_slowdown: float
) -> LinearRegressionModel:
    """Approximate median regression using iteratively reweighted least squares (IRLS).

    Initial weights come from residuals against the median slowdown, so timing outliers cannot distort the first fit.
    """
    estimator = LinearRegression(
        labelCol="slowdown", weightCol="weight", solver="normal", regParam=1e-5
    )
    predictions = train_df.withColumn("prediction", lit(median_slowdown))
    for residual_floor in _RESIDUAL_FLOORS:
        residual = greatest(
            F.abs(col("slowdown") - col("prediction")), lit(residual_floor)
        )
        model = estimator.fit(
            predictions.select("features", "slowdown", (1 / residual).alias("weight"))
        )
        predictions = model.transform(train_df)
    return model


def _get_eligible_laps(raw: RawTables) -> DataFrame:
    """Return clean race laps of cars with a qualifying time. ``slowdown`` is log(lap time / qualifying time)."""
    best_time = least(*map(positive, SEGMENT_TIMES)).alias("quali_us")
    quali_times = (
        get_session_entries(raw.session_results, QUALIFYING, *SEGMENT_TIMES)
        .select(*ENTRY_KEY, best_time)
        .dropna()
    )
    field_median = percentile_approx("quali_us", 0.5).alias("field_quali_us")
    qualifying_rain = (
        raw.weather_samples.filter(in_session(QUALIFYING))
        .select("weekend_id", "session_time_us", "rainfall")
        .distinct()
        .groupBy("weekend_id")
        .agg(avg(col("rainfall").cast("int")).alias("qualifying_rain"))
    )
    seasons = filter_scheduled_races(raw.race_schedule).select(
        "weekend_id", "season_year"
    )
    clean_laps = raw.laps.filter(in_session(RACE) & is_clean_lap())
    return (
        deduplicate_laps(
            clean_laps, "lap_time_us", "lap_end_us", "compound", "tyre_life"
        )
        .join(with_group_totals(quali_times, ["weekend_id"], field_median), ENTRY_KEY)
        .transform(
            lookup_join,
            seasons.join(qualifying_rain, "weekend_id", "left"),
            "weekend_id",
        )
        .withColumn("slowdown", log(col("lap_time_us") / col("quali_us")))
    )


def _build_features() -> Column:
    """Build features for race and qualifying rain, qualifying gap, fuel burn, and per-compound pace and wear."""
    tyre_age = _log_compress(col("tyre_life"), 30)
    compound_flags = [
        (known_compound("compound") == compound).cast("int") for compound in COMPOUNDS
    ]
    on_rain_tyres = known_compound("compound").isin("INTERMEDIATE", "WET")
    return feature_vector(
        coalesce("rainfall", on_rain_tyres),
        col("qualifying_rain"),
        col("qualifying_rain") ** 4,
        _log_compress(log(col("quali_us") / col("field_quali_us")), 0.01),
        _log_compress(col("lap_number"), 30),
        tyre_age,
        *compound_flags,
        *(flag * tyre_age for flag in compound_flags),
    )


def _log_compress(value: Column, scale: float) -> Column:
    """Dampen outliers with an asinh transform, which is roughly linear up to ``scale`` and logarithmic beyond it."""
    return asinh(value / scale)


def _median_absolute_error(prediction: Column) -> Column:
    return percentile_approx(F.abs(prediction - col("lap_time_us")), 0.5)


def lap_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual times for the latest season's clean race laps."""
    return predict_lap_times(RawTables(spark, data_dir)).save(
        new_work_folder(spark, "lap-time-model")
    )
