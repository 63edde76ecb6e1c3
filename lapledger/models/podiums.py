"""Podium probability prediction, using logistic regression on grid position, field size and prior form."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    log,
    log1p,
    when,
)

from lapledger.domain import ENTRY_KEY
from lapledger.functions.numbers import finite, positive
from lapledger.functions.racing import PODIUM_PLACES, place
from lapledger.functions.text import is_filled
from lapledger.models.holdout import (
    FIRST_HELD_OUT_SEASON,
    PredictionResult,
    feature_vector,
    split_by_season,
)
from lapledger.operators.groups import with_group_totals
from lapledger.plans.feeds import race_entries
from lapledger.sources.tables import RawTables
from lapledger.workspace import materialize, new_work_folder

# Smooth form with a prior of one podium in five races, so that short histories carry little weight.
_PRIOR_PODIUMS = 1
_PRIOR_MISSES = 4


def predict_podiums(
    entries: DataFrame, first_holdout_season: int = FIRST_HELD_OUT_SEASON
) -> PredictionResult:
    """Predict podium probabilities for the holdout set. The baseline gives every car the training podium rate."""
    features_df = materialize(_with_form_features(entries)).withColumn(
        "features", _build_feature_vector()
    )
    train_df, holdout_df = split_by_season(features_df, first_holdout_season)
    label = col("podium").cast("double")
    podiums, starts = train_df.agg(count_if("podium"), count("*")).first()
    base_rate = (
        podiums / starts
        if starts
        else _PRIOR_PODIUMS / (_PRIOR_PODIUMS + _PRIOR_MISSES)
    )
    probability = lit(base_rate)
    if 0 < podiums < starts:
        model = LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-4).fit(
            train_df.withColumn("label", label)
        )
        holdout_df = model.transform(holdout_df)
        probability = vector_to_array(col("probability"))[1]
    return PredictionResult(
        holdout_df.select(
            *ENTRY_KEY,
            "grid_position",
            "podium",
            probability.alias("podium_probability")
        ),
        (
            avg((col("podium_probability") - label) ** 2).alias("mean_squared_error"),
            avg((base_rate - label) ** 2).alias("baseline_mean_squared_error"),
        ),
    )


def _with_form_features(entries: DataFrame) -> DataFrame:
    is_podium = coalesce(place("finish_position").between(1, PODIUM_PLACES), lit(False))
    results = entries.select(
        *ENTRY_KEY,
        "season_year",
        "event_date",
        "driver_ref",
        "team_ref",
        "grid_position",
        is_podium.alias("podium")
    )
    return (
        with_group_totals(results, ["weekend_id"], count("*").alias("field"))
        .join(
            _compute_prior_form(results, "driver_ref", "driver_form"),
            ["driver_ref", "event_date"],
            "left",
        )
        .join(
            _compute_prior_form(results, "team_ref", "team_form"),
            ["team_ref", "event_date"],
            "left",
        )
    )


def _compute_prior_form(
    results: DataFrame, entrant_col: str, output_col: str
) -> DataFrame:
    """Compute podium log odds over all earlier dates, relative to the prior, for each entrant and race date."""
    daily_counts = (
        results.filter(is_filled(entrant_col) & col("event_date").isNotNull())
        .groupBy(entrant_col, "event_date")
        .agg(
            count_if("podium").alias("podiums"),
            count_if(~col("podium")).alias("misses"),
        )
    )
    window = (
        Window.partitionBy(entrant_col)
        .orderBy("event_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    podiums = F.sum("podiums").over(window)
    misses = F.sum("misses").over(window)
    form = log1p(podiums / _PRIOR_PODIUMS) - log1p(misses / _PRIOR_MISSES)
    return daily_counts.select(entrant_col, "event_date", form.alias(output_col))


def _build_feature_vector() -> Column:
    """Build the feature vector, treating pit lane starts as last and imputing unknown grid positions as mid-grid."""
    grid = finite("grid_position")
    slot = when(grid.isNull(), (col("field") + 1) / 2).otherwise(
        least(positive(grid), "field")
    )
    return feature_vector(
        log(slot),
        slot <= PODIUM_PLACES,
        grid.isNull(),
        log("field"),
        col("driver_form"),
        col("team_form"),
    )


def podium_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each car's podium probability and actual outcome for the latest season."""
    raw = RawTables(spark, data_dir)
    columns = ("driver_ref", "team_ref", "grid_position", "finish_position")
    predictions = predict_podiums(
        race_entries(raw.session_results, raw.race_schedule, *columns)
    )
    return predictions.save(new_work_folder(spark, "podium-model"))
