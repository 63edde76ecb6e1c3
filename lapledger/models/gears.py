"""Impute missing and invalid gear readings with a decision tree, since each gear has a fixed RPM-to-speed ratio."""

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, ceil, coalesce, col, floor, log

from lapledger.domain import SAMPLE_KEY
from lapledger.functions.racing import MAX_RPM, MAX_SPEED, TOP_GEAR, valid_gear
from lapledger.models.holdout import (
    FIRST_HELD_OUT_SEASON,
    PredictionResult,
    feature_vector,
    split_by_season,
)
from lapledger.operators.execution import build_id_prefilter
from lapledger.operators.joins import lookup_join
from lapledger.plans.calendar import filter_scheduled_races
from lapledger.plans.feeds import deduplicate_samples
from lapledger.sources.tables import RawTables
from lapledger.workspace import materialize, new_work_folder

# Readings are binned by RPM-to-speed ratio (1% steps) and speed (10 km/h steps).
_RATIO_STEPS = 100
_SPEED_STEP = 10


def predict_gears(
    samples: DataFrame,
    schedule: DataFrame,
    first_held_out_season: int = FIRST_HELD_OUT_SEASON,
) -> PredictionResult:
    """Predict the gear for held-out samples and impute it where the reading is missing or invalid.

    Training samples are counted per bin and gear in a single pass. The tree is then trained on the
    weighted bins, whose number is bounded regardless of input size.
    """
    # Split the weekends first so that each sample is shuffled only for the split it belongs to.
    race_splits = split_by_season(
        filter_scheduled_races(schedule), first_held_out_season
    )
    training, held_out = (_bin_samples(samples, races) for races in race_splits)
    features = feature_vector(col("ratio_cell"), col("speed_cell"))
    labelled = training.withColumn("label", valid_gear("n_gear")).filter(
        col("label").isNotNull()
    )
    bin_counts = materialize(
        labelled.groupBy("ratio_cell", "speed_cell", "label").count()
    )
    if bin_counts.isEmpty():
        predicted = held_out.withColumn(
            "prediction", ceil(col("speed_cell") * _SPEED_STEP * TOP_GEAR / MAX_SPEED)
        )
    else:
        tree = DecisionTreeClassifier(
            weightCol="count", impurity="entropy", maxDepth=6, maxBins=256, seed=0
        )
        model = tree.fit(bin_counts.withColumn("features", features))
        predicted = model.transform(held_out.withColumn("features", features))
    observed_gear = valid_gear("n_gear")
    predicted_gear = col("predicted_gear")
    predictions = predicted.select(
        *SAMPLE_KEY, "n_gear", col("prediction").cast("int").alias("predicted_gear")
    )
    return PredictionResult(
        predictions.withColumns(
            {
                "filled_gear": coalesce(observed_gear, predicted_gear),
                "was_filled": observed_gear.isNull(),
            }
        ),
        (avg((predicted_gear == observed_gear).cast("int")).alias("accuracy"),),
    )


def _bin_samples(samples: DataFrame, races: DataFrame) -> DataFrame:
    """Return deduplicated, in-range samples for the given weekends, with their ratio and speed bins."""
    speed, rpm = col("speed"), col("rpm")
    valid_samples = samples.filter(
        (speed > 0) & (speed <= MAX_SPEED) & (rpm > 0) & (rpm <= MAX_RPM)
    ).withColumns(
        {
            "ratio_cell": floor(_RATIO_STEPS * (log(rpm) - log(speed))),
            "speed_cell": ceil(speed / _SPEED_STEP),
        }
    )
    weekends = races.select("weekend_id")
    deduplicated = deduplicate_samples(
        build_id_prefilter(weekends)(valid_samples),
        "n_gear",
        "ratio_cell",
        "speed_cell",
    )
    return lookup_join(deduplicated, weekends, "weekend_id", "left_semi")


def gear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return gear predictions for the held-out seasons, with missing and invalid readings imputed."""
    raw = RawTables(spark, data_dir)
    return predict_gears(raw.car_samples, raw.race_schedule).save(
        new_work_folder(spark, "gear-model")
    )
