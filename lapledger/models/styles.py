"""Driving style clustering, using k-means on the throttle, brake and RPM features of each race drive."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit, stddev_pop

from lapledger.domain import ENTRY_KEY, RACE
from lapledger.functions.racing import FULL_THROTTLE, MAX_RPM, MAX_SPEED, MAX_THROTTLE
from lapledger.models.holdout import feature_vector
from lapledger.plans.feeds import deduplicate_samples, in_session
from lapledger.sources.tables import RawTables
from lapledger.workspace import materialize

NUM_STYLES = 4
MIN_SAMPLES = 50
FEATURES = ("mean_throttle", "full_throttle_share", "brake_share", "mean_rpm")

# A standard deviation below this is floating-point noise, so the feature is treated as constant.
_MIN_STDDEV = 1e-9


def extract_drive_features(samples: DataFrame) -> DataFrame:
    """Compute ``FEATURES`` for every race drive with at least ``MIN_SAMPLES`` valid samples."""
    is_valid = (
        col("speed").between(1, MAX_SPEED)
        & col("rpm").between(1, MAX_RPM)
        & col("throttle").between(0, MAX_THROTTLE)
        & col("brake").isNotNull()
    )
    return (
        deduplicate_samples(
            samples.filter(in_session(RACE) & is_valid), "rpm", "throttle", "brake"
        )
        .groupBy(ENTRY_KEY)
        .agg(
            count("*").alias("samples"),
            avg("throttle").alias("mean_throttle"),
            avg((col("throttle") >= FULL_THROTTLE).cast("int")).alias(
                "full_throttle_share"
            ),
            avg(col("brake").cast("int")).alias("brake_share"),
            avg("rpm").alias("mean_rpm"),
        )
        .filter(col("samples") >= MIN_SAMPLES)
        .drop("samples")
    )


def assign_styles(drives: DataFrame) -> DataFrame:
    """Add ``style``, each drive's k-means cluster ID, fitted on features scaled to unit variance."""
    drives = materialize(drives)
    stddevs = (
        drives.agg(*(stddev_pop(name).alias(name) for name in FEATURES))
        .first()
        .asDict()
    )
    scaled_features = [
        col(name) / stddev
        for name, stddev in stddevs.items()
        if stddev and stddev > _MIN_STDDEV
    ]
    if not scaled_features:
        return drives.withColumn("style", lit(0))
    features_df = drives.withColumn("features", feature_vector(*scaled_features))
    model = KMeans(
        k=NUM_STYLES, predictionCol="style", maxIter=100, tol=0.01, seed=0
    ).fit(features_df)
    return model.transform(features_df).drop("features")


def driving_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each race drive with its features and one of four style clusters."""
    return assign_styles(extract_drive_features(RawTables(spark, data_dir).car_samples))
