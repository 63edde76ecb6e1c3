"""Time-based holdout evaluation: models are trained on earlier seasons and evaluated on the latest."""

import logging
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, zeroifnull

from lapledger.sinks.loads import write_table

FIRST_HELD_OUT_SEASON = 2023

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PredictionResult:
    """Predictions for the held-out seasons, and the aggregate expressions for their evaluation metrics."""

    predictions: DataFrame
    measures: tuple[Column, ...]

    def save(self, output_dir: str) -> DataFrame:
        """Write the ``predictions`` and ``report`` tables, log the report, and return the predictions."""
        predictions = write_table(self.predictions, output_dir, "predictions")
        report = write_table(
            predictions.agg(count("*").alias("held_out_rows"), *self.measures),
            output_dir,
            "report",
        )
        _log.info("held-out report in %s: %s", output_dir, report.first().asDict())
        return predictions


def split_by_season(
    df: DataFrame, first_held_out_season: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows into a training set (before ``first_held_out_season``) and a held-out set."""
    is_training = col("season_year") < first_held_out_season
    return df.filter(is_training), df.filter(~is_training)


def feature_vector(*features: Column) -> Column:
    """Assemble numeric and boolean columns into an MLlib vector, replacing nulls with 0."""
    return array_to_vector(
        array(*(zeroifnull(feature.cast("double")) for feature in features))
    )
