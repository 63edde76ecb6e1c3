"""Elo ratings of driver form, updated after each race within a series.

Each race depends on the previous ratings, so a series must be processed sequentially. To bound task
size, each series is split into batches (the ``leg`` column): either consecutive races with a limited
total number of entries, or a single oversized race. Batches run in order, with all series processed
in parallel at each step. A typical series fits in one batch.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, desc, floor, lit

from lapledger.domain import ROUND_KEY
from lapledger.functions.racing import place
from lapledger.functions.text import is_filled
from lapledger.operators.cleaning import union_by_name
from lapledger.operators.groups import get_latest_per_key, with_group_totals
from lapledger.plans.feeds import race_entries
from lapledger.sources.tables import RawTables
from lapledger.workspace import materialize

INITIAL_RATING = 1500.0
ELO_K_FACTOR = 32
ELO_SCALE = 400

ENTRIES_PER_BATCH = 1_000_000

_RACE_ORDER = ["season_year", "race_round", "weekend_id"]
_DRIVER_KEY = ["series_id", "driver_ref"]


def compute_elo_ratings(
    entries: DataFrame, leg_entries: int = ENTRIES_PER_BATCH
) -> DataFrame:
    """Return the score and the pre- and post-race ratings per race for each driver with a finishing position."""
    scores = materialize(
        _assign_race_batches(_compute_race_scores(entries), leg_entries),
        partition_by=["leg"],
    )
    num_batches = scores.agg(F.max("leg")).first()[0] or 1
    rated_batches, ratings = [], None
    for batch_id in range(1, num_batches + 1):
        batch_df = scores.where(col("leg") == batch_id)
        if rated_batches:
            ratings = _get_latest_ratings(ratings, rated_batches[-1])
            batch_df = batch_df.join(
                ratings.select(
                    *_DRIVER_KEY, col("rating_after").alias("rating_before")
                ),
                _DRIVER_KEY,
                "left",
            )
            batch_df = batch_df.fillna({"rating_before": INITIAL_RATING})
        else:
            batch_df = batch_df.withColumn("rating_before", lit(INITIAL_RATING))
        is_oversized = col("field") > leg_entries
        rated_df = _rate_multi_race_batches(batch_df.where(~is_oversized)).unionByName(
            _rate_single_race_batches(batch_df.where(is_oversized))
        )
        rated_batches.append(
            rated_df if batch_id == num_batches else materialize(rated_df)
        )
    return union_by_name(*rated_batches).select(
        "series_id",
        "weekend_id",
        "driver_ref",
        "score",
        "rating_before",
        "rating_after",
    )


def _compute_race_scores(entries: DataFrame) -> DataFrame:
    """Score each driver by the fraction of opponents they beat in the race, counting ties as half."""
    best_results = (
        entries.where(is_filled("driver_ref") & place("finish_position").isNotNull())
        .groupBy(*ROUND_KEY, "weekend_id", "driver_ref")
        .agg(F.min(place("finish_position")).alias("place"))
    )
    race_window = Window.partitionBy("weekend_id")
    num_behind = F.sum("count").over(race_window.orderBy(desc("place"))) - col("count")
    place_counts = (
        best_results.groupBy("weekend_id", "place")
        .count()
        .withColumns(
            {
                "field": F.sum("count").over(race_window),
                "beaten": num_behind + (col("count") - 1) / 2,
            }
        )
        .where(col("field") >= 2)
    )
    score = col("beaten") / (col("field") - 1)
    return best_results.join(place_counts, ["weekend_id", "place"]).select(
        *_DRIVER_KEY, *_RACE_ORDER, "field", score.alias("score")
    )


def _assign_race_batches(scores: DataFrame, leg_entries: int) -> DataFrame:
    series_window = Window.partitionBy("series_id")
    entries_before = F.sum("field").over(series_window.orderBy(_RACE_ORDER)) - col(
        "field"
    )
    races = (
        scores.select("series_id", *_RACE_ORDER, "field")
        .distinct()
        .withColumn("stretch", floor(entries_before / leg_entries))
        .withColumn(
            "leg",
            dense_rank().over(
                series_window.orderBy("stretch", col("field") > leg_entries)
            ),
        )
    )
    return scores.join(races.select("weekend_id", "leg"), "weekend_id")


def _get_latest_ratings(
    previous_df: DataFrame | None, rated_df: DataFrame
) -> DataFrame:
    updates = rated_df.select(*_DRIVER_KEY, *_RACE_ORDER, "rating_after")
    return materialize(
        get_latest_per_key(
            updates if previous_df is None else union_by_name(previous_df, updates),
            _DRIVER_KEY,
            _RACE_ORDER,
        )
    )


def _make_rating_updater():
    """Return an Elo update function that works on both Spark columns and NumPy arrays.

    A closure is serialized by value, so executors do not need this package installed.
    """

    def update_rating(rating, score, rating_sum, field_size):
        opponent_mean = (rating_sum - rating) / (field_size - 1)
        return rating + ELO_K_FACTOR * (
            score - 1 / (1 + 10.0 ** ((opponent_mean - rating) / ELO_SCALE))
        )

    return update_rating


def _rate_single_race_batches(df: DataFrame) -> DataFrame:
    """Rate batches of one oversized race. The update only needs the race's rating sum, so it stays distributed."""
    rating_after = _make_rating_updater()(
        *map(col, ("rating_before", "score", "field_total", "field"))
    )
    with_totals = with_group_totals(
        df, ["weekend_id"], F.sum("rating_before").alias("field_total")
    )
    return with_totals.select(*df.columns, rating_after.alias("rating_after"))


def _rate_multi_race_batches(df: DataFrame) -> DataFrame:
    """Rate batches of small races, processing each batch sequentially in a single task."""
    update_rating = _make_rating_updater()

    def rate_batch(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values([*_RACE_ORDER, "driver_ref"], ignore_index=True)
        driver_codes, driver_refs = pd.factorize(pdf["driver_ref"])
        ratings = np.empty(len(driver_refs))
        ratings[driver_codes] = pdf["rating_before"]
        scores = pdf["score"].to_numpy()
        before = np.empty(len(pdf))
        after = np.empty(len(pdf))
        race_starts = pdf.drop_duplicates("weekend_id").index
        for race in map(slice, race_starts, [*race_starts[1:], len(pdf)]):
            before[race] = race_ratings = ratings[driver_codes[race]]
            after[race] = ratings[driver_codes[race]] = update_rating(
                race_ratings, scores[race], race_ratings.sum(), len(race_ratings)
            )
        return pdf.assign(rating_before=before, rating_after=after)

    schema = df.withColumn("rating_after", col("rating_before")).schema
    return df.groupBy("series_id").applyInPandas(rate_batch, schema)


def driver_rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's Elo rating before and after every race."""
    raw = RawTables(spark, data_dir)
    return compute_elo_ratings(
        race_entries(
            raw.session_results, raw.race_schedule, "driver_ref", "finish_position"
        )
    )
