"""Test driver strength and Elo ratings against direct Python implementations of their definitions."""

import itertools
import logging
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from lapledger.catalog import render_sql
from lapledger.models.duels import Duels
from lapledger.models.form import driver_rating_history, compute_elo_ratings
from lapledger.models.strength import driver_strength, rate_drivers
from lapledger.plans.feeds import race_entries
from lapledger.workspace import Folder
from tests.builders import result, weekend
from tests.compare import assert_rows, database
from tests.costs import count_rows_read


def fetch_ranked_entries(data_dir):
    sql = f"""SELECT series_id, weekend_id, team_ref, driver_ref, place FROM ({render_sql("race_entries")})
        WHERE place IS NOT NULL AND driver_ref <> '' ORDER BY season_year, race_round, weekend_id"""
    return database(data_dir).execute(sql).fetchall()


def brute_force_strengths(data_dir):
    team_entries = defaultdict(list)
    for _, weekend_id, team, driver, place in fetch_ranked_entries(data_dir):
        if team:
            team_entries[weekend_id, team].append((driver, place))
    teammate_pairs = (
        pair
        for entries in team_entries.values()
        for pair in itertools.permutations(entries, 2)
    )
    win_counts = Counter(
        (a, b)
        for (a, place_a), (b, place_b) in teammate_pairs
        if a != b and place_a < place_b
    )
    drivers = sorted(set(itertools.chain(*win_counts)))
    wins = np.array([[win_counts[a, b] for b in drivers] for a in drivers])
    duels = wins + wins.T
    strengths = np.ones(len(drivers))
    for _ in range(50):
        win_probs = strengths[:, None] / np.add.outer(strengths, strengths)
        prior = strengths / (strengths + 1)
        gradient = wins.sum(1) + 5 - 10 * prior - (duels * win_probs).sum(1)
        weights = duels * win_probs * win_probs.T
        strengths *= np.exp(
            np.linalg.solve(
                np.diag(weights.sum(1) + 10 * prior * (1 - prior)) - weights, gradient
            )
        )
    assert np.abs(gradient).max() < 1e-6
    return zip(
        drivers,
        duels.sum(1).tolist(),
        wins.sum(1).tolist(),
        strengths.tolist(),
        strict=True,
    )


def brute_force_form(data_dir):
    ratings = defaultdict(lambda: 1500.0)
    for (series_id, weekend_id), entries in itertools.groupby(
        fetch_ranked_entries(data_dir), lambda row: row[:2]
    ):
        places = {
            driver: place
            for *_, driver, place in sorted(entries, key=lambda row: -row[-1])
        }
        old_ratings = {driver: ratings[series_id, driver] for driver in places}
        for driver, place in places.items():
            rivals = [rival for rival in places if rival != driver]
            if rivals:
                score = sum(
                    (places[rival] > place) + (places[rival] == place) / 2
                    for rival in rivals
                ) / len(rivals)
                rival_mean = sum(old_ratings[rival] for rival in rivals) / len(rivals)
                ratings[series_id, driver] += 32 * (
                    score - 1 / (1 + 10 ** ((rival_mean - old_ratings[driver]) / 400))
                )
                yield series_id, weekend_id, driver, score, old_ratings[
                    driver
                ], ratings[series_id, driver]


@pytest.fixture
def crowded(make_raw):
    """Build races of widely varying sizes, with tied positions and drivers who appear in multiple cars."""
    rng = random.Random(3)
    race_sizes = {101: 3, 102: 4, 103: 170, 104: 1, 105: 5, 106: 6, 201: 45, 202: 2}
    results = []
    for weekend_id, race_size in race_sizes.items():
        for driver_number in range(race_size):
            driver_index = rng.randrange(race_size + 2)
            place = rng.choice(["R", *range(driver_index + 1, driver_index + 8)])
            results.append(
                result(
                    weekend_id, str(driver_number), place, driver_ref=f"d{driver_index}"
                )
            )
    schedule = [
        weekend(weekend_id % 100, weekend_id // 100) for weekend_id in race_sizes
    ]
    return make_raw(race_schedule=schedule, session_results=results)


def get_race_entries(raw):
    return race_entries(
        raw.session_results,
        raw.race_schedule,
        "driver_ref",
        "team_ref",
        "finish_position",
    )


def test_strengths_match_brute_force(spark, rough_dir):
    assert_rows(
        driver_strength(spark, rough_dir),
        brute_force_strengths(rough_dir),
        tolerance=0.01,
    )


def test_strengths_match_brute_force_with_skewed_team_sizes(crowded):
    assert_rows(
        rate_drivers(get_race_entries(crowded)),
        brute_force_strengths(crowded.data_dir),
        tolerance=0.01,
    )


def test_strengths_match_brute_force_when_one_pair_dominates_duel_counts(make_raw):
    entries = [("a", 1)] * 700 + [("b", 2)] * 1000 + [("a", 3)] * 300
    results = [
        result(101, str(number), place, driver_ref=driver)
        for number, (driver, place) in enumerate(entries)
    ]
    results += [
        result(102, str(place), place, driver_ref="c" if place == 4 else "b")
        for place in range(1, 22)
    ]
    raw = make_raw(race_schedule=[weekend(1), weekend(2)], session_results=results)
    assert_rows(
        rate_drivers(get_race_entries(raw)),
        brute_force_strengths(raw.data_dir),
        tolerance=0.01,
    )


def test_strengths_converge_within_30_iterations_for_large_team(make_raw, caplog):
    team_size = 3000
    raw = make_raw(
        race_schedule=[weekend(1)],
        session_results=[result(101, str(n), n + 1) for n in range(team_size)],
    )
    with caplog.at_level(logging.INFO, "lapledger.models.strength"):
        ratings = rate_drivers(get_race_entries(raw)).orderBy("wins").collect()
    assert len(caplog.records) <= 30

    log_strengths = np.log([row.strength for row in ratings])
    win_probs = 1 / (1 + np.exp(-np.subtract.outer(log_strengths, log_strengths)))
    prior = 1 / (1 + np.exp(-log_strengths))
    gradient = np.arange(team_size) + 5 - 10 * prior - (win_probs.sum(1) - 0.5)
    weights = win_probs * win_probs.T
    newton_step = np.linalg.solve(
        np.diag(weights.sum(1) + 10 * prior * (1 - prior)) - weights, gradient
    )
    assert np.abs(newton_step).max() < 0.005


def test_iteration_does_not_rescan_every_race_of_teammate_pair(spark):
    driver_exprs = ("IF(id % 2 = 0, 'a', 'b') AS driver_ref", "id % 2 + 1 AS place")
    entries_df = spark.range(4000).selectExpr(
        "id DIV 2 AS weekend_id", "'red' AS team_ref", *driver_exprs
    )
    log_strengths_df = spark.createDataFrame(
        [("a", 0.0), ("b", 0.0)], "driver_ref string, level double"
    )
    with Folder.temporary(spark) as temp_dir:
        moments_df = Duels(entries_df, temp_dir).expectations(log_strengths_df)
        assert (
            count_rows_read(
                spark,
                lambda: assert_rows(
                    moments_df, [("a", 2000.0, 1000.0), ("b", 2000.0, 1000.0)]
                ),
            )
            < 100
        )


def test_rating_history_matches_brute_force(spark, rough_dir):
    assert_rows(driver_rating_history(spark, rough_dir), brute_force_form(rough_dir))


def test_elo_ratings_carry_over_across_batches_and_large_races(crowded):
    assert_rows(
        compute_elo_ratings(get_race_entries(crowded), leg_entries=8),
        brute_force_form(crowded.data_dir),
    )


@pytest.mark.parametrize("query", [driver_strength, driver_rating_history])
def test_driver_without_opponents_is_not_rated(spark, make_raw, query):
    raw = make_raw(race_schedule=[weekend(1)], session_results=[result(101, "1", 1)])
    assert_rows(query(spark, raw.data_dir), [])
