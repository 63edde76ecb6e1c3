"""Head-to-head duels between teammates: observed counts, and expected wins at given skill levels.

A duel is a pair of cars in one lineup with different drivers and finishing positions. A driver whose level is higher
by ``level_diff`` wins with probability 1 / (1 + exp(-level_diff)) (the Bradley-Terry model). Small lineups are
aggregated once per teammate pair across all races. Large lineups avoid the self-join: wins are derived from ranks,
and expected wins from a histogram of levels.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    exp,
    explode,
    floor,
    inline,
    lit,
    signum,
    struct,
    when,
)

from lapledger.domain import LINEUP_KEY
from lapledger.operators.cleaning import union_by_name
from lapledger.operators.groups import with_group_totals, with_shared_rank
from lapledger.operators.joins import lookup_join
from lapledger.workspace import Folder, materialize

# Cubic interpolation distributes each level over four grid nodes with this spacing. The error in a win probability
# is below 0.00003 and favours neither driver.
_GRID_STEP = 0.25
_INTERPOLATION_NODES = (-1, 0, 1, 2)
# Up to this lineup size, there are fewer car pairs than grid node pairs.
_MAX_PAIRWISE_CARS = 8


class Duels:
    """Duel aggregates for cars with ``driver_ref`` and ``place``, materialized in a scratch directory for reuse."""

    def __init__(self, cars: DataFrame, scratch_dir: Folder) -> None:
        is_small = (count("*") <= _MAX_PAIRWISE_CARS).alias("is_small")
        # Force a sort-merge join: these rows compress so well that Spark might broadcast them based on file size.
        cars = materialize(
            with_group_totals(
                materialize(cars, scratch_dir).hint("merge"), LINEUP_KEY, is_small
            ),
            scratch_dir,
        )
        self._pairs = materialize(
            _aggregate_duels_by_pair(cars.filter("is_small")), scratch_dir
        )
        self._pools = materialize(
            _aggregate_duels_by_pool(cars.filter(~col("is_small"))), scratch_dir
        )
        self._has_pools = not self._pools.isEmpty()

    def records(self) -> DataFrame:
        """Return ``duels``, ``wins`` and solver inputs for each driver with at least one duel.

        ``due`` counts wins across all matchups covered by ``expectations``; ``own_meetings`` counts the matchups
        against the driver's own cars. ``home`` is the team with the most duels among the driver's teams, and
        ``at_home`` is the fraction of the driver's duels against other drivers with the same ``home``.
        """
        members = self._pools.filter("contested").withColumn(
            "team_ref", col("pool.team_ref")
        )
        driver_teams = union_by_name(
            *(
                df.select("team_ref", "driver_ref", "duels")
                for df in (members, self._pairs)
            )
        )
        driver_teams = with_group_totals(
            driver_teams, ["team_ref"], F.sum("duels").alias("team_duels")
        )
        home_team = F.max(struct("team_duels", "team_ref"))["team_ref"]
        home_teams = driver_teams.groupBy("driver_ref").agg(home_team.alias("home"))
        pairs = _join_driver_and_opponent(self._pairs, home_teams, "home")
        is_self_pair = col("driver_ref") == col("opponent")
        conditions = {
            "own_meetings": is_self_pair,
            "at_home": ~is_self_pair & (col("home") == col("other_home")),
        }
        pairs = pairs.withColumns(
            {
                name: when(condition, col("duels")).otherwise(0)
                for name, condition in conditions.items()
            }
        )
        members = lookup_join(members, home_teams, "driver_ref")
        members = with_group_totals(
            members, ["pool", "home"], F.sum("cars").alias("home_cars")
        )
        signed_cars = col("sign") * col("cars")
        members = members.withColumns(
            {
                "own_meetings": signed_cars * col("cars"),
                "at_home": signed_cars * (col("home_cars") - col("cars")),
            }
        )
        matchup_aggs = (F.sum(name).alias(name) for name in ("own_meetings", "at_home"))
        matchups = (
            union_by_name(members, pairs)
            .groupBy("driver_ref", "home")
            .agg(F.sum("wins").alias("due"), *matchup_aggs)
        )
        duel_aggs = (F.sum(name).cast("long").alias(name) for name in ("duels", "wins"))
        totals = (
            union_by_name(self._pools, self._pairs.filter(~is_self_pair))
            .groupBy("driver_ref")
            .agg(*duel_aggs)
        )
        drivers = totals.filter(col("duels") > 0).join(matchups, "driver_ref")
        return drivers.withColumn("at_home", col("at_home") / col("duels"))

    def expectations(self, levels: DataFrame) -> DataFrame:
        """Return each driver's ``expected`` wins and their ``variance``, given ``driver_ref`` and ``level``.

        Each driver's cars are interpolated onto the nearest grid nodes, and matchups are evaluated between nodes.
        The pairwise path uses the same interpolation, so a duel's contribution does not depend on lineup size.
        """
        moment_dfs = (
            [self._in_pairs(levels), self._in_pools(levels)]
            if self._has_pools
            else [self._in_pairs(levels)]
        )
        return _sum_moments(union_by_name(*moment_dfs), "driver_ref")

    def _in_pairs(self, levels: DataFrame) -> DataFrame:
        level_diff = (col("own.node") - col("other.node")) * _GRID_STEP
        return (
            _join_driver_and_opponent(self._pairs, levels, "level")
            .withColumn("own", explode(_lagrange_weights(col("level"), col("duels"))))
            .withColumn("other", explode(_lagrange_weights(col("other_level"), lit(1))))
            .select(
                "driver_ref",
                *win_moments(col("own.share") * col("other.share"), level_diff),
            )
        )

    def _in_pools(self, levels: DataFrame) -> DataFrame:
        members = self._pools.filter("contested").join(levels, "driver_ref")
        node_weights = members.select(
            "pool",
            "sign",
            "driver_ref",
            inline(_lagrange_weights(col("level"), col("cars"))),
        )
        histogram = node_weights.groupBy("pool", "node").agg(
            F.sum("share").alias("cars")
        )
        matchups = (
            histogram.groupBy("pool")
            .agg(collect_list(struct("node", "cars")).alias("nodes"))
            .withColumn("node", explode("nodes.node"))
            .withColumn("other", explode("nodes"))
            .select(
                "pool",
                "node",
                *win_moments(
                    col("other.cars"), (col("node") - col("other.node")) * _GRID_STEP
                ),
            )
        )
        weighted_moments = (
            (col("sign") * col("share") * col(name)).alias(name)
            for name in ("expected", "variance")
        )
        node_moments = lookup_join(
            node_weights, _sum_moments(matchups, "pool", "node"), ["pool", "node"]
        )
        return node_moments.select("driver_ref", *weighted_moments)


def win_moments(num_duels: Column, level_diff: Column) -> tuple[Column, Column]:
    """Return the ``expected`` wins and their ``variance`` for ``num_duels`` duels at a given level difference."""
    win_prob = 1 / (1 + exp(-level_diff))
    return (num_duels * win_prob).alias("expected"), (
        num_duels * win_prob / (1 + exp(level_diff))
    ).alias("variance")


def _aggregate_duels_by_pair(cars: DataFrame) -> DataFrame:
    """Aggregate ``duels`` and ``wins`` by team, driver and ``opponent`` across all races.

    Includes self-pairs so that the totals match those the contested pools would produce.
    """

    def is_contested(*pool_key: str) -> Column:
        pool_window = Window.partitionBy(*pool_key)
        return F.min("driver_ref").over(pool_window) != F.max("driver_ref").over(
            pool_window
        )

    opponents = cars.select(
        *LINEUP_KEY,
        col("driver_ref").alias("opponent"),
        col("place").alias("other_place"),
    )
    win = (1 + signum(col("other_place") - col("place"))) / 2
    return (
        cars.withColumns(
            {
                "has_rival": is_contested(*LINEUP_KEY),
                "shares_place": is_contested(*LINEUP_KEY, "place"),
            }
        )
        .join(opponents.hint("merge"), LINEUP_KEY)
        .filter(
            col("has_rival")
            & ~(col("shares_place") & (col("place") == col("other_place")))
        )
        .groupBy("team_ref", "driver_ref", "opponent")
        .agg(count("*").alias("duels"), F.sum(win).alias("wins"))
    )


def _join_driver_and_opponent(
    pairs: DataFrame, drivers: DataFrame, column: str
) -> DataFrame:
    """Join ``column`` from ``drivers`` for the driver, and again as ``other_<column>`` for the opponent."""
    drivers = drivers.select("driver_ref", column)
    return lookup_join(
        lookup_join(pairs, drivers, "driver_ref"),
        drivers.toDF("opponent", f"other_{column}"),
        "opponent",
    )


def _aggregate_duels_by_pool(cars: DataFrame) -> DataFrame:
    """Aggregate each lineup's duels by pool and driver using inclusion-exclusion.

    A *pool* is a group in which every car is matched against every car, with ties worth half a win. Duels are all
    matchups in the lineup, minus same-position and same-driver matchups, plus their intersection, which was subtracted
    twice. A single-driver pool is not ``contested``: its observed and expected wins are equal at any level.
    """
    pools = (
        struct(
            struct(
                *LINEUP_KEY,
                when(lit(by_place), col("place")).alias("place"),
                when(lit(by_driver), col("driver_ref")).alias("driver"),
            ).alias("pool"),
            lit(1 if by_place == by_driver else -1).alias("sign"),
        )
        for by_place in (False, True)
        for by_driver in (False, True)
    )
    is_contested = F.min("driver_ref") != F.max("driver_ref")
    wins = (col("size") + col("from_back") - col("from_front")) / 2
    return (
        cars.select("driver_ref", "place", inline(array(*pools)))
        .transform(
            with_group_totals,
            ["pool"],
            count("*").alias("size"),
            is_contested.alias("contested"),
        )
        .transform(with_shared_rank, ["pool"], "place", "from_front")
        .transform(with_shared_rank, ["pool"], "place", "from_back", highest_first=True)
        .groupBy("pool", "sign", "contested", "driver_ref")
        .agg(
            count("*").alias("cars"),
            (col("sign") * F.sum("size")).alias("duels"),
            (col("sign") * F.sum(wins)).alias("wins"),
        )
    )


def _lagrange_weights(level: Column, total_weight: Column) -> Column:
    """Return the grid nodes around ``level``, each with its Lagrange interpolation ``share`` of ``total_weight``."""
    lower_node = floor(level / _GRID_STEP)
    fraction = level / _GRID_STEP - lower_node

    def node_weight(node: int) -> Column:
        return math.prod(
            (
                (fraction - other) / (node - other)
                for other in _INTERPOLATION_NODES
                if other != node
            ),
            start=total_weight,
        )

    return array(
        *(
            struct((lower_node + node).alias("node"), node_weight(node).alias("share"))
            for node in _INTERPOLATION_NODES
        )
    )


def _sum_moments(df: DataFrame, *group_cols: str) -> DataFrame:
    return df.groupBy(*group_cols).agg(
        F.sum("expected").alias("expected"), F.sum("variance").alias("variance")
    )
