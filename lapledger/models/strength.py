"""Driver strength ratings on a common scale, from head-to-head results against teammates in the same car.

Uses the Bradley-Terry model: a driver of strength s beats one of strength t with probability s / (s + t).
A prior gives every driver a few wins and losses against strength 1, which makes the solution unique.
Log strengths (the ``level`` column) are fitted by approximate Newton steps that combine a per-driver
update with a per-team correction. The correction keeps the iteration count low regardless of team size.
"""

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    sort_array,
    struct,
)

from lapledger.domain import LINEUP_KEY
from lapledger.functions.racing import place
from lapledger.functions.text import is_filled
from lapledger.models.duels import Duels, win_moments
from lapledger.operators.joins import lookup_join
from lapledger.plans.feeds import race_entries
from lapledger.session import propagate_import_path
from lapledger.sources.tables import RawTables
from lapledger.workspace import Folder, materialize

PRIOR_DUELS = 10
# Convergence threshold on the largest Newton step. Set well below 1% because the step only estimates the error.
TOLERANCE = 3e-4

_BALANCING_ROUNDS = 8
# Limit on the total number of matrix elements in one batched solve.
_MAX_CELLS_PER_SOLVE = 1 << 20

_log = logging.getLogger(__name__)


def rate_drivers(entries: DataFrame) -> DataFrame:
    """Return the duel count, wins and strength of every driver who has finished ahead of or behind a teammate."""
    results = entries.select(
        *LINEUP_KEY, "driver_ref", place("finish_position").alias("place")
    ).filter(col("place").isNotNull() & is_filled("driver_ref") & is_filled("team_ref"))
    propagate_import_path(entries.sparkSession)
    with Folder.temporary(entries.sparkSession) as temp_dir:
        fitted = _fit_strengths(Duels(results, temp_dir), temp_dir)
        return materialize(
            fitted.select("driver_ref", "duels", "wins", exp("level").alias("strength"))
        )


def _fit_strengths(duels: Duels, temp_dir: Folder) -> DataFrame:
    """Update log strengths until the largest Newton step is within ``TOLERANCE``."""
    state = duels.records().withColumns(
        dict.fromkeys(("level", "step", "surplus", "newton"), lit(0.0))
    )
    state = materialize(state, temp_dir)
    step = col("step")
    gradient = col("surplus")
    newton = col("newton")
    gradient_delta = col("earlier_surplus") - gradient
    newton_delta = col("earlier_newton") - newton
    products = {
        "step_surplus": step * gradient,
        "step_relief": step * gradient_delta,
        "newton_surplus": newton * gradient,
        "newton_relief": newton * gradient_delta,
        "turn_surplus": newton_delta * gradient,
        "turn_relief": newton_delta * gradient_delta,
    }
    while True:
        state = materialize(
            _with_newton_step(
                materialize(_compute_gradient_and_curvature(state, duels), temp_dir)
            ),
            temp_dir,
        )
        dot_products = (
            F.sum(product).alias(name) for name, product in products.items()
        )
        stats = state.agg(F.max(F.abs(newton)).alias("longest"), *dot_products).first()
        _log.info("the longest step left is %s", stats.longest)
        if stats.longest is None or not stats.longest > TOLERANCE:
            return state
        newton_coef, delta_coef, step_coef = _compute_bfgs_coefficients(stats)
        bound = 1 + F.abs("level") / 2
        update = greatest(
            -bound,
            least(
                bound,
                newton_coef * newton + delta_coef * newton_delta + step_coef * step,
            ),
        )
        state = state.withColumns({"step": update, "level": col("level") + update})


def _compute_bfgs_coefficients(stats: Row) -> tuple[float, float, float]:
    """Return L-BFGS (history size 1) coefficients for the Newton step, its last change and the previous step."""
    if stats.step_relief <= 0:
        return 1.0, 0.0, 0.0
    alpha = stats.step_surplus / stats.step_relief
    if alpha < -0.5:
        # The previous step overshot by more than a factor of two, so backtrack along it.
        return 0.0, 0.0, alpha
    if stats.turn_relief <= 0:
        return 1.0, 0.0, 0.0
    scale = min(2.0, max(0.3, stats.step_relief / stats.turn_relief))
    step_coef = (
        alpha
        + scale * (alpha * stats.turn_relief - stats.newton_relief) / stats.step_relief
    )
    slope = (
        scale * (stats.newton_surplus - alpha * stats.turn_surplus)
        + step_coef * stats.step_surplus
    )
    return (scale, -scale * alpha, step_coef) if slope > 0 else (scale, 0.0, 0.0)


def _compute_gradient_and_curvature(state: DataFrame, duels: Duels) -> DataFrame:
    """Compute each driver's gradient and curvature at the current log strengths, including the prior.

    The gradient (``surplus``) is actual minus expected wins. The curvature is its variance, split into
    ``coupled`` (opponents with the same ``home`` team) and ``anchored`` (other opponents and the prior).
    """
    prior_expected, prior_variance = win_moments(lit(PRIOR_DUELS), col("level"))
    variance = greatest(col("variance") - col("own_meetings") / 4, lit(0.0))
    updates = {
        "earlier_surplus": col("surplus"),
        "earlier_newton": col("newton"),
        "surplus": col("due") + PRIOR_DUELS / 2 - col("expected") - prior_expected,
        "coupled": variance * col("at_home"),
        "anchored": variance * (1 - col("at_home")) + prior_variance,
    }
    expectations = duels.expectations(state.select("driver_ref", "level"))
    return (
        state.join(expectations, "driver_ref")
        .withColumns(updates)
        .drop("expected", "variance", "newton")
    )


def _with_newton_step(state: DataFrame) -> DataFrame:
    """Add ``newton``: the per-driver step plus the team shift, interpolated between adjacent integer levels."""
    fraction = col("level") - floor("level")

    def interpolate(lower: Column, upper: Column) -> Column:
        return (1 - fraction) * lower + fraction * upper

    exploded = state.withColumn(
        "rung", explode(array(floor("level"), floor("level") + 1))
    )
    weight = 1 - F.abs(col("level") - col("rung"))
    totals = (
        F.sum(weight * col(name)).alias(name)
        for name in ("surplus", "coupled", "anchored")
    )
    sorted_levels = sort_array(
        collect_list(struct("rung", "surplus", "coupled", "anchored"))
    )
    team_levels = (
        exploded.groupBy("home", "rung")
        .agg(*totals)
        .groupBy("home")
        .agg(sorted_levels.alias("ladder"))
    )
    shifts = team_levels.mapInArrow(
        _compute_team_shifts, "home string, rung long, shift double, next_shift double"
    )
    driver_step = col("surplus") / (col("coupled") + col("anchored"))
    joined = lookup_join(
        state.withColumn("rung", floor("level")), shifts, ["home", "rung"]
    )
    return joined.select(
        *state.columns,
        (driver_step + interpolate(col("shift"), col("next_shift"))).alias("newton")
    )


def _compute_team_shifts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the ``shift`` per team and integer level (``rung``), batching teams with the same number of levels."""
    for batch in batches:
        sizes = batch["ladder"].value_lengths().to_numpy()
        for size in np.unique(sizes).tolist():
            same_size = batch.filter(pa.array(sizes == size))
            chunk_size = max(1, _MAX_CELLS_PER_SOLVE // size**2)
            for offset in range(0, len(same_size), chunk_size):
                teams = same_size.slice(offset, chunk_size)
                levels, *totals = (
                    field.to_numpy().reshape(-1, size)
                    for field in teams["ladder"].flatten().flatten()
                )
                shifts = _solve_level_shifts(levels, *totals)
                team_keys = teams["home"].take(np.repeat(np.arange(len(teams)), size))
                columns = [
                    team_keys,
                    levels.ravel(),
                    shifts.ravel(),
                    np.roll(shifts, -1, axis=1).ravel(),
                ]
                yield pa.record_batch(
                    columns, names=["home", "rung", "shift", "next_shift"]
                )


def _solve_level_shifts(
    levels: np.ndarray, gradient: np.ndarray, coupled: np.ndarray, anchored: np.ndarray
) -> np.ndarray:
    """Return the correction to add to the per-driver steps at each integer level, with one row per team.

    Coupling between teammates keeps per-driver steps small even when the whole team should shift. The Newton
    system is therefore solved over integer levels, with weights scaled to sum to each level's coupled variance.
    """
    kernel = 1 - np.tanh((levels[:, :, None] - levels[:, None, :]) / 2) ** 2
    scales = np.sqrt(coupled)
    for _ in range(_BALANCING_ROUNDS):
        scales = np.sqrt(
            scales
            * coupled
            / np.maximum(np.einsum("tij,tj->ti", kernel, scales), 1e-300)
        )
    weights = kernel * scales[:, :, None] * scales[:, None, :]
    diagonal = weights.sum(axis=2) + anchored + 1e-9
    hessian = diagonal[:, :, None] * np.eye(levels.shape[1]) - weights
    return np.linalg.solve(hessian, gradient[:, :, None])[:, :, 0] - gradient / diagonal


def driver_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's strength rating, based on results against teammates."""
    raw = RawTables(spark, data_dir)
    entries = race_entries(
        raw.session_results,
        raw.race_schedule,
        "driver_ref",
        "team_ref",
        "finish_position",
    )
    return rate_drivers(entries)
