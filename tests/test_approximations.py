"""Check that approximate metrics stay within their error bounds and exact metrics match the reference SQL."""

from bisect import bisect_left, bisect_right

import pytest

from lapledger.catalog import render_sql
from lapledger.plans import distributions
from lapledger.plans.feed_checks import telemetry_load_profile
from tests.compare import database, collect_rows


def index_by_key(rows, key_width):
    return {row[:key_width]: row[key_width:] for row in rows}


def assert_quantiles(estimates, quantiles, sorted_values, rank_error):
    assert estimates == sorted(estimates)
    for estimate, quantile in zip(estimates, quantiles, strict=True):
        assert estimate in sorted_values
        assert (
            bisect_left(sorted_values, estimate)
            <= (quantile + rank_error) * len(sorted_values) + 1
        )
        assert (
            bisect_right(sorted_values, estimate)
            >= (quantile - rank_error) * len(sorted_values) - 1
        )


@pytest.mark.parametrize(
    ("query", "sql_name", "key_width", "extreme", "quantiles", "error"),
    [
        (
            distributions.circuit_speed_quantiles,
            "speeds_by_venue",
            3,
            max,
            (0.1, 0.5, 0.9, 0.99),
            0.005,
        ),
        (
            distributions.compound_lap_quantiles,
            "lap_times_by_compound",
            2,
            min,
            (0.25, 0.5, 0.75),
            0.01,
        ),
    ],
)
def test_quantiles_are_within_rank_error(
    spark, rough_dir, query, sql_name, key_width, extreme, quantiles, error
):
    groups = index_by_key(
        database(rough_dir).execute(render_sql(sql_name)).fetchall(), key_width
    )
    actual = index_by_key(collect_rows(query(spark, rough_dir)), key_width)
    assert actual.keys() == groups.keys()
    for key, (count, extreme_value, *estimates) in actual.items():
        values = sorted(groups[key][0])
        assert (count, extreme_value) == (len(values), extreme(values))
        assert_quantiles(estimates, quantiles, values, error)


def test_telemetry_load_profile_matches_reference_within_tolerance(spark, rough_dir):
    expected = index_by_key(
        database(rough_dir).execute(render_sql("exact_channel_profile")).fetchall(), 2
    )
    actual = index_by_key(collect_rows(telemetry_load_profile(spark, rough_dir)), 2)
    assert actual.keys() == expected.keys()
    for key, metrics in actual.items():
        assert metrics[:-1] == expected[key][:-1]
        assert metrics[-1] == pytest.approx(expected[key][-1], rel=0.05, abs=2)
