"""Test operators against brute-force results, using slices and blocks small enough to hit every boundary case."""

import itertools
import math
import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit

from lapledger.operators import changes, graphs, groups, keys, sequences, temporal
from lapledger.operators.execution import (
    build_id_prefilter,
    meanwhile,
    run_concurrently,
)
from lapledger.operators.pairs import generate_member_pairs
from tests.builders import make_df
from tests.compare import assert_rows, collect_rows


@pytest.fixture
def chance():
    return random.Random(7)


@pytest.fixture
def series(chance):
    """Return sorted, distinct (key, time, value) rows with negative times, long gaps and null values."""
    key_times = {
        (key, chance.randint(-60, 160)) for key in "aab" for _ in range(70)
    } | {("a", 10**15), ("c", 0)}
    return [
        (*key_time, chance.choice([None, 1.0, 2.0, 3.0, 4.0, 5.0]))
        for key_time in sorted(key_times)
    ]


@pytest.fixture
def repeated_series(spark, series):
    return make_df(
        spark, "key string, time bigint, value double", series + series[::3]
    ).repartition(3)


@pytest.fixture
def spans(chance):
    """Return (key, id, start, end) rows, including empty, reversed, unbounded and extremely long intervals."""
    starts = [chance.randint(-70, 170) for _ in range(60)]
    bounds = [(start, start + chance.randint(-9, 30)) for start in starts] + [
        (None, 5),
        (5, None),
        (-(10**17), 10**17),
    ]
    return [
        ("ab"[span_id % 2], span_id, *endpoints)
        for span_id, endpoints in enumerate(bounds)
    ]


def test_interval_join(spark, series, repeated_series, spans):
    intervals_df = make_df(spark, "key string, id int, start bigint, end bigint", spans)
    joined_df = temporal.interval_join(
        repeated_series, intervals_df, ["key"], "time", ("start", "end"), slice_width=7
    )
    expected = [
        (span_id, time, value)
        for (key, time, value), (span_key, span_id, start, end) in itertools.product(
            series, spans
        )
        if key == span_key and None not in (start, end) and start <= time < end
    ]
    assert_rows(joined_df.select("id", "time", "value"), expected)


def test_overlap_join(spark, spans):
    left_df, right_df = (
        make_df(spark, f"key string, {s} int, {s}_from bigint, {s}_to bigint", spans)
        for s in "lr"
    )
    joined_df = temporal.overlap_join(
        left_df,
        right_df,
        ["key"],
        ("l_from", "l_to"),
        ("r_from", "r_to"),
        slice_width=7,
    )
    bounded = [span for span in spans if None not in span]
    expected = [
        (a[1], b[1])
        for a in bounded
        for b in bounded
        if a[0] == b[0] and a[2] < b[3] and b[2] < a[3]
    ]
    assert_rows(joined_df.select("l", "r"), expected)


def test_asof_join(spark, series, repeated_series):
    probes = list(itertools.product("abcd", [None, 10**16, 10**9, *range(-70, 170, 3)]))
    probes_df = make_df(spark, "key string, at bigint", probes)
    joined_df = temporal.asof_join(
        probes_df, repeated_series, ["key"], "at", "time", slice_width=5
    )
    expected = []
    for key, probe_time in probes:
        candidates = [
            row[1:]
            for row in series
            if row[0] == key and probe_time is not None and row[1] <= probe_time
        ]
        expected.append(
            (key, probe_time, *(candidates[-1] if candidates else (None, None)))
        )
    assert_rows(joined_df, expected)


def test_with_previous_row(series, repeated_series):
    lagged_df = sequences.with_previous_row(
        repeated_series, ["key"], "time", slice_width=6
    )
    expected = [
        (*row, *(previous_row[1:] if previous_row[0] == row[0] else (None, None)))
        for previous_row, row in itertools.pairwise([(None,), *series])
    ]
    assert_rows(lagged_df.select("key", "time", "value", "previous.*"), expected)


def test_pack_deduplicates_rows_with_null_and_special_floats(spark):
    duplicates = [
        ("a", time, value)
        for time, value in enumerate([math.nan, None, -0.0, math.inf])
    ] * 50
    df = make_df(
        spark, "key string, time bigint, value double", duplicates
    ).repartition(4)
    assert collect_rows(
        sequences.pack(df, ["key"], "time", lit(0)).select(F.size("_rows"))
    ) == [(4,)]


@pytest.mark.parametrize("slice_width", [4, 11, 1000])
def test_find_runs(series, repeated_series, slice_width):
    value = col("value")
    runs_df = sequences.find_runs(
        repeated_series,
        ["key"],
        "time",
        value > 1,
        max_step=3,
        at_ends=value,
        peak_of=value,
        slice_width=slice_width,
    )
    runs = [[]]
    for key, time, reading in series:
        if reading is None or reading <= 1:
            runs.append([])
        elif runs[-1] and runs[-1][-1][0] == key and time - runs[-1][-1][1] <= 3:
            runs[-1].append((key, time, reading))
        else:
            runs.append([(key, time, reading)])
    run_columns = (zip(*run, strict=True) for run in runs if run)
    assert_rows(
        runs_df,
        [(k[0], t[0], t[-1], len(t), v[0], v[-1], max(v)) for k, t, v in run_columns],
    )


def test_shared_ranks_and_medians(spark, series):
    df = make_df(spark, "key string, time bigint, value double", series)
    values_by_key = defaultdict(list)
    for key, _, value in series:
        if value is not None:
            values_by_key[key].append(value)
    expected_ranks = [
        (*row, row[2] and 1 + sum(other > row[2] for other in values_by_key[row[0]]))
        for row in series
    ]
    assert_rows(
        groups.with_shared_rank(df, ["key"], "value", "rank", highest_first=True),
        expected_ranks,
    )

    cases = {
        "odd": [5, 1, 2],
        "even": [1, 2, 4, 9],
        "tied": [3, 3, 3, 8],
        "split": [1, 1, 6, 6],
        "one": [7],
    }
    cases_df = make_df(
        spark,
        "key string, value int",
        [(key, n) for key in cases for n in [*cases[key], None]],
    )
    expected_medians = [
        (key, len(values), min(values), statistics.median(values))
        for key, values in cases.items()
    ]
    assert_rows(
        groups.compute_median_summary(cases_df, ["key"], "value"), expected_medians
    )


def test_get_latest_per_key_returns_entire_row_including_nulls(spark):
    df = make_df(
        spark,
        "key int, day int, id int, text string",
        [(1, 1, 9, "old"), (1, 2, 2, None), (1, 2, 1, "x")],
    )
    assert_rows(
        groups.get_latest_per_key(df, ["key"], ["day", "id"]), [(1, 2, 2, None)]
    )


def test_generate_member_pairs_across_blocks(spark):
    members = [("large", row_id % 20, row_id) for row_id in range(23)] + [
        ("small", 1, 0),
        ("small", 2, 1),
    ]
    pairs_df = generate_member_pairs(
        make_df(spark, "team string, member int, id int", members),
        ["team"],
        "member",
        block_size=4,
    )
    expected = [
        (a[0], a[2], b[2])
        for a in members
        for b in members
        if a[0] == b[0] and a[1] < b[1]
    ]
    assert_rows(pairs_df.select("team", "a.id", "b.id"), expected)


def test_neighbour_counts_with_overlapping_large_groups(spark, chance):
    teams = [
        chance.sample(range(40), size)
        for size in (15, 12, 9, 5, 4, 3, 3, 2, 2, 2, 2, 1)
    ] + [[99]]
    df = make_df(
        spark,
        "team int, member int",
        [(team, m) for team, members in enumerate(teams) for m in members],
    )
    neighbourhoods = defaultdict(set)
    for members in teams:
        for member in members:
            neighbourhoods[member].update(members)
    counts_df = graphs.count_neighbours(df, ["team"], "member", small_group=4)
    assert_rows(
        counts_df,
        [
            (member, len(neighbourhood) - 1)
            for member, neighbourhood in neighbourhoods.items()
        ],
    )


def test_connected_components_with_long_chain_large_group_and_isolated_node(spark):
    chain = [(edge_id, edge_id + offset) for edge_id in range(300) for offset in (0, 1)]
    df = make_df(
        spark,
        "team int, member int",
        chain + [(-1, member) for member in range(400, 900)] + [(-2, 999)],
    )
    members_by_component = defaultdict(set)
    for member, component in collect_rows(
        graphs.connected_components(df, ["team"], "member")
    ):
        members_by_component[component].add(member)
    assert sorted(members_by_component.values(), key=min) == [
        set(range(301)),
        set(range(400, 900)),
        {999},
    ]


def test_classify_changes_is_null_safe(spark):
    stored_df = make_df(
        spark,
        "id int, a string, b double",
        [(1, None, math.nan), (2, "", 1.0), (3, None, None)],
    )
    incoming_df = make_df(
        spark,
        "id int, a string, b double",
        [(1, None, math.nan), (2, None, 2.0), (4, None, None)],
    )
    classified_df = changes.classify_changes(incoming_df, stored_df, ["id"], ["a", "b"])
    expected = [(1, "kept", ""), (2, "updated", "a,b"), (4, "inserted", "")]
    assert_rows(classified_df.select("id", "change_kind", "changed_columns"), expected)


def test_symmetric_except_all_preserves_duplicates(spark):
    left = Counter({"a": 11, "b": 1, None: 1, "c": 6})
    right = Counter({"a": 1, "b": 1, None: 3})
    input_dfs = (
        make_df(spark, "text string", [(text,) for text in counts.elements()])
        for counts in (left, right)
    )
    diff_df = changes.symmetric_except_all(*input_dfs, names=("l", "r"), block_size=3)
    assert_rows(diff_df, [("l", "a")] * 10 + [("l", "c")] * 6 + [("r", None)] * 2)


def test_surrogate_keys_are_unique_despite_bucket_collisions(spark):
    keys_df = spark.range(20_000).select(
        keys.generate_surrogate_key(["id"], above=5_000_000).alias("key")
    )
    distinct_count, min_key = keys_df.agg(count_distinct("key"), F.min("key")).first()
    assert distinct_count == 20_000
    assert min_key > 5_000_000


def test_integrity_error_lists_failed_checks(spark):
    parent = make_df(spark, "id int", [(1,), (1,), (2,)])
    child = make_df(spark, "id int", [(2,), (3,), (4,), (None,)])
    checks = {
        "doubled": keys.find_duplicate_keys(parent, ["id"]),
        "dangling": keys.find_orphan_keys(child, parent, "id"),
    }
    with pytest.raises(keys.IntegrityError, match="^dangling: 2; doubled: 1$"):
        keys.assert_no_violations(checks)


def test_id_prefilter_is_skipped_above_broadcast_limit(spark):
    df, ids_df = spark.range(10), spark.range(3)
    assert build_id_prefilter(ids_df, limit=3)(df).count() == 3
    assert build_id_prefilter(ids_df, limit=2)(df) is df


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]


def test_background_action_exception_is_propagated(spark):
    with pytest.raises(ZeroDivisionError), meanwhile(spark, lambda: 1 / 0):
        pass
