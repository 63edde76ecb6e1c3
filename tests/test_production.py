from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, isnull

from lapledger.domain import LoadType
from lapledger.jobs.production import ProductionTables, production_race_results
from lapledger.operators.keys import IntegrityError
from lapledger.sources.documents import QUALIFYING_ENDPOINT, get_latest_entries
from lapledger.workspace import materialize
from tests.builders import make_document, entry, result, weekend
from tests.compare import assert_rows, collect_rows


@pytest.fixture
def entries_of(make_raw):
    def flatten(*documents):
        raw = make_raw(qualifying_docs=list(documents))
        return materialize(get_latest_entries(raw.qualifying_docs, QUALIFYING_ENDPOINT))

    return flatten


def entry_with_team_name(number, team_name):
    return entry(
        number,
        Constructor={"constructorId": "red", "name": team_name},
        Driver={"driverId": f"d{number}"},
    )


def test_incremental_load_preserves_keys_and_newer_values_without_duplicate_links(
    spark, entries_of, output
):
    production = ProductionTables(spark, output)
    production.load(
        LoadType.FULL,
        entries_of(
            make_document(2, [entry("1"), entry("2")]), make_document(3, [entry("1")])
        ),
    )
    initial_keys = set(
        collect_rows(production.drivers.read().select("driver_ref", "driver_key"))
    )

    incremental_df = entries_of(
        make_document(
            1,
            [entry_with_team_name("3", "Late news of an old race")],
            fetched_at=datetime(2024, 1, 1),
        ),
        make_document(2, [entry("1", 2)], fetched_at=datetime(2024, 1, 1)),
        make_document(3, [entry("4")], fetched_at=datetime(2023, 3, 1)),
        make_document(4, [entry_with_team_name("1", "Crimson")]),
    )
    production = ProductionTables(spark, output)
    production.load(LoadType.INCREMENTAL, incremental_df)

    drivers_df = production.drivers.read()
    assert initial_keys < set(
        collect_rows(drivers_df.select("driver_ref", "driver_key"))
    )
    expected_surnames = [
        ("d1", "Number 1"),
        ("d2", "Number 2"),
        ("d3", None),
        ("d4", "Number 4"),
    ]
    assert_rows(drivers_df.select("driver_ref", "surname"), expected_surnames)
    assert_rows(
        production.teams.read().select("team_name", "team_nationality"),
        [("Crimson", None)],
    )
    expected_entries = [(1, "d3", 1), (2, "d1", 2), (3, "d1", 1), (4, "d1", 1)]
    assert_rows(
        production.driver_qualifying.read().select(
            "race_round", "driver_ref", "quali_pos"
        ),
        expected_entries,
    )
    joined_df = (
        production.qualifying.read()
        .join(drivers_df, "driver_key")
        .drop("race_round")
        .join(production.races.read(), "race_key")
        .join(production.circuits.read(), "circuit_key")
    )
    assert_rows(
        joined_df.select("race_round", "driver_ref", "quali_pos"), expected_entries
    )


def test_orphan_foreign_key_fails_integrity_check(spark, entries_of, output):
    production = ProductionTables(spark, output)
    production.load_driver_links(entries_of(make_document(1, [entry("1")])))
    link_table = production.driver_qualifying
    link_table.replace(link_table.read().withColumn("driver_key", -col("driver_key")))
    with pytest.raises(IntegrityError, match="driver_key missing from drivers: 1"):
        production.check()


def test_results_include_race_dates_and_latest_non_blank_names(spark, make_raw):
    raw = make_raw(
        race_schedule=[
            weekend(1),
            weekend(2),
            weekend(2, weekend_id=112, event_date=date(2023, 2, 2)),
        ],
        result_docs=[
            make_document(1, [], race={"date": "2023-01-03"}),
            make_document(2, [], race={"date": "2023-02-30"}),
        ],
        session_results=[
            result(101, "1", 1, 25.0, last_name="Before", team_name="Red"),
            result(102, "1", 1, last_name="After", team_name=" "),
            result(112, "2", 1, last_name="Nobody", driver_ref="", team_ref=None),
        ],
    )
    results_df = production_race_results(spark, raw.data_dir)
    assert results_df.select("race_key").distinct().count() == 3
    assert_rows(
        results_df.select(
            "weekend_id",
            isnull("driver_key"),
            "race_date",
            "race_time",
            "surname",
            "team_name",
        ),
        [
            (101, False, date(2023, 1, 3), "14:00:00", "After", "Red"),
            (102, False, date(2023, 2, 1), "14:00:00", "After", "Red"),
            (112, True, date(2023, 2, 2), "14:00:00", None, None),
        ],
    )
