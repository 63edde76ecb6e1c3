"""Tests for the landing zone and file staging. The malformed files and unsafe file names are synthetic."""

from datetime import date
from pathlib import Path

import pytest

from lapledger.jobs.staging import FileStaging, build_manifest
from lapledger.sources.landing import LandingZone
from lapledger.sources.staged_files import RESULT_FILES, read_records
from tests.builders import make_staged_file
from tests.compare import assert_rows, collect_rows
from tests.costs import count_rows_read, collect_stage_metrics

HEADER = "season_year,race_name,car_number,race_points\n"


@pytest.fixture
def land(spark, make_raw, tmp_path):
    """Return a function that adds files to the test's landing zone and returns the zone."""

    def add_files(*files):
        landing = LandingZone(spark, str(tmp_path / "landing zone"))
        landing.land(make_raw(staged_files=list(files)).staged_files)
        return landing

    return add_files


def results_file(load_type, day, records, series_id=1):
    return make_staged_file(
        load_type, f"Results-2016-01-{day:02}.csv", HEADER + records, series_id
    )


def test_unsafe_file_names_round_trip_without_escaping_landing_zone(land, tmp_path):
    names = [
        "",
        ".hidden",
        "_SUCCESS",
        "../../../out.csv",
        "a b+%2F*.csv",
        "x._COPYING_",
        "é" * 127,
        "~/~",
    ]
    files = [make_staged_file("../Full", name, f"é{name}\r") for name in names]
    columns = ["file_id", "series_id", "folder", "file_name", "written_at"]
    landing = land(*files)
    assert_rows(
        landing.files().select(columns),
        [tuple(file[name] for name in columns) for file in files],
    )
    assert_rows(
        landing.lines().select("line"), [(file["file_text"],) for file in files]
    )
    assert {path.name for path in tmp_path.iterdir()} == {"raw-0", "landing zone"}


def test_landing_zone_supports_hadoop_only_file_system(spark, make_raw, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.landing.link./shared", tmp_path.as_uri()
    )
    files = [
        make_staged_file("Full", name, "") | {"folder": name}
        for name in ("", "_a b+%2F*~.csv", "../é")
    ]
    files.append(make_staged_file("Full", "é" * 127, ""))
    files.append(results_file("Full", 1, '2016,"Grand Prix, é",7,25\n2016,B,8,18'))
    landing = LandingZone(spark, "viewfs://landing/shared/files")
    for _ in range(2):
        landing.land(make_raw(staged_files=files).staged_files)
    columns = ["file_id", "series_id", "folder", "file_name", "written_at"]
    assert_rows(
        landing.files().select(columns),
        [tuple(file[name] for name in columns) for file in files],
    )
    staging = FileStaging(spark, "viewfs://landing/shared/staging")
    staging.load_full(landing)
    staged_df = staging.loaded(RESULT_FILES).read().select("race_name", "race_points")
    assert_rows(staged_df, [("Grand Prix, é", 25.0), ("B", 18.0)])


def test_manifest_includes_empty_file(land):
    landing = land(
        make_staged_file("Full", "Season-2016-01-01.csv", ""),
        make_staged_file("Full", ".DS_Store", "x"),
    )
    manifest_df = build_manifest(landing)
    assert_rows(
        manifest_df.select(
            "table_name", "column_count", "record_count", "folder_files"
        ),
        [("Season", 0, 0, 1)],
    )


def test_full_load_maps_columns_by_name_and_overwrites_only_loaded_series(
    spark, make_raw, land, output
):
    staging = FileStaging(spark, output)
    staging.load_full(
        land(
            *(
                results_file("Full", 1, "2016,Old,1,1\n", series_id)
                for series_id in (1, 2, 3)
            )
        )
    )

    csv_text = 'car_number,"notes, extra",race_name,season_year\r\n7,,"A, ""B""",2016\r\n\r\n7,,,2016\r\n7,short\r\n'
    files = [
        make_staged_file("Full", "Results-2016-01-02.csv", csv_text),
        results_file("Full", 2, "", series_id=2),
    ]
    new_landing = LandingZone(spark, f"{output}/newer")
    new_landing.land(make_raw(staged_files=files).staged_files)
    for _ in range(2):
        counts_df = staging.load_full(new_landing)
    assert_rows(
        counts_df,
        [
            (1, "Results", date(2016, 1, 2), 2, 1, 1),
            (2, "Results", date(2016, 1, 2), 0, 0, 0),
        ],
    )
    staged_df = (
        staging.loaded(RESULT_FILES)
        .read()
        .select("series_id", "race_name", "car_number", "race_points")
    )
    assert_rows(
        staged_df,
        [(1, 'A, "B"', "7", None), (1, None, "7", None), (3, "Old", "1", 1.0)],
    )
    assert_rows(
        staging.quarantine.read().select("rejected_for", "record"),
        [("field_count", "7,short")],
    )


def test_incremental_files_are_applied_once_and_new_full_file_triggers_rebuild(
    spark, land, output
):
    staging = FileStaging(spark, output)

    def load_and_get_points(*files):
        staging.load_incremental(land(*files))
        return dict(
            collect_rows(
                staging.current(RESULT_FILES).read().select("car_number", "race_points")
            )
        )

    assert load_and_get_points(
        results_file("Incremental", 1, "2016,A,9,9\n"),
        results_file("Full", 2, "2016,A,1,1\n2016,A,2,2\n2016,A,2,2.5\n2016,A,,3\n"),
        results_file("Incremental", 9, "2016,A,1,10\n2016,A,3,n/a\n"),
    ) == {"1": 10.0, "2": 2.5, "3": None}
    assert_rows(staging.quarantine.read().select("rejected_for"), [("missing_key",)])

    files_before = set(Path(output).rglob("*"))
    assert load_and_get_points() == {"1": 10.0, "2": 2.5, "3": None}
    assert set(Path(output).rglob("*")) == files_before

    assert load_and_get_points(results_file("Full", 5, "2016,A,1,5\n2016,A,4,4\n")) == {
        "1": 10.0,
        "3": None,
        "4": 4.0,
    }


def test_discovers_and_loads_plain_files_and_part_file_directories(
    spark, tmp_path, output
):
    contents_by_name = {
        "FullProcessed/Results-2016-01-01.csv": HEADER + "2016,A,1,1\n2016,A,2,2\n",
        "IncrementalProcessed/Results-2016-01-02.csv/part-0.csv": HEADER
        + "2016,A,2,20\n",
        "IncrementalProcessed/Results-2016-01-02.csv/part-1.csv": "car_number,race_name,season_year\r\n3,A,2016",
        "series=7/FullProcessed/Results-2016-01-01.csv": HEADER + "2016,A,1,7\n",
        "FullProcessed/my notes+1.txt": "stray",
    }
    for name, text in contents_by_name.items():
        (tmp_path / "in box" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in box" / name).write_text(text)
    landing = LandingZone(spark, f"{tmp_path}/in box")
    staging = FileStaging(spark, output)
    staging.load_incremental(landing)
    staged_df = (
        staging.current(RESULT_FILES)
        .read()
        .select("series_id", "car_number", "race_points")
    )
    assert_rows(
        staged_df, [(0, "1", 1.0), (0, "2", 20.0), (0, "3", None), (7, "1", 7.0)]
    )
    counts_df = (
        build_manifest(landing)
        .filter("series_id = 0")
        .select("table_name", "record_count")
    )
    assert_rows(counts_df, [("Results", 2), ("Results", 2), (None, 0)])
    assert_rows(
        landing.files().filter("table_name IS NULL").select("file_name"),
        [("my notes+1.txt",)],
    )


def test_large_file_is_split_across_tasks_and_preserves_record_order(spark, tmp_path):
    (tmp_path / "Results-2016-01-01.csv").write_text(
        HEADER + "".join(f"2016,A,1,{n}\n\n" for n in range(1, 5001))
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    lines_df = LandingZone(session, str(tmp_path)).lines()
    assert lines_df.select("block_start").distinct().count() > 5
    records_df = read_records(lines_df, RESULT_FILES, need_key=True)
    assert_rows(
        records_df.select("record_no", "race_points"),
        [(n, float(n)) for n in range(1, 5001)],
    )


def test_small_files_do_not_require_one_directory_or_task_per_file(
    spark, land, tmp_path
):
    file_count = 100 * max(8, spark.sparkContext.defaultParallelism)
    landing = land(
        *(
            make_staged_file("Full", "notes.gz", "a,b\n1,2", series_id)
            for series_id in range(file_count)
        )
    )
    assert (
        sum(path.is_file() for path in (tmp_path / "landing zone").rglob("file=*"))
        == file_count
    )
    manifest_rows = []
    stages = collect_stage_metrics(
        spark, lambda: manifest_rows.extend(build_manifest(landing).collect())
    )
    assert sorted((row.series_id, row.record_count) for row in manifest_rows) == [
        (n, 1) for n in range(file_count)
    ]
    assert sum(stage.numCompleteTasks() for stage in stages) < file_count / 2


def test_full_load_does_not_scan_incremental_files(spark, land, output):
    incremental_files = (
        results_file("Incremental", 2, "", series_id) for series_id in range(300)
    )
    landing = land(results_file("Full", 1, "2016,A,1,1\n"), *incremental_files)
    assert (
        count_rows_read(spark, lambda: FileStaging(spark, output).load_full(landing))
        < 100
    )
