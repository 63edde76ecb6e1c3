import math
from datetime import date
from pathlib import Path
from unittest.mock import Mock, patch
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from lapledger.domain import LoadType
from lapledger.sinks import versioned
from lapledger.sinks.journal import run_steps
from lapledger.sinks.loads import Load
from lapledger.sinks.versioned import AppendTable, KeyedTable
from lapledger.workspace import (
    Folder,
    new_work_folder,
    get_shared_folder,
    temporary_table,
)
from tests.builders import with_task_failure, make_df
from tests.compare import assert_rows

SCHEMA = "id int, text string"


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, SCHEMA, values)


def test_csv_round_trip_preserves_special_values(spark, output):
    texts = [
        None,
        "",
        " ",
        "a\nb",
        "a\r\nb",
        "\r",
        '"',
        '""',
        "a,b",
        "\\",
        '\\"',
        "\\N",
        "#x",
        "\ufeffx",
        "\x00",
        "é🏁",
    ]
    numbers = [None, math.nan, math.inf, -math.inf, 5e-324, 0.1 + 0.2, 1e300, -2.0] * 2
    values = [(text, number, text) for text, number in zip(texts, numbers, strict=True)]
    load = Load(LoadType.FULL, date(2024, 1, 1), output)
    assert_rows(
        load.write_csv(
            "Odd", make_df(spark, "first string, number double, last string", values)
        ),
        values,
    )


def test_rerun_overwrites_only_csv_for_same_load_date(spark, rows, output):
    monday_load, tuesday_load = (
        Load(LoadType.INCREMENTAL, date(2024, 1, day), output) for day in (1, 2)
    )
    monday_load.write_csv("Results", rows((1, "Monday")))
    tuesday_load.write_csv("Results", rows((2, "first try"), (3, "first try")))
    tuesday_load.write_csv("Results", rows((2, "é, again")).coalesce(1))

    assert_rows(monday_load.read_csv(spark, "Results", SCHEMA), [(1, "Monday")])
    (part_file,) = Path(output, "IncrementalProcessed", "Results-2024-01-02.csv").glob(
        "part-*"
    )
    assert part_file.read_bytes() == 'id,text\n2,"é, again"\n'.encode()


def test_unknown_load_type_is_rejected(output):
    with pytest.raises(ValueError, match="unknown load type 'Partial'"):
        Load("Partial", date(2024, 1, 1), output)


def test_upsert_replaces_all_rows_per_key_across_compaction(spark, rows, output):
    table = KeyedTable(spark, output, ["id"], max_folders=3)
    table.replace(rows((1, "a"), (1, "b"), (2, "c"), (3, "d")))
    table.upsert(rows((1, "e"), (4, "f")), "second")
    table.upsert(rows((4, "g"), (4, "h")), clearing=rows((2, ""), (4, "")))
    assert_rows(table.read(), [(1, "e"), (3, "d"), (4, "g"), (4, "h")])

    table.upsert(rows((2, "i")))
    reopened_table = KeyedTable(spark, output, ["id"])
    assert_rows(
        reopened_table.read(), [(1, "e"), (2, "i"), (3, "d"), (4, "g"), (4, "h")]
    )
    assert_rows(
        reopened_table.read(before="second"), [(1, "a"), (1, "b"), (2, "c"), (3, "d")]
    )
    assert_rows(reopened_table.written_under({"second"}), [(1, "e"), (4, "f")])
    assert len({Path(file).parent for file in reopened_table.read().inputFiles()}) == 2


def test_small_upserts_do_not_rewrite_large_base_files(spark, rows, output):
    table = KeyedTable(spark, output, ["id"], max_folders=3)
    expected = {row_id: str(row_id) for row_id in range(20_000)}
    table.replace(rows(*expected.items()))
    base_files = set(table.read().inputFiles())
    for i in range(4):
        table.upsert(rows((0, f"take {i}")), clearing=rows((i + 1, "")))
        expected[0] = f"take {i}"
        del expected[i + 1]
    assert_rows(table.read(), expected.items())
    assert base_files < set(table.read().inputFiles())
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 3


def test_read_avoids_table_shuffle_after_large_upserts_with_few_keys(
    spark, output, monkeypatch, capsys
):
    monkeypatch.setattr(versioned, "LARGE_CHANGE_BYTES", 10_000)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", 10_000)
    table = KeyedTable(session, output, ["weekend"])
    for offset in (0, 1, 2):
        table.upsert(
            session.range(50_000).selectExpr(
                f"{offset} + id % 2 AS weekend", f"{offset} AS load", "id"
            )
        )
    table.read().explain()
    assert "SortMergeJoin" not in capsys.readouterr().out
    counts_df = table.read().groupBy("weekend", "load").count()
    assert_rows(
        counts_df, [(0, 0, 25_000), (1, 1, 25_000), (2, 2, 25_000), (3, 2, 25_000)]
    )


def test_many_changed_keys_are_not_broadcast_despite_small_files(spark, output, capsys):
    table = KeyedTable(spark, output, ["car", "moment"])
    for offset in (0, 100_000, 200_000):
        samples_df = spark.range(offset, offset + 200_000)
        table.upsert(
            samples_df.selectExpr(
                "id DIV 500 AS car", "id % 500 AS moment", f"{offset} AS load"
            )
        )
    table.read().explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert_rows(
        table.read().groupBy("load").count(),
        [(0, 100_000), (100_000, 100_000), (200_000, 200_000)],
    )


@pytest.mark.parametrize("write", [KeyedTable.replace, KeyedTable.upsert])
def test_failed_write_leaves_table_unchanged(spark, rows, output, write):
    table = KeyedTable(spark, output, ["id"])
    table.replace(rows((1, "old")))
    with pytest.raises((PySparkException, Py4JJavaError), match="planned failure"):
        write(table, with_task_failure(rows((1, "lost"))))
    assert_rows(table.read(), [(1, "old")])
    write(table, rows((1, "new")))
    assert_rows(table.read(), [(1, "new")])


def test_table_listing_is_refreshed_only_after_external_write(spark, rows, output):
    table = KeyedTable(spark, output, ["id"])
    table.replace(rows((1, "old")))
    with patch.object(Folder, "find", side_effect=AssertionError):
        table.replace(rows((1, "own")))
        assert_rows(table.read(), [(1, "own")])
    KeyedTable(spark, output, ["id"]).upsert(rows((1, "theirs")))
    assert_rows(table.read(), [(1, "theirs")])


def test_partitioned_table_handles_empty_writes_and_keys_changing_partition(
    spark, rows, output
):
    def open_table():
        return KeyedTable(
            spark, output, ["id"], max_folders=3, partition_by=rows().columns[1]
        )

    open_table().replace(rows())
    assert_rows(open_table().read(), [])
    for batch in ([(1, "a"), (2, "a"), (3, "a")], [(1, "b")], [(2, None)], [(1, "c")]):
        open_table().upsert(rows(*batch))
    open_table().upsert(rows(), clearing=rows((3, "a")))
    assert_rows(open_table().read(), [(1, "c"), (2, None)])


def test_read_ignores_uncommitted_files(spark, rows, output):
    table = KeyedTable(spark, output, ["id"])
    table.replace(rows((1, "old")))
    table.upsert(rows((1, "half")), "killed")
    next(Path(output).glob("*killed/_SUCCESS")).unlink()
    assert_rows(table.read(), [(1, "old")])
    assert table.labels() == set()


def test_upsert_newer_skips_stale_rows(spark, rows, output):
    table = KeyedTable(spark, output, ["id"], SCHEMA)
    assert_rows(table.read(), [])
    table.upsert_newer(rows((1, "m"), (2, "m")), ["text"], "first")
    table.upsert_newer(rows((1, "a"), (2, "m")), ["text"], "late")
    table.upsert_newer(rows((1, "a"), (2, "z")), ["text"], "mixed")
    assert_rows(table.read(), [(1, "m"), (2, "z")])
    assert table.labels() == {"first", "mixed"}


def test_append_is_idempotent_per_label(spark, rows, output):
    table = AppendTable(spark, output)
    for label in ("one", "two", "one"):
        table.append(rows((1, label)), label)
    assert_rows(table.read(), [(1, "one"), (1, "two")])


def test_run_steps_resumes_at_failed_step_and_restarts_after_completion(spark, output):
    steps = {"first": Mock(), "second": Mock(side_effect=[OSError, None, None])}
    with pytest.raises(OSError):
        run_steps(spark, output, steps)
    run_steps(spark, output, steps)
    assert [step.call_count for step in steps.values()] == [1, 2]
    run_steps(spark, output, steps)
    assert [step.call_count for step in steps.values()] == [2, 3]


def test_work_folders_are_unique_and_under_checkpoint_dir(spark):
    folders = {new_work_folder(spark, "trial") for _ in range(2)}
    assert len(folders) == 2
    assert all(
        folder.startswith(spark.conf.get("spark.checkpoint.dir")) for folder in folders
    )


def test_temporary_table_is_cleaned_up_on_failure(rows):
    with pytest.raises(OSError), temporary_table(rows((1, "a"))) as temp_df:
        assert_rows(temp_df, [(1, "a")])
        file = Path(urlparse(temp_df.inputFiles()[0]).path)
        assert file.exists()
        raise OSError
    assert not file.parent.exists()


def test_get_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_spark)
