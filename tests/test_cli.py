import pytest

from lapledger.catalog import named_queries
from lapledger.cli import build_parser, main
from lapledger.domain import LoadType, Seasons
from tests.builders import make_document, entry, weekend
from tests.compare import assert_rows

TELEMETRY_ARGS = ["telemetry", "--data", "in", "--output", "out", "--load-type"]


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == named_queries().keys()


def test_incremental_extract_starts_from_full_extract_date(spark, make_raw, output):
    documents = [make_document(race_round, [entry("1")]) for race_round in (1, 2)]
    raw = make_raw(
        race_schedule=[weekend(1), weekend(2)],
        result_docs=documents,
        qualifying_docs=documents,
    )
    for load_type, day in (("Full", "2023-01-15"), ("Incremental", "2023-02-15")):
        main(
            [
                "extract",
                "--data",
                raw.data_dir,
                "--output",
                output,
                "--load-type",
                load_type,
                "--extract-date",
                day,
            ]
        )
    assert (
        spark.read.csv(
            f"{output}/FullProcessed/Season-2023-01-15.csv", header=True
        ).count()
        == 2
    )
    for table in ("Qualifying", "Results"):
        incremental_df = spark.read.csv(
            f"{output}/IncrementalProcessed/{table}-2023-02-15.csv", header=True
        )
        assert_rows(incremental_df.select("race_name"), [("Race 2",)])


def test_load_options_are_parsed_to_domain_types():
    options = build_parser().parse_args(
        [*TELEMETRY_ARGS, "Full", "--seasons", "2019-2021"]
    )
    assert (options.load_type, options.seasons) == (LoadType.FULL, Seasons(2019, 2021))


@pytest.mark.parametrize(
    "options",
    [["Partial"], ["Full", "--seasons", "2023-2022"], ["Full", "--extract-date=May"]],
)
def test_rejects_invalid_load_options(options):
    with pytest.raises(SystemExit):
        main([*TELEMETRY_ARGS, *options])
