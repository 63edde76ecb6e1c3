"""Connected components of the teammate graph, within which drivers can be compared."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, zeroifnull

from lapledger.domain import LINEUP_KEY
from lapledger.functions.text import is_filled
from lapledger.operators.graphs import connected_components, count_neighbours
from lapledger.operators.groups import with_group_totals
from lapledger.plans.feeds import race_entries
from lapledger.sources.tables import RawTables
from lapledger.workspace import materialize


def find_teammate_components(entries: DataFrame) -> DataFrame:
    """Return each driver's direct teammate count, plus the minimum ``driver_ref`` and size of their component."""
    lineups = materialize(
        entries.filter(is_filled("driver_ref"))
        .select(*LINEUP_KEY, "driver_ref")
        .distinct()
    )
    memberships = lineups.filter(is_filled("team_ref"))
    aggs = (F.min("driver_ref").alias("network_ref"), count("*").alias("network_size"))
    components = with_group_totals(
        connected_components(memberships, LINEUP_KEY, "driver_ref"),
        ["component"],
        *aggs
    )
    return (
        lineups.select("driver_ref")
        .distinct()
        .join(
            count_neighbours(memberships, LINEUP_KEY, "driver_ref"),
            "driver_ref",
            "left",
        )
        .join(components, "driver_ref", "left")
        .select(
            "driver_ref",
            zeroifnull("neighbours").alias("teammates"),
            coalesce("network_ref", "driver_ref").alias("network_ref"),
            coalesce("network_size", lit(1)).alias("network_size"),
        )
    )


def teammate_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the networks of drivers connected through teammates, across series and seasons."""
    raw = RawTables(spark, data_dir)
    return find_teammate_components(
        race_entries(raw.session_results, raw.race_schedule, "driver_ref", "team_ref")
    )
