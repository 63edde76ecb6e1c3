"""Change detection for race results: revision history, staging table diffs and source reconciliation."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
    zeroifnull,
)

from lapledger.domain import ENTRY_KEY, RACE, ROUND_KEY
from lapledger.functions.numbers import finite, plain_decimal
from lapledger.operators.changes import (
    INSERTED,
    UPDATED,
    classify_changes,
    symmetric_except_all,
)
from lapledger.operators.groups import get_latest_per_key
from lapledger.operators.joins import lookup_join
from lapledger.plans.feeds import in_session, get_session_entries
from lapledger.sources.documents import (
    RESULTS_ENDPOINT,
    get_latest_documents,
    flatten_entries,
    parse_documents,
)
from lapledger.sources.tables import RawTables

# Race result columns in the staging table, excluding the key and extract date.
STAGED_VALUE_COLUMNS = (
    "driver_ref",
    "team_ref",
    "finish_position",
    "grid_position",
    "status_text",
    "points",
)
ENTRANT_NAME_COLUMNS = ("forename", "surname", "team_name")

# A change in any of these columns creates a new version of the result.
_OUTCOME_COLUMNS = ("finish_position", "status_text", "points")


def get_source_results(results: DataFrame) -> DataFrame:
    """Return the latest race results with the staging table's key and value columns."""
    return get_session_entries(results, RACE, *STAGED_VALUE_COLUMNS)


def compare_with_stored(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Classify incoming results as inserted, updated or unchanged against deduplicated staging rows."""
    return classify_changes(
        incoming,
        stored.select(*ENTRY_KEY, *STAGED_VALUE_COLUMNS).distinct(),
        ENTRY_KEY,
        STAGED_VALUE_COLUMNS,
    )


def describe_updates(changes: DataFrame) -> DataFrame:
    """Return updated results with their old and new finish positions and points delta."""
    points_delta = zeroifnull(finite("points")) - zeroifnull(finite("stored.points"))
    return changes.filter(col("change_kind") == UPDATED).select(
        *ENTRY_KEY,
        "changed_columns",
        col("stored.finish_position").alias("stored_position"),
        col("finish_position").alias("new_position"),
        points_delta.alias("points_delta"),
    )


def evaluate_load_gate(changes: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Count incoming rows for each series with a watermark, and set ``proceed`` if any are new or changed."""
    counts = changes.groupBy("series_id").agg(
        count("*").alias("incoming_rows"),
        count_if(col("change_kind") == INSERTED).alias("new_rows"),
        count_if(col("change_kind") == UPDATED).alias("changed_rows"),
    )
    series_counts = watermarks.join(counts, "series_id", "left").fillna(0)
    return series_counts.withColumn(
        "proceed", col("new_rows") + col("changed_rows") > 0
    )


def diff_with_stored(results: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the symmetric difference of source and staging rows for stored weekends, preserving duplicates."""
    source = lookup_join(
        get_source_results(results),
        stored.select("weekend_id").distinct(),
        "weekend_id",
    )
    return symmetric_except_all(
        source, stored.select(source.columns), names=("source", "stored")
    )


def build_result_history(results: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each car's race result, with validity intervals based on fetch time."""
    snapshots = (
        results.filter(in_session(RACE))
        .select(*ENTRY_KEY, *_OUTCOME_COLUMNS, "fetched_at")
        .distinct()
    )
    entry_window = Window.partitionBy(ENTRY_KEY).orderBy("fetched_at")
    outcome = struct(*_OUTCOME_COLUMNS)
    return (
        snapshots.withColumn(
            "repeats", outcome.eqNullSafe(lag(outcome).over(entry_window))
        )
        .filter(~col("repeats"))
        .select(
            *ENTRY_KEY,
            row_number().over(entry_window).alias("version_no"),
            *_OUTCOME_COLUMNS,
            col("fetched_at").alias("valid_from"),
            lead("fetched_at").over(entry_window).alias("valid_to"),
        )
    )


def get_last_entry_per_car(entries: DataFrame) -> DataFrame:
    """Deduplicate entries from the latest documents by round and car number, keeping the last entry."""
    valid_entries = entries.filter(col("driver_number").isNotNull())
    return get_latest_per_key(
        valid_entries, [*ROUND_KEY, "driver_number"], ["entry_no"]
    )


def reconcile_sources(
    documents: DataFrame, results: DataFrame, schedule: DataFrame
) -> DataFrame:
    """Find unmatched cars and points or grid mismatches for races in both the documents and the timing feed."""
    endpoint = RESULTS_ENDPOINT.only("driver_number", "points", "grid")
    latest_documents = get_latest_documents(parse_documents(documents, endpoint))
    feed_weekends = results.filter(in_session(RACE)).select("weekend_id").distinct()
    entries = flatten_entries(latest_documents, endpoint, keep_empty_races=True).select(
        *ROUND_KEY,
        "entry_no",
        "driver_number",
        plain_decimal("points").alias("doc_points"),
        plain_decimal("grid").alias("doc_grid"),
    )
    weekends = schedule.join(feed_weekends, "weekend_id").select(
        "weekend_id", *ROUND_KEY
    )
    document_entries = get_last_entry_per_car(entries).join(weekends, ROUND_KEY)
    session_entries = (
        get_session_entries(results, RACE, "points", "grid_position")
        .transform(
            lookup_join,
            weekends.join(entries.select(ROUND_KEY).distinct(), ROUND_KEY),
            "weekend_id",
            "left_semi",
        )
        .withColumnsRenamed(
            {"points": "session_points", "grid_position": "session_grid"}
        )
        .withColumn("timed", lit(True))
    )
    same_points = col("doc_points").eqNullSafe(col("session_points"))
    same_grid = col("doc_grid").eqNullSafe(col("session_grid"))
    finding = (
        when(col("timed").isNull(), "only_document")
        .when(col("entry_no").isNull(), "only_session")
        .when(~(same_points & same_grid), "differs")
    )
    return (
        document_entries.join(session_entries, ENTRY_KEY, "full")
        .select(
            *ENTRY_KEY,
            finding.alias("finding"),
            "doc_points",
            "session_points",
            "doc_grid",
            "session_grid",
        )
        .filter(col("finding").isNotNull())
    )


def result_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all versions of each race result, showing penalties and corrections."""
    return build_result_history(RawTables(spark, data_dir).session_results)


def changed_result_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored results that have since changed in the source, with the changed columns."""
    raw = RawTables(spark, data_dir)
    return describe_updates(
        compare_with_stored(get_source_results(raw.session_results), raw.stored_results)
    )


def staging_row_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symmetric difference between the source and the staging table, including duplicates."""
    raw = RawTables(spark, data_dir)
    return diff_with_stored(raw.session_results, raw.stored_results)


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return discrepancies between the two sources of race results."""
    raw = RawTables(spark, data_dir)
    return reconcile_sources(raw.result_docs, raw.session_results, raw.race_schedule)
