"""Data quality checks on landed documents, including superseded ones."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, greatest, lit

from lapledger.functions.numbers import whole_number
from lapledger.functions.text import concat_matching_labels
from lapledger.sources.documents import (
    QUALIFYING_ENDPOINT,
    RESULTS_ENDPOINT,
    Endpoint,
    entry_count,
    flatten_entries,
    filter_valid_documents,
    parse_documents,
    filter_race_documents,
)
from lapledger.sources.tables import RawTables

# Page size used in API requests; the fallback when a document does not specify one.
DEFAULT_PAGE_LIMIT = 1000

# Required fields of a qualifying entry, mapping API field names to column names.
REQUIRED_QUALIFYING_FIELDS = {
    "raceName": "race_name",
    "date": "race_date",
    "time": "race_time",
    "circuitName": "track_name",
    "country": "country",
    "locality": "city",
    "position": "position",
    "permanentNumber": "permanent_number",
    "code": "driver_code",
    "givenName": "forename",
    "familyName": "surname",
    "Driver.nationality": "driver_nationality",
    "dateOfBirth": "date_of_birth",
    "Constructor.name": "team_name",
    "Constructor.nationality": "team_nationality",
}


def incomplete_entries(documents: DataFrame) -> DataFrame:
    """Return qualifying entries that lack required fields, listing those fields in ``missing_fields``."""
    entries = flatten_entries(
        filter_race_documents(parse_documents(documents, QUALIFYING_ENDPOINT)),
        QUALIFYING_ENDPOINT,
    )
    missing_fields = concat_matching_labels(
        {
            field: col(name).isNull()
            for field, name in REQUIRED_QUALIFYING_FIELDS.items()
        }
    )
    return entries.withColumn("missing_fields", missing_fields).filter(
        col("missing_fields") != ""
    )


def find_truncated_pages(documents: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Find valid documents that reach the page limit or contain fewer entries than their reported total."""
    pages = filter_valid_documents(
        parse_documents(documents, endpoint.only("position"))
    ).select(
        endpoint_name(endpoint),
        "doc_id",
        entry_count(col("races"), endpoint).alias("entries"),
        coalesce(whole_number("page_limit"), lit(DEFAULT_PAGE_LIMIT)).alias(
            "page_limit"
        ),
        whole_number("announced").alias("announced"),
    )
    truncation_checks = {
        "at_cap": col("entries") >= col("page_limit"),
        "missing_entries": greatest(col("announced") - col("entries"), lit(0)),
    }
    return pages.withColumns(truncation_checks).filter(
        col("at_cap") | (col("missing_entries") > 0)
    )


def endpoint_name(endpoint: Endpoint) -> Column:
    """Return a literal ``endpoint`` column that identifies each document's source in a combined table."""
    return lit(endpoint.name).alias("endpoint")


def page_cap_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents that may have been truncated by pagination."""
    raw = RawTables(spark, data_dir)
    truncated_results = find_truncated_pages(raw.result_docs, RESULTS_ENDPOINT)
    return truncated_results.unionByName(
        find_truncated_pages(raw.qualifying_docs, QUALIFYING_ENDPOINT)
    )
