"""Data quality checks that validate all landed documents and write failures to quarantine tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from lapledger.domain import ROUND_KEY
from lapledger.plans.document_checks import endpoint_name, incomplete_entries
from lapledger.sinks.loads import write_table
from lapledger.sources.documents import (
    QUALIFYING_ENDPOINT,
    RESULTS_ENDPOINT,
    Endpoint,
    parse_documents,
)
from lapledger.sources.tables import RawTables
from lapledger.workspace import new_work_folder

PASSED = "passed"
QUARANTINED = "quarantined"


def quarantine_invalid_documents(raw: RawTables, output_dir: str) -> DataFrame:
    """Write every document, unchanged, to ``documents/outcome=passed`` or ``documents/outcome=quarantined``.

    One pass writes both, so no document can end up in both or in neither. Returns the quarantined ones.
    """
    results = _with_outcome(raw.result_docs, RESULTS_ENDPOINT)
    documents = results.unionByName(
        _with_outcome(raw.qualifying_docs, QUALIFYING_ENDPOINT)
    )
    return write_table(documents, output_dir, "documents", ["outcome"]).filter(
        col("outcome") == QUARANTINED
    )


def _with_outcome(documents: DataFrame, endpoint: Endpoint) -> DataFrame:
    outcome = when(col("reason").isNull(), PASSED).otherwise(QUARANTINED)
    parsed = parse_documents(documents, endpoint.only("position"), keep_bodies=True)
    return parsed.select(
        endpoint_name(endpoint), *documents.columns, "reason", outcome.alias("outcome")
    )


def document_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failed, empty and malformed responses with their quarantine reason."""
    quarantined = quarantine_invalid_documents(
        RawTables(spark, data_dir), new_work_folder(spark, "quarantine")
    )
    return quarantined.select("endpoint", "doc_id", *ROUND_KEY, "reason")


def required_field_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return qualifying entries with missing required fields, listing the fields so the source can be corrected."""
    entries = incomplete_entries(RawTables(spark, data_dir).qualifying_docs)
    return write_table(
        entries, new_work_folder(spark, "quarantine"), "incomplete_entries"
    ).select(
        "doc_id",
        "race_no",
        col("entry_in_race").alias("entry_no"),
        "driver_number",
        "missing_fields",
    )
