"""Parsing, validation and flattening of JSON documents from the results service.

A document is an envelope around a list of races, each with a list of entries. All leaf fields are
strings and are not cast here; each consumer decides how strictly to parse them.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    concat,
    from_json,
    get,
    isnotnull,
    lit,
    min_by,
    posexplode,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from lapledger.domain import ROUND_KEY
from lapledger.functions.columns import with_pushdown_barrier
from lapledger.functions.text import is_blank
from lapledger.operators.groups import get_latest_per_key

DOCUMENT_ORDER = ["fetched_at", "doc_id"]

# Flattened column names mapped to their source JSON paths.
RACE_FIELDS = {
    "race_name": "raceName",
    "race_date": "date",
    "race_time": "time",
    "circuit_ref": "Circuit.circuitId",
    "track_name": "Circuit.circuitName",
    "city": "Circuit.Location.locality",
    "country": "Circuit.Location.country",
}
_ENTRY_FIELDS = {
    "driver_number": "number",
    "position": "position",
    "driver_ref": "Driver.driverId",
    "permanent_number": "Driver.permanentNumber",
    "driver_code": "Driver.code",
    "forename": "Driver.givenName",
    "surname": "Driver.familyName",
    "date_of_birth": "Driver.dateOfBirth",
    "driver_nationality": "Driver.nationality",
    "team_ref": "Constructor.constructorId",
    "team_name": "Constructor.name",
    "team_nationality": "Constructor.nationality",
}
_RESULT_FIELDS = {
    "position_text": "positionText",
    "points": "points",
    "grid": "grid",
    "status": "status",
    "fastest_lap": "FastestLap.Time.time",
}
_QUALIFYING_FIELDS = {"q1": "Q1", "q2": "Q2", "q3": "Q3"}

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unread",
}


@dataclass(frozen=True)
class Endpoint:
    """A document type, defined by the name of its entry list and the fields to read from each entry."""

    name: str
    entry_list: str
    entry_fields: Mapping[str, str]

    def only(self, *names: str) -> "Endpoint":
        """Return a copy pruned to these entry fields. The rest are neither parsed nor shuffled."""
        return Endpoint(
            self.name,
            self.entry_list,
            {name: self.entry_fields[name] for name in names},
        )

    @property
    def entry_type(self) -> str:
        """The DDL schema of one entry."""
        return f"struct<{_build_struct_ddl(list(self.entry_fields.values()))}>"

    def race_type(self, entry_type: str) -> str:
        """Return the DDL schema of one race with entries of the given type."""
        return f"struct<{_build_struct_ddl(list(RACE_FIELDS.values()))}, {self.entry_list}: array<{entry_type}>>"


RESULTS_ENDPOINT = Endpoint("results", "Results", _ENTRY_FIELDS | _RESULT_FIELDS)
QUALIFYING_ENDPOINT = Endpoint(
    "qualifying", "QualifyingResults", _ENTRY_FIELDS | _QUALIFYING_FIELDS
)


def parse_documents(
    documents: DataFrame, endpoint: Endpoint, *, keep_bodies: bool = False
) -> DataFrame:
    """Parse ``page_limit``, ``announced`` and ``races``, and tag invalid documents with a rejection ``reason``.

    ``body`` is null for valid documents unless ``keep_bodies`` is set.
    """
    typed = _parse_with_sentinels(
        _build_value_schema(endpoint.race_type(endpoint.entry_type))
    )
    # Syntax errors and schema mismatches both populate the corrupt record column, and one bad element nulls
    # its whole array. Only those documents are reparsed, element by element.
    values = when(
        col("typed.unread").isNull(), transform("typed.values", _extract_envelope)
    ).otherwise(
        transform(
            _parse_with_sentinels("string")["values"],
            lambda value: _parse_envelope_by_element(value, endpoint),
        )
    )
    start_sentinel, document, end_sentinel = (
        get("values", index) for index in range(3)
    )
    is_single_value = (
        (size("values") == 3)
        & (start_sentinel["seal"] == col("seal"))
        & (end_sentinel["seal"] == col("seal"))
    )
    reason = (
        when(col("http_status").isNull(), "no_response")
        .when(~col("http_status").between(200, 299), "http_error")
        .when(col("body").isNull() | is_blank("body"), "empty_body")
        .when(~is_single_value.eqNullSafe(True), "malformed")
        .when(document["races"].isNull(), "no_data")
    )
    classified = (
        documents.withColumn("seal", xxhash64("body").cast("string"))
        .withColumn("typed", with_pushdown_barrier(typed))
        .withColumn("values", with_pushdown_barrier(values))
        .withColumn("reason", reason)
    )
    return classified.select(
        *ROUND_KEY,
        *DOCUMENT_ORDER,
        "http_status",
        *(document[name].alias(name) for name in ("page_limit", "announced", "races")),
        "reason",
        when(col("reason").isNotNull() | lit(keep_bodies), col("body")).alias("body"),
    )


def _parse_with_sentinels(value_type: str) -> Column:
    """Parse the body as the middle element of a ``values`` array, between two sentinels.

    Spark's parser stops after the first value and ignores trailing content. Inside an array, such content causes a
    syntax error or displaces a sentinel. The sentinel holds the body's hash, so the body cannot forge it.
    """
    sentinel = concat(lit('{"seal":"'), "seal", lit('"}'))
    wrapped_body = concat(
        lit('{"values":['), sentinel, lit(","), "body", lit(","), sentinel, lit("]}")
    )
    return from_json(
        wrapped_body, f"values array<{value_type}>, unread string", _STRICT_JSON_OPTIONS
    )


def _build_value_schema(race_type: str) -> str:
    data_type = f"struct<limit: string, total: string, RaceTable: struct<Races: array<{race_type}>>>"
    return f"struct<seal: string, MRData: {data_type}>"


def _extract_envelope(value: Column) -> Column:
    data = value["MRData"]
    fields = {
        "page_limit": data["limit"],
        "announced": data["total"],
        "races": data["RaceTable"]["Races"],
    }
    return struct(
        value["seal"].alias("seal"),
        *(field.alias(name) for name, field in fields.items()),
    )


def _parse_envelope_by_element(value: Column, endpoint: Endpoint) -> Column:
    """Parse an envelope from a JSON string, element by element. Non-object races and entries yield null fields."""

    def parse_entries(race: Column) -> Column:
        entries = transform(
            race[endpoint.entry_list], lambda text: from_json(text, endpoint.entry_type)
        )
        return race.withField(endpoint.entry_list, entries)

    envelope = _extract_envelope(from_json(value, _build_value_schema("string")))
    races = transform(
        envelope["races"], lambda text: from_json(text, endpoint.race_type("string"))
    )
    return envelope.withField("races", transform(races, parse_entries))


def filter_valid_documents(parsed: DataFrame) -> DataFrame:
    """Return valid documents, including those whose empty race list marks the end of a season."""
    return parsed.filter(col("reason").isNull())


def filter_rejected_documents(parsed: DataFrame) -> DataFrame:
    """Return failed, empty and malformed documents, with their rejection reason and raw body."""
    return parsed.filter(col("reason").isNotNull()).select(
        *ROUND_KEY, *DOCUMENT_ORDER, "http_status", "reason", "body"
    )


def filter_race_documents(parsed: DataFrame) -> DataFrame:
    """Return valid documents that contain at least one race."""
    return (
        filter_valid_documents(parsed)
        .filter(size("races") > 0)
        .select(*ROUND_KEY, *DOCUMENT_ORDER, "races")
    )


def get_latest_documents(parsed: DataFrame) -> DataFrame:
    """Return each round's most recently fetched document that contains a race."""
    return get_latest_per_key(filter_race_documents(parsed), ROUND_KEY, DOCUMENT_ORDER)


def flatten_races(documents: DataFrame) -> DataFrame:
    """Explode documents into one row per race, with a 1-based ``race_no``."""
    return documents.select(
        *ROUND_KEY, *DOCUMENT_ORDER, posexplode("races").alias("race_index", "race")
    ).select(
        *ROUND_KEY,
        *DOCUMENT_ORDER,
        (col("race_index") + 1).alias("race_no"),
        *_flatten_fields("race", RACE_FIELDS),
    )


def merge_split_races(races: DataFrame) -> DataFrame:
    """Return one row per document. A race may span several rows, so each field takes its first non-null value."""
    first_values = (
        min_by(name, when(isnotnull(name), col("race_no"))).alias(name)
        for name in RACE_FIELDS
    )
    return races.groupBy(*ROUND_KEY, *DOCUMENT_ORDER).agg(*first_values)


def flatten_entries(
    documents: DataFrame, endpoint: Endpoint, *, keep_empty_races: bool = False
) -> DataFrame:
    """Explode documents into one row per entry, including the fields of its race.

    ``race_no``, ``entry_in_race`` and the document-wide ``entry_no`` are 1-based. With
    ``keep_empty_races``, a race without entries produces one row with null entry columns.
    """
    explode_fn = posexplode_outer if keep_empty_races else posexplode
    races = documents.select("*", posexplode("races").alias("race_index", "race"))
    races = races.withColumn(
        "earlier", entry_count(F.slice("races", 1, col("race_index")), endpoint)
    )
    return races.select(
        "*", explode_fn(f"race.{endpoint.entry_list}").alias("entry_index", "entry")
    ).select(
        *ROUND_KEY,
        *DOCUMENT_ORDER,
        (col("race_index") + 1).alias("race_no"),
        (col("entry_index") + 1).alias("entry_in_race"),
        (col("earlier") + col("entry_index") + 1).alias("entry_no"),
        *_flatten_fields("race", RACE_FIELDS),
        *_flatten_fields("entry", endpoint.entry_fields),
    )


def get_latest_entries(documents: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Parse raw documents and return the flattened entries of each round's latest race document."""
    return flatten_entries(
        get_latest_documents(parse_documents(documents, endpoint)), endpoint
    )


def entry_count(races: Column, endpoint: Endpoint) -> Column:
    """Count the entries across an array of races."""
    return aggregate(
        races,
        lit(0),
        lambda count, race: count
        + coalesce(array_size(race[endpoint.entry_list]), lit(0)),
    )


def _flatten_fields(parent: str, fields: Mapping[str, str]) -> list[Column]:
    return [col(f"{parent}.{path}").alias(name) for name, path in fields.items()]


def _build_struct_ddl(paths: list[str]) -> str:
    """Build the DDL field list for a struct with a string field at each dotted path."""
    children: dict[str, list[str]] = {}
    for path in paths:
        name, _, subpath = path.partition(".")
        children.setdefault(name, []).append(subpath)
    return ", ".join(
        (
            f"{name}: struct<{_build_struct_ddl(subpaths)}>"
            if any(subpaths)
            else f"{name}: string"
        )
        for name, subpaths in children.items()
    )
