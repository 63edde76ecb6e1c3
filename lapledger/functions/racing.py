"""Column expressions and constants for motorsport business rules."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, trim, upper, when

from lapledger.functions.columns import ColumnOrName, as_column
from lapledger.functions.numbers import to_decimal_amount, overflow_amount, whole_number

PODIUM_PLACES = 3

# Tyre compounds, ordered from the softest slick to the full wet.
COMPOUNDS = ("SOFT", "MEDIUM", "HARD", "INTERMEDIATE", "WET")

# Bounds for valid telemetry readings: speed (km/h), RPM, throttle (percent of pedal travel) and gear.
MAX_SPEED = 400
MAX_RPM = 20_000
FULL_THROTTLE = 99
MAX_THROTTLE = 100
TOP_GEAR = 8

# Sentinel values for missing data in the published tables.
UNCLASSIFIED = "R"
NO_QUALIFYING_TIME = "0:00.000"
SEGMENT_NOT_REACHED = "0"
NO_FASTEST_LAP = "0.0"


def place(finish_position: ColumnOrName) -> Column:
    """Parse a finishing position as an integer, returning null for an unclassified car."""
    return whole_number(trim(finish_position))


def format_places_gained(
    grid_position: ColumnOrName, finish_place: ColumnOrName
) -> Column:
    """Format places gained from the grid as an integer string; ``'R'`` if unclassified, null with no grid position."""
    places_gained = as_column(grid_position) - as_column(finish_place)
    truncated = (places_gained - places_gained % 1).try_cast("decimal(38,0)")
    return when(as_column(finish_place).isNull(), UNCLASSIFIED).otherwise(
        truncated.cast("string")
    )


def known_compound(compound: ColumnOrName) -> Column:
    """Normalise a tyre compound name, returning null for unknown compounds."""
    normalised = upper(trim(compound))
    return when(normalised.isin(*COMPOUNDS), normalised)


def valid_gear(gear: ColumnOrName) -> Column:
    """Return the gear, or null for neutral and out-of-range readings."""
    return when(as_column(gear).between(1, TOP_GEAR), as_column(gear))


def round_points(amount: Column) -> Column:
    """Convert decimal points to the published format: a double rounded to two decimal places."""
    return F.round(amount, 2).cast("double")


def total_points(points: ColumnOrName) -> Column:
    """Return an aggregate that sums points in the published format, treating null and non-finite values as zero."""
    return round_points(F.sum(to_decimal_amount(points))) + F.sum(
        overflow_amount(points)
    )


def cascade_missing_segment_times(*segments: str) -> list[Column]:
    """Build ``<segment>_time`` columns, setting the first null segment and all later segments to ``'0'``."""
    time_columns, segment_reached = [], lit(True)
    for segment in segments:
        segment_reached = segment_reached & col(segment).isNotNull()
        time_columns.append(
            when(segment_reached, col(segment))
            .otherwise(SEGMENT_NOT_REACHED)
            .alias(f"{segment}_time")
        )
    return time_columns
