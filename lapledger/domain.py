"""Domain definitions shared by all jobs: entity keys, session codes and load parameters."""

from dataclasses import dataclass
from datetime import date
from enum import StrEnum

from pyspark.sql import Column
from pyspark.sql.functions import col

# Key columns for each entity.
SEASON_KEY = ["series_id", "season_year"]
ROUND_KEY = [*SEASON_KEY, "race_round"]
SESSION_KEY = ["weekend_id", "session_code"]
CAR_KEY = [*SESSION_KEY, "driver_number"]
LAP_KEY = [*CAR_KEY, "lap_number"]
SAMPLE_KEY = [*CAR_KEY, "session_time_us"]
ENTRY_KEY = ["weekend_id", "driver_number"]
LINEUP_KEY = ["weekend_id", "team_ref"]

QUALIFYING = "Q"
RACE = "R"


class LoadType(StrEnum):
    """A full load processes a range of seasons; an incremental load processes new data since the last load."""

    FULL = "Full"
    INCREMENTAL = "Incremental"


@dataclass(frozen=True)
class Seasons:
    """An inclusive range of seasons."""

    first: int
    last: int

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"the first season {self.first} lies after the last, {self.last}"
            )

    def condition(self) -> Column:
        """Return a predicate matching rows whose ``season_year`` is within the range."""
        return col("season_year").between(self.first, self.last)


# Default season ranges for full loads.
DATABASE_SEASONS = Seasons(2022, 2023)
TELEMETRY_SEASONS = Seasons(2018, 2022)

# Named queries take no parameters; a fixed extract date keeps their results reproducible.
QUERY_EXTRACT_DATE = date(2024, 5, 12)
