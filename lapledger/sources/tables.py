"""Readers for the raw tables in a data directory, each stored as ``<name>.parquet`` (a file or a directory)."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from lapledger.session import enable_skew_join_optimization
from lapledger.sources.schemas import RAW_KEYS, RAW_SCHEMAS

# Reader options. With the default maxFileAge, streams ignore files more than a week older than the newest one.
ALL_FILES_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}


class RawTables:
    """Lazily loads each raw table with its declared schema."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        enable_skew_join_optimization(spark)
        self.spark = spark
        self.data_dir = data_dir

    def path(self, table_name: str) -> str:
        """Return the path of a raw table."""
        return f"{self.data_dir}/{table_name}.parquet"

    def read(self, table_name: str) -> DataFrame:
        """Read the current contents of a raw table, excluding rows with null keys."""
        # Spark would infer this filter for only some uses of a table, preventing shuffle reuse between them.
        keys_not_null = " AND ".join(
            f"{column} IS NOT NULL" for column in RAW_KEYS[table_name]
        )
        return (
            self.spark.read.schema(RAW_SCHEMAS[table_name])
            .parquet(self.path(table_name))
            .filter(keys_not_null)
        )

    def stream(self, table_name: str, max_batch_bytes: int) -> DataFrame:
        """Stream files as they arrive in a table's directory or any of its subdirectories."""
        reader = self.spark.readStream.options(
            **ALL_FILES_OPTIONS, maxBytesPerTrigger=max_batch_bytes
        )
        return reader.schema(RAW_SCHEMAS[table_name]).parquet(self.path(table_name))

    def create_views(self) -> None:
        """Register each raw table as a temporary view of the same name."""
        for table_name in RAW_SCHEMAS:
            self.read(table_name).createOrReplaceTempView(table_name)

    @cached_property
    def race_schedule(self) -> DataFrame:
        """One row per weekend. Round 0 is testing."""
        return self.read("race_schedule")

    @cached_property
    def result_docs(self) -> DataFrame:
        """One row per request for a round's race results, with the JSON response body."""
        return self.read("result_docs")

    @cached_property
    def qualifying_docs(self) -> DataFrame:
        """One row per request for a round's qualifying results, with the JSON response body."""
        return self.read("qualifying_docs")

    @cached_property
    def session_results(self) -> DataFrame:
        """One row per car and fetch; later fetches may include penalties. May contain duplicates."""
        return self.read("session_results")

    @cached_property
    def driver_cards(self) -> DataFrame:
        """One row per season entry card field and fetch. May contain duplicates."""
        return self.read("driver_cards")

    @cached_property
    def laps(self) -> DataFrame:
        """One row per lap. May contain duplicates."""
        return self.read("laps")

    @cached_property
    def weather_samples(self) -> DataFrame:
        """About one row per minute of each session. May contain duplicates."""
        return self.read("weather_samples")

    @cached_property
    def car_samples(self) -> DataFrame:
        """One row per car and sample time; by far the largest table. May contain duplicates."""
        return self.read("car_samples")

    @cached_property
    def load_history(self) -> DataFrame:
        """One row per series and previous load. The date is null if the load never finished."""
        return self.read("load_history")

    @cached_property
    def stored_results(self) -> DataFrame:
        """The results staging table as written by previous loads. May contain duplicates."""
        return self.read("stored_results")

    @cached_property
    def staged_files(self) -> DataFrame:
        """One row per file in a series' staging directories, with its full text."""
        return self.read("staged_files")
