"""Corpus table readers and settings shared by the queries and the pipeline."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sqrt

from lapledger.llm.byte_bpe import ByteBpe
from lapledger.session import propagate_import_path

QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.5
RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``labels`` table from ``data_dir``."""
    propagate_import_path(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out_for_quality() -> Column:
    """Return a predicate for the 25% of ids whose quality label is excluded from training."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def is_held_out_for_toxicity() -> Column:
    """Return a predicate for the 20% of ids whose toxicity label is excluded from training."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def get_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids with a positive quality label outside the holdout set. Negatives are treated as unlabelled."""
    labels_df = read_table(spark, data_dir, "labels")
    return labels_df.filter((col("quality") == 1) & ~is_held_out_for_quality()).select(
        "doc_id"
    )


def source_weight() -> Column:
    """Weight each source by the square root of its size so that the largest does not dominate."""
    return sqrt("size")


def load_tokenizer(
    spark: SparkSession, file_name: str, tokenizer_dir: str | None = None
) -> ByteBpe:
    """Load a tokenizer from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {file_name}")
    return ByteBpe(spark, os.path.join(tokenizer_dir, file_name))
